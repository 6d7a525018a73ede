"""Run context: the values one pipeline run stamps and compares against.

Time and batch come from the load schedule, never from the clock, so a rerun
of the same run reproduces the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SOURCE_SYSTEM = "ops_seed_extract"


@dataclass(frozen=True)
class RunContext:
    """Values injected as literals into a run."""

    as_of: dt.datetime
    batch_id: str
    run_id: int = 0
    mode: str = "full_refresh"
    attempt: int = 1
    outcome: str = "succeeded"
    source_system: str = DEFAULT_SOURCE_SYSTEM
    future_order_tolerance_days: int = 1
    quarantine_warn_pct: float = 10.0
    quarantine_error_pct: float = 20.0

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    def as_of_lit(self):
        return F.lit(self.as_of).cast("timestamp_ntz")

    def as_of_date_lit(self):
        return F.lit(self.as_of.date())

    def with_mode(self, mode: str) -> "RunContext":
        return replace(self, mode=mode)


def schedule(runs: DataFrame, include_aborted: bool = False) -> list[RunContext]:
    """The load schedule in run order.

    The schedule is a control table with one row per run (dozens of rows, it
    does not grow with the data), so it is read to the driver to sequence runs.
    Aborted attempts are skipped unless asked for.
    """
    rows = (
        runs.select("run_id", "batch_id", "started_at", "mode", "attempt", "outcome")
        .orderBy("run_id")
        .collect()
    )
    out = []
    for r in rows:
        if r["outcome"] == "aborted" and not include_aborted:
            continue
        out.append(
            RunContext(
                as_of=r["started_at"],
                batch_id=r["batch_id"],
                run_id=int(r["run_id"]),
                mode=r["mode"],
                attempt=int(r["attempt"]),
                outcome=r["outcome"],
            )
        )
    return out


def last_run(runs: DataFrame) -> RunContext:
    """Context of the last scheduled run, used by full builds."""
    row = (
        runs.select("run_id", "batch_id", "started_at", "mode", "attempt", "outcome")
        .orderBy(F.col("run_id").desc())
        .limit(1)
        .collect()
    )
    if not row:
        raise ValueError("the load schedule is empty")
    r = row[0]
    return RunContext(
        as_of=r["started_at"],
        batch_id=r["batch_id"],
        run_id=int(r["run_id"]),
        mode="full_refresh",
        attempt=int(r["attempt"]),
        outcome=r["outcome"],
    )

"""Type 2 history: snapshots, validity windows and point-in-time joins."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import surrogate_key

BACKDATED_FROM = dt.datetime(1900, 1, 1)
OPEN_END = dt.datetime(9999, 12, 31)


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _all_equal(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [a.eqNullSafe(b) for a, b in zip(left, right)])


def scd2_snapshot(
    history: DataFrame | None,
    current: DataFrame,
    keys: list[str],
    check_columns: list[str],
    at: dt.datetime,
    invalidate_hard_deletes: bool = True,
    version_col: str = "version_id",
) -> DataFrame:
    """Advance a type 2 history by one snapshot taken at ``at``.

    A new key opens a version at ``at``; a change in any check column
    (null-safe) closes the open version at ``at`` and opens the next; a key
    missing from ``current`` is closed at ``at`` when hard deletes are
    invalidated, and a later return opens a new version. No change does
    nothing, so replaying a snapshot is a no-op.

    One full outer join of the open versions with ``current``; each joined
    row emits the old version (possibly closed) and/or the new one.
    """
    cols = keys + check_columns
    if history is None:
        opened = current.select(*cols).withColumn("valid_from", _ts(at)).withColumn(
            "valid_to", F.lit(None).cast("timestamp_ntz")
        )
        return opened.withColumn(version_col, surrogate_key(opened, keys + ["valid_from"])).select(
            version_col, *cols, "valid_from", "valid_to"
        )
    history = history.select(version_col, *cols, "valid_from", "valid_to")
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    old = open_.select(*keys, F.struct(*check_columns, "valid_from", "valid_to").alias("_old"))
    new = current.select(*keys, F.struct(*check_columns).alias("_new"))
    joined = old.join(new, on=keys, how="full_outer")

    has_old, has_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    changed = ~_all_equal([F.col(f"_old.{c}") for c in check_columns], [F.col(f"_new.{c}") for c in check_columns])
    close_at = F.when(has_new & changed, _ts(at))
    if invalidate_hard_deletes:
        close_at = close_at.when(~has_new, _ts(at))
    old_row = F.when(
        has_old,
        F.struct(
            *[F.col(k).alias(k) for k in keys],
            *[F.col(f"_old.{c}").alias(c) for c in check_columns],
            F.col("_old.valid_from").alias("valid_from"),
            F.coalesce(close_at, F.col("_old.valid_to")).alias("valid_to"),
        ),
    )
    new_row = F.when(
        has_new & (~has_old | changed),
        F.struct(
            *[F.col(k).alias(k) for k in keys],
            *[F.col(f"_new.{c}").alias(c) for c in check_columns],
            _ts(at).alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        ),
    )
    advanced = joined.select(
        F.explode(F.filter(F.array(old_row, new_row), lambda v: v.isNotNull())).alias("_v")
    ).select("_v.*")
    advanced = advanced.withColumn(version_col, surrogate_key(advanced, keys + ["valid_from"]))
    return closed.unionByName(advanced.select(version_col, *cols, "valid_from", "valid_to"))


def arrival_index(ingested: Column, run_starts: list[dt.datetime]) -> Column:
    """0-based index of the first run starting at or after ``ingested``.

    ``len(run_starts)`` means no run has seen the row yet. ``run_starts`` is
    the ascending list of run start times of the schedule.
    """
    starts = F.array(*[_ts(t) for t in run_starts])
    return F.size(F.filter(starts, lambda s: s < ingested))


def best_so_far(
    rows: DataFrame, keys: list[str], ranking: list[Column], values: list[str], arrival_col: str = "_arrival"
) -> DataFrame:
    """Per key and arrival index, the row ranked first among all rows arrived by then.

    ``ranking`` lists ascending sort expressions (nulls first) whose order picks
    the winner. The best row per key and arrival comes from a ``min`` over a
    struct of the ranking and the values, aggregated map-side first, so a key
    holding many rows is reduced before the shuffle; the running minimum over
    arrivals then sees at most one row per run. This equals deduplicating the
    visible rows at every run, without one pass per run.
    """
    fields = [r.alias(f"_r{i}") for i, r in enumerate(ranking)] + [F.col(v) for v in values]
    per_arrival = rows.groupBy(*keys, arrival_col).agg(F.min(F.struct(*fields)).alias("_best"))
    running = Window.partitionBy(*keys).orderBy(arrival_col).rowsBetween(Window.unboundedPreceding, 0)
    chosen = per_arrival.select(*keys, arrival_col, F.min("_best").over(running).alias("_best"))
    return chosen.select(*keys, arrival_col, *[F.col(f"_best.{v}").alias(v) for v in values])


def newest_first_ranking(ts: Column) -> list[Column]:
    """Ascending ranking expressions putting a null time first, then newer times first."""
    return [ts.isNotNull(), -F.unix_micros(ts.cast("timestamp"))]


def versions_from_states(
    states: DataFrame,
    keys: list[str],
    value_columns: list[str],
    accepted_col: str,
    run_starts: list[dt.datetime],
    arrival_col: str = "_arrival",
    version_col: str = "version_id",
) -> DataFrame:
    """Type 2 versions from a key's state at each arrival.

    A state is the accepted flag plus the values. Consecutive equal states make
    one version; a version opens where an accepted state differs from the one
    before, and ends at the next change (a new value or no longer accepted).
    Times are the start times of the runs where the changes arrived.
    """
    w = Window.partitionBy(*keys).orderBy(arrival_col)
    acc = F.col(accepted_col)
    prev_acc = F.coalesce(F.lag(acc).over(w), F.lit(False))
    same_values = _all_equal([F.col(c) for c in value_columns], [F.lag(F.col(c)).over(w) for c in value_columns])
    change = (acc != prev_acc) | (acc & ~F.coalesce(same_values, F.lit(False)))
    starts = F.array(*[_ts(t) for t in run_starts])
    points = states.withColumn("_change", change).filter("_change").withColumn(
        "valid_from", F.element_at(starts, F.col(arrival_col) + 1)
    )
    points = points.withColumn("valid_to", F.lead("valid_from").over(w))
    versions = points.filter(acc).select(*keys, *value_columns, "valid_from", "valid_to")
    return versions.withColumn(version_col, surrogate_key(versions, keys + ["valid_from"])).select(
        version_col, *keys, *value_columns, "valid_from", "valid_to"
    )


def validity_windows(history: DataFrame, keys: list[str]) -> DataFrame:
    """Backdate each key's first version to 1900-01-01 and end open versions at 9999-12-31.

    Adds ``is_current`` (the version was open). Ordering uses a window per key,
    whose groups hold one key's versions.
    """
    first = F.min("valid_from").over(Window.partitionBy(*keys))
    return history.withColumns(
        {
            "is_current": F.col("valid_to").isNull(),
            "valid_from": F.when(F.col("valid_from") == first, _ts(BACKDATED_FROM)).otherwise(F.col("valid_from")),
            "valid_to": F.coalesce(F.col("valid_to"), _ts(OPEN_END)),
        }
    )


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: list[str],
    ts_col: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    how: str = "inner",
) -> DataFrame:
    """Attach the version with ``valid_from <= ts < valid_to``.

    An equi-join on the keys with a range residual, so it plans as a hash or
    sort-merge join, never a nested loop. Inner by default: a gap in the
    history drops the fact row and an overlap doubles it, which the line-count
    check reports.
    """
    f, v = facts.alias("_f"), versions.alias("_v")
    cond = [F.col(f"_f.{k}") == F.col(f"_v.{k}") for k in keys] + [
        F.col(f"_v.{valid_from}") <= F.col(f"_f.{ts_col}"),
        F.col(f"_f.{ts_col}") < F.col(f"_v.{valid_to}"),
    ]
    extra = [c for c in versions.columns if c not in keys and c not in facts.columns]
    return f.join(v, cond, how).select("_f.*", *[F.col(f"_v.{c}") for c in extra])

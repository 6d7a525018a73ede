"""Scheduled loads, run by run, with all state kept between runs.

Each run sees the feed rows landed by its start time and uses that time as
"now". Bronze orders load incrementally from a high-water mark with a one-day
lookback, and only versions not yet held are added (first arrival kept). The
histories of products and customers advance by one snapshot. The fact is
recomputed from a three-day lookback and merged on its key (never deleting),
which writes only the months it touches. Full-refresh runs rebuild bronze orders
and the fact from everything visible.

State lives in a ``TableStore``: a run writes new folders and commits at the
end, so a run stopped at any point leaves the last committed state intact and
can simply run again. A run already committed is skipped. Logs grow by one part
per run: the result of every check, the size of every table, and the rejects.

A replay lets successive runs overlap: a run starts on its own tables while the
run before is still at work, and takes over each lasting table once that run has
staged it. Runs commit in order, each only after the one before.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.checks.suite import run_checks, store_flagged_failures
from tidemark.context import RunContext
from tidemark.operators.gates import count_tables
from tidemark.operators.incremental import high_water_mark, incremental_slice
from tidemark.plans import bronze as bronze_layer
from tidemark.plans.build import FACT_CLUSTER
from tidemark.plans.check_suite import all_checks, suite_tables
from tidemark.plans.gold import fct_daily_sales
from tidemark.plans.health import quarantine_summary
from tidemark.plans.history import customer_step, snapshot_step
from tidemark.plans.pipeline import BUILD_TABLES, RetailRun
from tidemark.plans.silver import read_orders
from tidemark.sources.feeds import Feeds
from tidemark.sources.tables import MONTH_COLUMN, TableStore, write_table

BRONZE_LOOKBACK_DAYS = 1
FACT_LOOKBACK_DAYS = 3
RUNS_AT_ONCE = 6


class RunInterrupted(RuntimeError):
    """Raised to stop a run midway (used to exercise restarts)."""


@dataclass(frozen=True)
class Scope:
    """Which parts of the pipeline a replay maintains."""

    fact: bool = True
    everything: bool = True
    checks: bool = True
    orders: bool = True
    history: bool = True
    customers: bool = False


BRONZE_ONLY = Scope(fact=False, everything=False, checks=False, history=False)
HISTORY_ONLY = Scope(fact=False, everything=False, checks=False, orders=False)
CUSTOMERS_ONLY = Scope(fact=False, everything=False, checks=False, orders=False, history=False, customers=True)
FACT_ONLY = Scope(fact=True, everything=False, checks=False)
FULL = Scope(fact=True, everything=True, checks=True)
FULL_WITHOUT_CHECKS = Scope(fact=True, everything=True, checks=False)


def new_bronze_orders(prev: DataFrame, visible_orders: DataFrame, ctx: RunContext, seen_until: dt.datetime | None = None) -> DataFrame:
    """Order versions of the lookback slice that bronze does not hold yet.

    ``seen_until`` is the start of the last committed run. The lookback bound
    never moves back, so a row that run saw was either merged then or is still
    older than the bound; only rows landed after it need reading. Equal versions
    have equal order times, so only that slice of bronze is compared.
    """
    mark = high_water_mark(prev, "order_ts", cap=ctx.as_of)
    if seen_until is not None:
        visible_orders = visible_orders.filter(F.col("_ingested_at") > F.lit(seen_until).cast("timestamp_ntz"))
    added = bronze_layer.new_order_columns(visible_orders)
    typed = bronze_layer.type_orders(visible_orders, added)
    window = incremental_slice(typed, "order_ts", mark, BRONZE_LOOKBACK_DAYS, keep_nulls=True)
    fresh = bronze_layer.finish_bronze_orders(bronze_layer.first_copy_per_hash(window), ctx, added=added)
    held = incremental_slice(prev, "order_ts", mark, BRONZE_LOOKBACK_DAYS, keep_nulls=True)
    return fresh.join(held.select("_record_hash"), "_record_hash", "left_anti").select(*fresh.columns)


def fact_is_rebuilt(prev: DataFrame | None, ctx: RunContext) -> bool:
    return prev is None or ctx.mode == "full_refresh"


def orders_in_window(orders: DataFrame, mark: dt.datetime) -> DataFrame:
    """The order versions inside the fact's lookback window, and those without a time.

    An order reaches the lookback slice only if its newest version is inside the
    window. Versions without a time count as newest and all others left out are
    older than the window, so the newest one of these is the newest of all.
    """
    return incremental_slice(orders, "order_ts", mark, FACT_LOOKBACK_DAYS, keep_nulls=True)


class ScheduledPipeline:
    """Runs scheduled loads against a table store, continuing from what is committed under ``root``."""

    def __init__(self, spark: SparkSession, feeds: Feeds, root: str, scope: Scope = FULL):
        self.spark = spark
        self.feeds = feeds
        self.scope = scope
        self.store = TableStore(spark, root)
        self.store.recover()

    def run(self, ctx: RunContext, stop_after: str | None = None) -> bool:
        """Execute one run; returns False when the run was already committed.

        ``stop_after`` names a stage ('bronze', 'snapshot', 'fact', 'tables')
        after which the run is stopped before its commit.
        """
        if self.store.is_committed(ctx.run_id):
            return False
        try:
            self._execute(ctx, stop_after)
            self.store.commit(ctx.run_id, ctx.attempt, ctx.as_of.isoformat(sep=" "))
        except BaseException:
            self.store.abandon()
            raise
        return True

    def run_next(self, runs: list[RunContext]) -> RunContext | None:
        """Execute the first run of the schedule that is not committed yet; None when all are."""
        due = next((ctx for ctx in runs if not self.store.is_committed(ctx.run_id)), None)
        if due is not None:
            self.run(due)
        return due

    def _stop(self, stage: str, stop_after: str | None) -> None:
        if stop_after == stage:
            raise RunInterrupted(stage)

    def _load_orders(self, visible: Feeds, ctx: RunContext) -> DataFrame:
        prev = self.store.current("bronze_orders")
        if prev is None or ctx.mode == "full_refresh":
            return self.store.stage("bronze_orders", bronze_layer.bronze_orders(visible.orders, ctx), ctx.run_id)
        seen_until = dt.datetime.fromisoformat(self.store.last_as_of) if self.store.last_as_of else None
        return self.store.append("bronze_orders", new_bronze_orders(prev, visible.orders, ctx, seen_until), ctx.run_id)

    def _advance(self, name: str, step, accepted: DataFrame, ctx: RunContext) -> DataFrame:
        return self.store.stage(name, step(self.store.current(name), accepted, ctx), ctx.run_id)

    def _merge_fact(self, prev: DataFrame | None, mark: dt.datetime | None, rebuilt: DataFrame, ctx: RunContext) -> DataFrame:
        """The fact after one run: rebuilt in full, or the lookback slice of the rebuilt fact
        merged on the line key (matched rows replaced, nothing deleted)."""
        if mark is None:
            return self.store.stage_months("fct_order_items", rebuilt, ctx.run_id, *FACT_CLUSTER)
        window = incremental_slice(rebuilt, "order_ts", mark, FACT_LOOKBACK_DAYS, keep_nulls=False)
        return self.store.replace_rows("fct_order_items", window, ctx.run_id, ["order_id", "line_number"], *FACT_CLUSTER)

    def _renew_daily_sales(self, fact: DataFrame, ctx: RunContext) -> DataFrame:
        """Daily sales of the months of the fact that this run has written, beside those of all other months as they were."""
        daily, months = self.store.current("fct_daily_sales"), self.store.changed_months("fct_order_items")
        if daily is None or months is None or ctx.mode == "full_refresh":
            return self.store.stage("fct_daily_sales", fct_daily_sales(fact), ctx.run_id)
        changed = [dt.date.fromisoformat(month) for month in months]
        renewed = fct_daily_sales(fact.where(F.col(MONTH_COLUMN).isin(changed)))
        return self.store.stage("fct_daily_sales", daily.where(~F.trunc("order_date", "month").isin(changed)).unionByName(renewed), ctx.run_id)

    def _execute(self, ctx: RunContext, stop_after: str | None) -> None:
        visible, scope = self.feeds.visible_at(ctx.as_of), self.scope
        run = RetailRun(self.spark, visible, ctx, keep=self._keeper(ctx) if scope.everything else None)
        with ThreadPoolExecutor(max_workers=6) as pool:
            def together(*jobs):
                return [job.result() for job in [pool.submit(job) for job in jobs]]

            # Everything that does not need the orders is stored while they load.
            bronze = [lambda name=name: run.table(name) for name in ("int_customers", "int_products", "dim_dates")] if scope.everything else []
            orders, *_ = together(lambda: self._load_orders(visible, ctx) if scope.orders else None, *bronze)
            self._stop("bronze", stop_after)
            with_products = scope.history or scope.fact or scope.everything
            read, history, _ = together(
                lambda: self.store.derive("int_orders_read", "bronze_orders", read_orders, ctx.run_id) if scope.everything else None,
                lambda: self._advance("products_snapshot", snapshot_step, run.silver_products, ctx) if with_products else None,
                lambda: self._advance("customer_history", customer_step, run.silver_customers, ctx) if scope.customers or scope.everything else None)
            self._stop("snapshot", stop_after)
            if not (scope.fact or scope.everything):
                return

            if scope.everything:
                run.supply(orders, history, read)
                together(lambda: run.int_orders, lambda: run.dim_customers, lambda: run.dim_products)
                together(lambda: run.silver_orders, lambda: run.int_order_items)
            prev = self.store.current("fct_order_items")
            mark = None if fact_is_rebuilt(prev, ctx) else high_water_mark(prev, "order_ts")
            if not scope.everything:
                run.supply(orders if mark is None else orders_in_window(orders, mark), history)
            fact, *_ = together(lambda: self._merge_fact(prev, mark, run.fct_order_items, ctx),
                                *([lambda: run.silver_order_items, lambda: run.silver_quarantine] if scope.everything else []))
            self._stop("fact", stop_after)
            if not scope.everything:
                return
            run.fct_order_items = fact
            run.fct_daily_sales = self._renew_daily_sales(fact, ctx)
            run.dq_layer_reconciliation
            self._stop("tables", stop_after)
            together(*([lambda: self._log_checks(run, ctx)] if scope.checks else []),
                     lambda: self._log(ctx, "run_log", count_tables({name: run.table(name) for name in BUILD_TABLES})),
                     lambda: self._log(ctx, "quarantine_trend", quarantine_summary(run)))

    def _log(self, ctx: RunContext, name: str, rows: DataFrame) -> None:
        """Add a run's rows to a lasting table; those of the same run are replaced."""
        stamped = rows.select(F.lit(ctx.run_id).cast("bigint").alias("run_id"), F.lit(ctx.batch_id).alias("batch_id"), ctx.as_of_lit().alias("started_at"), "*")
        self.store.append(name, stamped.coalesce(1), ctx.run_id, label=f"run={ctx.run_id}")

    def _log_checks(self, run: RetailRun, ctx: RunContext) -> None:
        tables, checks = suite_tables(run), all_checks(ctx)
        stored = store_flagged_failures(tables, checks, f"{self.store.root}/_check_failures/run={ctx.run_id}-{ctx.attempt}")
        self._log(ctx, "check_results", run_checks(tables, checks, stored))

    def _keeper(self, ctx: RunContext):
        """Stores each layer once per run. The fact is merged with the stored one instead, and what the scheduler keeps is its own."""
        kept_apart = ("fct_order_items", "bronze_orders", "products_snapshot")
        return lambda name, df: df if name in kept_apart else self.store.stage(name, df, ctx.run_id)

    def replay(self, runs: list[RunContext], stops: dict[tuple[int, int], str] | None = None) -> "ScheduledPipeline":
        """Run the schedule in order. ``stops`` maps (run_id, attempt) to a stage at which
        that attempt is stopped; the schedule then carries on with the next entry."""
        stops = stops or {}
        for stopped, group in groupby(runs, lambda ctx: (ctx.run_id, ctx.attempt) in stops):
            if not stopped:
                self._run_overlapping(list(group))
                continue
            for ctx in group:
                try:
                    self.run(ctx, stop_after=stops[ctx.run_id, ctx.attempt])
                except RunInterrupted:
                    continue
        return self

    def _run_overlapping(self, runs: list[RunContext]) -> None:
        """Execute the runs not committed yet, some at a time, each continuing from the one before."""
        due: dict[int, RunContext] = {}
        for ctx in runs:
            if not self.store.is_committed(ctx.run_id):
                due.setdefault(ctx.run_id, ctx)
        store, as_of, done = self.store, self.store.last_as_of, []
        with ThreadPoolExecutor(max_workers=RUNS_AT_ONCE) as pool:
            for ctx in due.values():
                step = copy(self)
                step.store = store = store.follow(as_of)
                as_of = ctx.as_of.isoformat(sep=" ")
                done.append(pool.submit(step.run, ctx))
            try:
                for job in done:
                    job.result()
            except BaseException:
                pool.shutdown(cancel_futures=True)
                self.store.recover()
                raise
        self.store = store

    def restate(self, rebuilt: DataFrame, first: dt.date, last: dt.date) -> None:
        """Bring the fact in line with ``rebuilt`` for every order that has a line dated from ``first`` to ``last`` in either.

        All lines of such an order are replaced, whatever their date, or removed
        if it has none any more. Only the months concerned are written, and daily
        sales are renewed for the dates that changed. Until the commit at the end,
        the old tables stay readable.
        """
        run_id, attempt = self.store.committed_runs[-1]
        rebuilt = write_table(rebuilt, f"{self.store.root}/_incoming/rebuilt-{uuid.uuid4().hex[:8]}")  # looked at twice, built once
        fact, in_period = self.store.current("fct_order_items"), F.col("order_date").between(F.lit(first), F.lit(last))
        orders = fact.where(in_period).select("order_id").unionByName(rebuilt.where(in_period).select("order_id")).distinct()
        orders = self.store.stage("restated_orders", orders, run_id)
        dates = fact.join(orders, "order_id", "left_semi").select("order_date")
        restated = self.store.replace_rows("fct_order_items", rebuilt.join(orders, "order_id", "left_semi"), run_id, ["order_id"], *FACT_CLUSTER, gone=orders)
        daily = self.store.current("fct_daily_sales")
        if daily is None:
            self.store.stage("fct_daily_sales", fct_daily_sales(restated), run_id)
        else:
            dates = dates.unionByName(restated.join(orders, "order_id", "left_semi").select("order_date")).distinct()
            renewed = fct_daily_sales(restated.join(dates, "order_date", "left_semi"))
            self.store.stage("fct_daily_sales", daily.join(dates, "order_date", "left_anti").unionByName(renewed), run_id)
        self.store.commit(run_id, attempt, self.store.last_as_of)

    def table(self, name: str) -> DataFrame | None:
        return self.store.current(name)


def visible_full_build(spark: SparkSession, feeds: Feeds, ctx: RunContext, history: DataFrame) -> RetailRun:
    """A lazily composed full rebuild from the rows visible at ``ctx``, with a given history."""
    return RetailRun(spark, feeds.visible_at(ctx.as_of), ctx, history=history)


def replay_stops(runs: list[RunContext], stage: str) -> dict[tuple[int, int], str]:
    """Stop every aborted attempt of the schedule at ``stage``."""
    return {(r.run_id, r.attempt): stage for r in runs if r.outcome == "aborted"}


def as_of_list(runs: list[RunContext]) -> list[dt.datetime]:
    return [r.as_of for r in runs]

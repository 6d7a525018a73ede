"""Product history (type 2) over the load schedule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.context import RunContext
from tidemark.operators.gates import label_failures
from tidemark.operators.history import (
    arrival_index, best_so_far, newest_first_ranking, scd2_snapshot, versions_from_states,
)
from tidemark.plans.bronze import type_customers, type_products
from tidemark.plans.silver import clean_customers, clean_products, customer_rules, product_rules

SNAPSHOT_CHECK_COLUMNS = ["product_name", "category", "unit_price"]
CUSTOMER_CHECK_COLUMNS = ["first_name", "last_name", "email", "country_code", "signup_date"]
SNAPSHOT_COLUMNS = ["version_id", "product_id", *SNAPSHOT_CHECK_COLUMNS, "valid_from", "valid_to"]


def snapshot_step(history: DataFrame | None, accepted_products: DataFrame, ctx: RunContext) -> DataFrame:
    """Advance the history by one run: the accepted products as the run sees them,
    compared with the open versions at the run's start time."""
    return scd2_snapshot(
        history, accepted_products, ["product_id"], SNAPSHOT_CHECK_COLUMNS, ctx.as_of,
        invalidate_hard_deletes=True,
    ).select(*SNAPSHOT_COLUMNS)


def customer_step(history: DataFrame | None, accepted_customers: DataFrame, ctx: RunContext) -> DataFrame:
    """Advance the history of accepted customers by one run, on their cleaned values."""
    return scd2_snapshot(
        history, accepted_customers, ["customer_id"], CUSTOMER_CHECK_COLUMNS, ctx.as_of, invalidate_hard_deletes=True,
    ).select("version_id", "customer_id", *CUSTOMER_CHECK_COLUMNS, "valid_from", "valid_to")


def _history(rows: DataFrame, key: str, values: list[str], clean, rules, check_columns: list[str], runs: list[RunContext]) -> DataFrame:
    """The history that a snapshot of the accepted rows at every run would build, in one pass.

    Each feed row is assigned the first run that sees it. Per key and run, the
    kept row is the best row among all rows seen so far, in the order silver
    uses: newest source time (null newest), then the data columns. The gate
    decides whether that row is accepted. Changes of that state open and close
    versions at the run's start time. Equal to advancing a snapshot run by run,
    without a job per run.
    """
    starts = [r.as_of for r in runs]
    arrived = rows.filter(F.col(key).isNotNull()).withColumn("_arrival", arrival_index(F.col("_ingested_at"), starts)).filter(
        F.col("_arrival") < len(starts))
    ranking = [*newest_first_ranking(F.col("source_updated_at")), *[F.col(c) for c in values]]
    states = clean(best_so_far(arrived, [key], ranking, values, "_arrival"))
    states = label_failures(states, rules()).withColumn("_accepted", F.col("dq_failure_reason").isNull())
    return versions_from_states(states, [key], check_columns, "_accepted", starts).select(
        "version_id", key, *check_columns, "valid_from", "valid_to")


def product_history(raw_products: DataFrame, runs: list[RunContext]) -> DataFrame:
    """Type 2 history of accepted products over the schedule, in one pass."""
    return _history(type_products(raw_products, keep=("_ingested_at",)), "product_id", ["product_name", "category", "unit_price"],
                    clean_products, product_rules, SNAPSHOT_CHECK_COLUMNS, runs)


def customer_history(raw_customers: DataFrame, runs: list[RunContext]) -> DataFrame:
    """Type 2 history of accepted customers over the schedule, in one pass."""
    return _history(type_customers(raw_customers, keep=("_ingested_at",)), "customer_id", ["first_name", "last_name", "email", "country", "signup_date"],
                    clean_customers, customer_rules, CUSTOMER_CHECK_COLUMNS, runs)


def history_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The history as it stood right after the run starting at ``at``."""
    bound = F.lit(at).cast("timestamp_ntz")
    return history.filter(F.col("valid_from") <= bound).withColumn(
        "valid_to", F.when(F.col("valid_to") <= bound, F.col("valid_to"))
    )

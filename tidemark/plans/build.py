"""A full build: every layer stored in dependency order, then the check suite."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tidemark.checks.suite import run_checks, store_flagged_failures
from tidemark.context import RunContext
from tidemark.operators.gates import count_tables
from tidemark.plans.check_suite import all_checks, suite_tables
from tidemark.plans.pipeline import BUILD_TABLES, RetailRun
from tidemark.sources.feeds import Feeds
from tidemark.sources.tables import write_clustered, write_table

FACT_CLUSTER = ("order_date", ["order_id", "line_number"], {"order_item_key": ["order_id", "line_number"], "customer_key": ["customer_id"], "product_key": []})

# Layers grouped by dependency depth: every table depends only on earlier waves,
# so the tables of one wave are written concurrently.
BUILD_WAVES = [
    ["bronze_customers", "bronze_products", "bronze_orders", "dim_dates", "products_snapshot"],
    ["int_customers", "int_products"],
    ["silver_customers", "silver_products"],
    ["int_orders", "dim_customers", "dim_products"],
    ["silver_orders", "int_order_items"],
    ["silver_order_items", "silver_quarantine", "fct_order_items"],
    ["fct_daily_sales"],
    ["dq_layer_reconciliation"],
]


def materialize(run: RetailRun, waves: list[list[str]] = BUILD_WAVES, threads: int = 4) -> RetailRun:
    """Store every layer wave by wave; the jobs of one wave run concurrently."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for wave in waves:
            list(pool.map(run.table, wave))
    return run


def storing(root: str):
    """A keep hook writing each layer under ``root`` and continuing from the stored copy."""
    def keep(name: str, df: DataFrame) -> DataFrame:
        path = f"{root.rstrip('/')}/{name}"
        if name == "fct_order_items":
            return write_clustered(df, path, *FACT_CLUSTER)
        return write_table(df, path)
    return keep


def build(spark: SparkSession, feeds: Feeds, ctx: RunContext, root: str,
          schedule: list[RunContext] | None = None, history: DataFrame | None = None,
          bronze_orders: DataFrame | None = None) -> RetailRun:
    """Write all fifteen tables (and the labelled stages) under ``root``."""
    run = RetailRun(spark, feeds, ctx, schedule=schedule, history=history,
                    bronze_orders=bronze_orders, keep=storing(root))
    return materialize(run)


def check_build(run: RetailRun, root: str, ctx: RunContext) -> DataFrame:
    """Run the suite on a stored build, store flagged failures and the results."""
    tables = suite_tables(run)
    checks = all_checks(ctx)
    stored = store_flagged_failures(tables, checks, f"{root.rstrip('/')}/_check_failures")
    return write_table(run_checks(tables, checks, stored), f"{root.rstrip('/')}/_check_results")


def table_sizes(run: RetailRun) -> DataFrame:
    return count_tables({name: run.table(name) for name in BUILD_TABLES})

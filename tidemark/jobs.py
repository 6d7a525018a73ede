"""Runnable jobs: each reads the landed feeds under a folder and returns a DataFrame.

Every job takes ``(spark, feeds_dir)``, where ``feeds_dir`` holds the Parquet
landing tables ``raw_customers``, ``raw_products``, ``raw_orders`` and
``load_runs``. Full-build jobs use the last scheduled run as their context
(its start time is "now", its batch id stamps the rows) and the product
history that snapshots at every scheduled run would build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import last_run, schedule
from tidemark.functions import clean_email, clean_name, conform_country as conform_country_expr, is_valid_email
from tidemark.plans.bronze import BRONZE_ORDER_COLUMNS, bronze_orders as bronze_orders_table
from tidemark.plans.gold import FACT_COLUMNS
from tidemark.plans.pipeline import RetailRun
from tidemark.session import configure
from tidemark.sources.feeds import read_feeds


def retail_run(spark: SparkSession, feeds_dir: str) -> RetailRun:
    """The lazily composed full build over the feeds, as of the last scheduled run."""
    configure(spark)
    feeds = read_feeds(spark, feeds_dir)
    return RetailRun(spark, feeds, last_run(feeds.runs), schedule=schedule(feeds.runs))


def stored_table(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Store one table of the build in a new folder under the checkpoint root and return it read back."""
    from tidemark.plans.build import storing
    from tidemark.session import new_workspace

    run = retail_run(spark, feeds_dir)
    table = run.table(name)
    if name == "bronze_orders":
        table = bronze_orders_table(run.feeds.orders, run.ctx, with_payload=True)
    return storing(new_workspace(spark, "tables"))(name, table).select(*run.table(name).columns)


# ---- bronze ----------------------------------------------------------------

def bronze_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every customer feed row, typed and audit-stamped."""
    return stored_table(spark, feeds_dir, "bronze_customers")


def bronze_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every product catalog row, typed and audit-stamped."""
    return stored_table(spark, feeds_dir, "bronze_products")


def bronze_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Full refresh of bronze orders: one row per distinct record hash."""
    return stored_table(spark, feeds_dir, "bronze_orders").select(*BRONZE_ORDER_COLUMNS)


# ---- conforming helpers over the customer feed ------------------------------

def conform_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each distinct free-text country value with its ISO code (XX when unknown)."""
    configure(spark)
    raw = read_feeds(spark, feeds_dir).customers
    return raw.select("country").distinct().select("country", conform_country_expr("country").alias("country_code"))


def repair_email(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each distinct email value, repaired, with its validity flag."""
    configure(spark)
    raw = read_feeds(spark, feeds_dir).customers
    return raw.select("email").distinct().select(
        "email", clean_email("email").alias("email_clean"), is_valid_email("email").alias("has_valid_email")
    )


def clean_names(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each distinct non-null first or last name, trimmed and capitalised word by word."""
    configure(spark)
    raw = read_feeds(spark, feeds_dir).customers
    names = raw.select(F.col("first_name").alias("name")).unionByName(raw.select(F.col("last_name").alias("name")))
    return names.filter(F.col("name").isNotNull()).distinct().select("name", clean_name("name").alias("name_clean"))


# ---- silver ----------------------------------------------------------------

def silver_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One trusted row per customer id: newest version, names, email and country repaired, gated."""
    return retail_run(spark, feeds_dir).silver_customers


def silver_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One trusted current row per product id: newest version, name trimmed, category defaulted, gated."""
    return retail_run(spark, feeds_dir).silver_products


def silver_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Newest version per order with typed payload fields, channel and promo repaired, gated."""
    return retail_run(spark, feeds_dir).silver_orders


def silver_order_items(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted lines of accepted orders: one per item array element, 0-based position, gated."""
    return retail_run(spark, feeds_dir).silver_order_items


def silver_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every rejected customer, product, order and order line with its reason, batch and time."""
    return stored_table(spark, feeds_dir, "silver_quarantine")


def quarantine_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rejects per entity and reason, with the reason's share of the entity's
    deduplicated rows (for lines: all flattened lines of accepted orders)."""
    from tidemark.plans.health import quarantine_summary as summary

    return summary(retail_run(spark, feeds_dir))


# ---- history and gold --------------------------------------------------------

def products_snapshot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type 2 history of accepted products, advanced by one snapshot per scheduled run
    and persisted between runs. Other jobs use ``product_history``, the same
    history computed in a single pass (the tests hold the two equal)."""
    from tidemark.plans.schedule import HISTORY_ONLY

    pipeline, _ = _replay(spark, feeds_dir, HISTORY_ONLY, "products_snapshot")
    return pipeline.table("products_snapshot")


def dim_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type 2 products: first versions backdated to 1900-01-01, open versions ending 9999-12-31."""
    return stored_table(spark, feeds_dir, "dim_products")


def dim_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type 1 customers with a surrogate key, full name and days since signup."""
    return stored_table(spark, feeds_dir, "dim_customers")


def dim_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Calendar from 2023-01-01 to 2026-12-31 with the last run's day flagged as current."""
    return retail_run(spark, feeds_dir).dim_dates


def fct_order_items(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted order lines priced at order time through the product history, with dimension keys."""
    return stored_table(spark, feeds_dir, "fct_order_items").select(*FACT_COLUMNS)


def fct_daily_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per order date and channel: orders, lines, customers, units, gross and promo revenue, average order."""
    return stored_table(spark, feeds_dir, "fct_daily_sales")


def dq_layer_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Row counts of eleven layer tables, with silver reject counts and rejection percentages."""
    return stored_table(spark, feeds_dir, "dq_layer_reconciliation")


# ---- builds -------------------------------------------------------------------

def full_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build and store every layer in one run, run the check suite, and report
    the row count of each stored table."""
    from tidemark.plans.build import build, check_build, table_sizes
    from tidemark.session import new_workspace

    configure(spark)
    feeds = read_feeds(spark, feeds_dir)
    ctx = last_run(feeds.runs)
    root = new_workspace(spark, "full_build")
    run = build(spark, feeds, ctx, root, schedule=schedule(feeds.runs))
    check_build(run, root, ctx)
    return table_sizes(run)


# ---- checks -------------------------------------------------------------------

def _checks():
    from tidemark.checks import core
    return core


def bronze_check_suite(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The twelve bronze checks with failures and status each."""
    from tidemark.checks.suite import run_checks
    from tidemark.plans.check_suite import bronze_checks

    run = retail_run(spark, feeds_dir)
    tables = {n: run.table(n) for n in ["bronze_customers", "bronze_products", "bronze_orders"]}
    return run_checks(tables, bronze_checks(run.ctx)).select(
        "table_name", "check_name", "column_name", "failures", "status"
    )


def check_bronze_emails(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bronze customer emails that are present but malformed (one row per bronze row)."""
    return _checks().check_valid_email(retail_run(spark, feeds_dir).bronze_customers, "email")


def check_negative_prices(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Negative bronze unit prices with how often each occurs."""
    return _checks().check_not_negative(retail_run(spark, feeds_dir).bronze_products, "unit_price")


def check_future_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bronze order times later than the last run's start plus one day."""
    run = retail_run(spark, feeds_dir)
    return _checks().check_not_in_future(run.bronze_orders, "order_ts", run.ctx.as_of, 1)


def check_unique_record_hash(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Record hashes held by more than one bronze order row."""
    return _checks().check_unique(retail_run(spark, feeds_dir).bronze_orders, "_record_hash")


TRIMMED_COLUMNS = [
    ("silver_customers", "first_name"), ("silver_customers", "last_name"),
    ("silver_products", "product_name"), ("silver_products", "category"),
    ("dim_customers", "full_name"),
]


def check_trimmed_text(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Padded values in the cleaned name, category and full-name columns."""
    run = retail_run(spark, feeds_dir)
    parts = [
        _checks().check_trimmed(run.table(t), c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "failing_value", "occurrences"
        )
        for t, c in TRIMMED_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_email_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The share of accepted customers with an email, when below three quarters."""
    return _checks().check_not_null_proportion(retail_run(spark, feeds_dir).silver_customers, "email", 0.75)


def check_unknown_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted customers whose country could not be conformed (XX)."""
    sc = retail_run(spark, feeds_dir).silver_customers
    return _checks().check_not_in_set(sc, "country_code", ["XX"]).select("customer_id", "country_code")


def check_other_channel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted orders from an unrecognised sales channel."""
    so = retail_run(spark, feeds_dir).silver_orders
    return _checks().check_not_in_set(so, "order_channel", ["other"]).select("order_id", "order_channel")


def check_promo_has_code(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted orders flagged as promo without a promo code."""
    so = retail_run(spark, feeds_dir).silver_orders
    return _checks().check_expression(so, ~F.col("promo_applied") | F.col("promo_code").isNotNull()).select(
        "order_id", "promo_applied", "promo_code"
    )


def check_order_count_range(spark: SparkSession, feeds_dir: str, lo: int = 100, hi: int = 100_000) -> DataFrame:
    """The accepted order count when it falls outside the bounds."""
    return _checks().check_row_count_between(retail_run(spark, feeds_dir).silver_orders, lo, hi)


def check_order_line_unique(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines whose (order_id, line_number) pair repeats."""
    return _checks().check_unique_combination(
        retail_run(spark, feeds_dir).silver_order_items, ["order_id", "line_number"]
    )


def check_item_parents(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted lines whose order or product is missing from its accepted parent table."""
    run = retail_run(spark, feeds_dir)
    items = run.silver_order_items
    core = _checks()
    orphans_order = core.check_relationships(items, "order_id", run.silver_orders, "order_id").select(
        F.lit("order_id").alias("relation"), "order_id", "line_number", F.col("order_id").alias("key_value")
    )
    orphans_product = core.check_relationships(items, "product_id", run.silver_products, "product_id").select(
        F.lit("product_id").alias("relation"), "order_id", "line_number", F.col("product_id").alias("key_value")
    )
    return orphans_order.unionByName(orphans_product)


def check_quantity_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted lines with a quantity outside 1 to 100."""
    items = retail_run(spark, feeds_dir).silver_order_items
    return _checks().check_values_between(items, "quantity", 1, 100).select("order_id", "line_number", "quantity")


def check_price_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted products with a unit price outside 0.01 to 10,000."""
    products = retail_run(spark, feeds_dir).silver_products
    return _checks().check_values_between(products, "unit_price", 0.01, 10000).select("product_id", "unit_price")


def check_dimension_shapes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Country codes that are not two letters, and a calendar without its expected days."""
    from tidemark.plans.check_suite import EXPECTED_CALENDAR_DAYS

    run = retail_run(spark, feeds_dir)
    core = _checks()
    codes = core.check_length_between(run.dim_customers, "country_code", 2, 2).select(
        F.lit("country_code_length").alias("check_name"), F.col("country_code").alias("detail")
    )
    days = core.check_row_count_equals(run.dim_dates, EXPECTED_CALENDAR_DAYS).select(
        F.lit("date_count").alias("check_name"), F.col("row_count").cast("string").alias("detail")
    )
    return codes.unionByName(days)


def check_fact_sum_matches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total fact line amounts against total daily gross revenue, beyond one cent."""
    run = retail_run(spark, feeds_dir)
    return _checks().check_sum_matches(run.fct_order_items, "line_amount", run.fct_daily_sales, "gross_revenue", 0.01)


def check_fact_line_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows against accepted lines: rows lost or doubled by the point-in-time join."""
    run = retail_run(spark, feeds_dir)
    return _checks().check_counts_match(run.fct_order_items, run.silver_order_items)


def check_daily_reconciles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily sales revenue and units against the fact, when they disagree."""
    run = retail_run(spark, feeds_dir)
    return _checks().check_aggregate_reconciles(run.fct_daily_sales, run.fct_order_items)


def check_no_overlap(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs of versions of one product whose validity windows overlap."""
    return _checks().check_no_overlap(retail_run(spark, feeds_dir).dim_products, "product_id", "product_key")


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    from tidemark.checks.suite import store_failures
    from tidemark.session import new_workspace

    return store_failures(df, f"{new_workspace(spark, 'check_failures')}/{name}")


def check_flatten_complete(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted orders whose flattened lines (kept or rejected) differ from the array length; stored."""
    run = retail_run(spark, feeds_dir)
    return _stored(spark, "check_flatten_complete",
                   _checks().check_flatten_complete(run.silver_orders, run.int_order_items))


def check_orders_without_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted orders with no accepted line; stored. Warns on any, errors above 25 (see run_checks)."""
    run = retail_run(spark, feeds_dir)
    return _stored(spark, "check_orders_without_lines",
                   _checks().check_has_children(run.silver_orders, run.silver_order_items))


def check_quarantine_rate(spark: SparkSession, feeds_dir: str, max_pct: float = 20.0) -> DataFrame:
    """Health rows rejecting more than the allowed percentage; stored."""
    run = retail_run(spark, feeds_dir)
    return _stored(spark, "check_quarantine_rate",
                   _checks().check_quarantine_rate(run.dq_layer_reconciliation, max_pct))


def check_health_bounds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Health rows with a rejection percentage out of range (error) or above ten (warn)."""
    dq = retail_run(spark, feeds_dir).dq_layer_reconciliation
    pct = F.col("rejected_pct")
    out_of_range = dq.filter((pct < 0) | (pct > 100)).select(F.lit("pct_range").alias("check_name"), "model_name", "rejected_pct")
    high = dq.filter(pct > 10).select(F.lit("pct_warn").alias("check_name"), "model_name", "rejected_pct")
    return out_of_range.unionByName(high)


def run_checks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build and store every layer, then run all 141 declared checks; one row per check."""
    from tidemark.plans.build import build, check_build
    from tidemark.session import new_workspace

    configure(spark)
    feeds = read_feeds(spark, feeds_dir)
    ctx = last_run(feeds.runs)
    root = new_workspace(spark, "run_checks")
    run = build(spark, feeds, ctx, root, schedule=schedule(feeds.runs))
    return check_build(run, root, ctx)


def publish_if_clean(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish fct_daily_sales only when the error-level reconciliation and rate checks pass."""
    from tidemark.checks.suite import Publisher, publish_if_clean as gate_and_publish
    from tidemark.plans.build import build
    from tidemark.session import checkpoint_root, new_workspace

    configure(spark)
    feeds = read_feeds(spark, feeds_dir)
    ctx = last_run(feeds.runs)
    root = new_workspace(spark, "publish")
    run = build(spark, feeds, ctx, f"{root}/build", schedule=schedule(feeds.runs))
    core = _checks()
    gates = {
        "check_fact_line_count": core.check_counts_match(run.fct_order_items, run.silver_order_items),
        "check_fact_sum_matches": core.check_sum_matches(run.fct_order_items, "line_amount", run.fct_daily_sales, "gross_revenue"),
        "check_daily_reconciles": core.check_aggregate_reconciles(run.fct_daily_sales, run.fct_order_items),
        "check_quarantine_rate": core.check_quarantine_rate(run.dq_layer_reconciliation, ctx.quarantine_error_pct),
    }
    # A lasting place, so a failed gate leaves the copy published before.
    return gate_and_publish(gates, run.fct_daily_sales, Publisher(spark, f"{checkpoint_root(spark)}/tidemark/published/fct_daily_sales"))


# ---- reports ------------------------------------------------------------------

def _analytics():
    from tidemark.plans import analytics
    return analytics


def revenue_by_category_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly revenue, units and orders per product category valid at order time."""
    return _analytics().revenue_by_category_month(retail_run(spark, feeds_dir).fct_order_items)


def customer_lifetime_value(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per customer: orders, lines, revenue, first and last order date and country."""
    run = retail_run(spark, feeds_dir)
    return _analytics().customer_lifetime_value(run.fct_order_items, run.dim_customers)


def top_products_by_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each month."""
    return _analytics().top_products_by_revenue(retail_run(spark, feeds_dir).fct_order_items)


def promo_effectiveness(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders, revenue, average order and revenue share per promo flag and code."""
    return _analytics().promo_effectiveness(retail_run(spark, feeds_dir).fct_order_items)


def replay_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders held in more than one bronze version, with how the versions differ."""
    from tidemark.plans.bronze import type_orders

    run = retail_run(spark, feeds_dir)
    return _analytics().replay_audit(run.bronze_orders, type_orders(run.feeds.orders))


def price_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every recorded product price change with its size."""
    return _analytics().price_changes(retail_run(spark, feeds_dir).dim_products)


def repricing_impact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly revenue at order-time prices against the same lines at current prices."""
    run = retail_run(spark, feeds_dir)
    return _analytics().repricing_impact(run.fct_order_items, run.dim_products)


def customer_cohorts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Signup-month cohorts: active customers, orders and revenue by months since signup."""
    run = retail_run(spark, feeds_dir)
    return _analytics().customer_cohorts(run.fct_order_items, run.dim_customers)


def revenue_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Channel-days more than three deviations from the channel's trailing 28-day mean."""
    return _analytics().revenue_anomalies(retail_run(spark, feeds_dir).fct_daily_sales)


def revenue_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly revenue per country, by the customer's country at order time and by today's."""
    from tidemark.plans.history import customer_history as history

    run = retail_run(spark, feeds_dir)
    return _analytics().revenue_by_country(run.fct_order_items, history(run.feeds.customers, run.schedule), run.dim_customers)


def products_bought_together(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift."""
    return _analytics().products_bought_together(stored_table(spark, feeds_dir, "fct_order_items"))


def payload_shape_drift(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every field and value type that order payloads hold, per month of arrival."""
    from tidemark.plans.payloads import payload_shapes

    configure(spark)
    return payload_shapes(read_feeds(spark, feeds_dir).orders, F.col("payload"), F.trunc("_ingested_at", "month"))


# ---- scheduled (incremental) runs -------------------------------------------------

def _replay(spark: SparkSession, feeds_dir: str, scope, name: str, include_aborted: bool = False,
            stop_stage: str | None = None):
    from tidemark.plans.schedule import ScheduledPipeline, replay_stops
    from tidemark.session import new_workspace

    configure(spark)
    feeds = read_feeds(spark, feeds_dir)
    runs = schedule(feeds.runs, include_aborted=include_aborted)
    pipeline = ScheduledPipeline(spark, feeds, new_workspace(spark, name), scope)
    stops = replay_stops(runs, stop_stage) if stop_stage else None
    return pipeline.replay(runs, stops), runs


def bronze_orders_incremental(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bronze orders after replaying the schedule with a one-day lookback load."""
    from tidemark.plans.schedule import BRONZE_ONLY

    pipeline, _ = _replay(spark, feeds_dir, BRONZE_ONLY, "bronze_orders_incremental")
    return pipeline.table("bronze_orders").select(*BRONZE_ORDER_COLUMNS)


def bronze_orders_restart(spark: SparkSession, feeds_dir: str, stop_stage: str = "bronze") -> DataFrame:
    """As the incremental load, but the aborted attempt runs and is stopped after
    writing its output and before recording completion; its rerun then resumes."""
    from tidemark.plans.schedule import BRONZE_ONLY

    pipeline, _ = _replay(spark, feeds_dir, BRONZE_ONLY, "bronze_orders_restart",
                          include_aborted=True, stop_stage=stop_stage)
    return pipeline.table("bronze_orders").select(*BRONZE_ORDER_COLUMNS)


def fct_order_items_incremental(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The fact kept run by run with a three-day lookback merge that never deletes."""
    from tidemark.plans.gold import FACT_COLUMNS
    from tidemark.plans.schedule import FACT_ONLY

    pipeline, _ = _replay(spark, feeds_dir, FACT_ONLY, "fct_order_items_incremental")
    return pipeline.table("fct_order_items").select(*FACT_COLUMNS)


def scheduled_runs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Replay every scheduled run of the whole pipeline; report final table sizes."""
    from tidemark.operators.gates import count_tables
    from tidemark.plans.pipeline import BUILD_TABLES
    from tidemark.plans.schedule import FULL

    pipeline, _ = _replay(spark, feeds_dir, FULL, "scheduled_runs")
    return count_tables({name: pipeline.table(name) for name in BUILD_TABLES})


def check_results_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The result of every declared check after each scheduled run."""
    from tidemark.plans.schedule import FULL

    pipeline, _ = _replay(spark, feeds_dir, FULL, "check_results_history")
    return pipeline.table("check_results").drop("severity")


def quarantine_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rejected rows per entity and reason as they stood after each scheduled run."""
    from tidemark.plans.schedule import FULL_WITHOUT_CHECKS

    pipeline, _ = _replay(spark, feeds_dir, FULL_WITHOUT_CHECKS, "quarantine_trend")
    return pipeline.table("quarantine_trend")


def run_next_load(spark: SparkSession, feeds_dir: str, root: str) -> int | None:
    """Execute the next scheduled run that is due, continuing the tables kept under ``root``.

    Call it once per load with the same ``root``, from any session. Returns the
    number of the run, or None when no run is due and the tables stay as they
    are. ``stored_tables`` then makes the tables readable by name.
    """
    from tidemark.plans.schedule import ScheduledPipeline

    configure(spark)
    feeds = read_feeds(spark, feeds_dir)
    done = ScheduledPipeline(spark, feeds, root).run_next(schedule(feeds.runs))
    return done.run_id if done else None


def stored_tables(spark: SparkSession, root: str) -> dict[str, dict[str, DataFrame]]:
    """The tables kept under ``root`` by layer and name; each is also a temporary view of its name."""
    from tidemark.plans.pipeline import BUILD_TABLES, layer_of
    from tidemark.sources.tables import TableStore

    configure(spark)
    store = TableStore(spark, root)
    store.recover()
    views = store.create_views()
    out: dict[str, dict[str, DataFrame]] = {"bronze": {}, "silver": {}, "gold": {}, "logs": {}}
    for name in views:
        if name in BUILD_TABLES or name == "customer_history":
            out[layer_of(name)][name] = store.current(name)
        elif name in ("check_results", "run_log", "quarantine_trend"):
            out["logs"][name] = store.current(name)
    return out


def next_scheduled_run(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load run after run into a new folder until none is due; the size of every table after each run."""
    from tidemark.session import new_workspace

    root = new_workspace(spark, "next_scheduled_run")
    while run_next_load(spark, feeds_dir, root) is not None:
        pass
    return stored_tables(spark, root)["logs"]["run_log"].select("run_id", "batch_id", "table_name", "row_count")


def customer_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type 2 history of accepted customers, advanced and persisted by every scheduled run."""
    from tidemark.plans.schedule import CUSTOMERS_ONLY

    pipeline, _ = _replay(spark, feeds_dir, CUSTOMERS_ONLY, "customer_history")
    return pipeline.table("customer_history")


def store_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly sales per store, from the store code carried into the incrementally kept fact."""
    from tidemark.plans.schedule import FACT_ONLY

    pipeline, _ = _replay(spark, feeds_dir, FACT_ONLY, "store_sales")
    return _analytics().store_sales(pipeline.table("fct_order_items"))


def restate_sales_period(spark: SparkSession, feeds_dir: str, first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """The incrementally kept fact after correcting all orders of a period from a full rebuild."""
    from tidemark.plans.schedule import FACT_ONLY, visible_full_build

    pipeline, runs = _replay(spark, feeds_dir, FACT_ONLY, "restate_sales_period")
    rebuilt = visible_full_build(spark, pipeline.feeds, runs[-1], pipeline.table("products_snapshot")).fct_order_items
    pipeline.restate(rebuilt, first, last)
    return pipeline.table("fct_order_items").select(*FACT_COLUMNS)


def incremental_vs_full_fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per order date where the incrementally kept fact differs from a full rebuild
    at the last run (same product history)."""
    from tidemark.plans.schedule import FACT_ONLY, visible_full_build

    pipeline, runs = _replay(spark, feeds_dir, FACT_ONLY, "incremental_vs_full_fact")
    full = visible_full_build(spark, pipeline.feeds, runs[-1], pipeline.table("products_snapshot")).fct_order_items
    inc = pipeline.table("fct_order_items")

    def per_day(df, side):
        return df.groupBy("order_date").agg(
            F.count(F.lit(1)).alias(f"{side}_lines"),
            F.sum("line_amount").cast("decimal(28,2)").alias(f"{side}_revenue"),
        )
    joined = per_day(full, "full").join(per_day(inc, "incremental"), "order_date", "full_outer")
    out = joined.select(
        "order_date",
        F.coalesce("full_lines", F.lit(0)).cast("bigint").alias("full_lines"),
        F.coalesce("incremental_lines", F.lit(0)).cast("bigint").alias("incremental_lines"),
        F.coalesce("full_revenue", F.lit(0)).cast("decimal(28,2)").alias("full_revenue"),
        F.coalesce("incremental_revenue", F.lit(0)).cast("decimal(28,2)").alias("incremental_revenue"),
    )
    return out.filter(
        (F.col("full_lines") != F.col("incremental_lines")) | (F.col("full_revenue") != F.col("incremental_revenue"))
    )


# ---- approximate reports and forecast ----------------------------------------------

def approx_daily_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct customers per order date and channel (theta sketch)."""
    from tidemark.plans.approx import approx_daily_customers as run_it
    return run_it(retail_run(spark, feeds_dir).fct_order_items)


def approx_distinct_carts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct cart ids per ingestion month (theta sketch)."""
    from tidemark.plans.approx import approx_distinct_carts as run_it
    configure(spark)
    return run_it(read_feeds(spark, feeds_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile order value per channel."""
    from tidemark.plans.approx import approx_order_value_quantiles as run_it
    return run_it(retail_run(spark, feeds_dir).fct_order_items)


def approx_top_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Products selling more than one percent of all units, with estimated units."""
    from tidemark.plans.approx import approx_top_products as run_it
    return run_it(retail_run(spark, feeds_dir).fct_order_items)


def daily_revenue_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Next 28 days of gross revenue per channel, with a band, from the daily sales history."""
    from tidemark.plans.forecast import daily_revenue_forecast as run_it
    return run_it(stored_table(spark, feeds_dir, "fct_daily_sales"))

"""Gold: dimensions, the order-line fact and the daily aggregate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import RunContext
from tidemark.functions import surrogate_key
from tidemark.operators.calendar import date_spine
from tidemark.operators.gates import REASON
from tidemark.operators.history import point_in_time_join, validity_windows
from tidemark.plans.silver import AUDIT, ORDER_ATTRIBUTES, SILVER_ITEM_COLUMNS, carried_columns

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "first_name", "last_name", "full_name", "email",
    "has_valid_email", "country_code", "signup_date", "days_since_signup",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_name", "category", "unit_price",
    "valid_from", "valid_to", "is_current",
]
FACT_COLUMNS = [
    "order_item_key", "order_id", "line_number", "customer_key", "product_key", "customer_id",
    "product_id", "order_date", "order_ts", "order_channel", "order_device", "promo_applied",
    "promo_code", "product_category", "quantity", "unit_price", "line_amount",
]
DAILY_COLUMNS = [
    "order_date", "order_channel", "order_count", "line_count", "customer_count", "units_sold",
    "gross_revenue", "promo_revenue", "avg_order_value",
]
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def dim_customers(customers: DataFrame, ctx: RunContext) -> DataFrame:
    """Type 1 customers with a surrogate key, full name and days since signup."""
    return customers.select(
        surrogate_key(customers, ["customer_id"]).alias("customer_key"),
        "customer_id", "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email", "has_valid_email", "country_code", "signup_date",
        F.datediff(ctx.as_of_date_lit(), F.col("signup_date")).alias("days_since_signup"),
    )


def dim_products(history: DataFrame) -> DataFrame:
    """Type 2 products: backdated first versions, open ends at 9999-12-31; the key
    hashes the product id and the backdated start."""
    windows = validity_windows(history, ["product_id"])
    return windows.select(
        surrogate_key(windows, ["product_id", "valid_from"]).alias("product_key"),
        "product_id", "product_name", "category", "unit_price", "valid_from", "valid_to", "is_current",
    )


def dim_dates(spark: SparkSession, ctx: RunContext, start: dt.date = CALENDAR_START,
              end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    d = F.col("date_key")
    return date_spine(spark, start, end + dt.timedelta(days=1), "date_key").select(
        "date_key",
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("calendar_month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        (d == ctx.as_of_date_lit()).alias("is_current_day"),
    )


def fct_order_items(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted lines priced at order time.

    ``lines`` are accepted order lines carrying their order's attributes. The
    customer join and the point-in-time product join are equi-joins (with a
    range residual for the product version); the planner broadcasts a
    dimension when its measured size allows and otherwise shuffles with
    skewed keys (a reseller account, best-selling products) split. The customer
    key follows from the id, so the join moves ids only. Columns that the order
    feed gained later come last.
    """
    carried = carried_columns(lines, SILVER_ITEM_COLUMNS, ORDER_ATTRIBUTES, AUDIT, [REASON])
    with_customer = lines.join(customers.select("customer_id"), "customer_id", "inner")
    versions = products.select(
        "product_id", "product_key", F.col("category").alias("product_category"), "unit_price",
        "valid_from", "valid_to",
    )
    priced = point_in_time_join(with_customer, versions, ["product_id"], "order_ts")
    return priced.select(
        surrogate_key(priced, ["order_id", "line_number"]).alias("order_item_key"),
        "order_id", "line_number", surrogate_key(priced, ["customer_id"]).alias("customer_key"), "product_key", "customer_id", "product_id",
        "order_date", "order_ts", "order_channel", "order_device", "promo_applied", "promo_code",
        "product_category", "quantity", "unit_price",
        F.round(F.col("quantity") * F.col("unit_price"), 2).cast("decimal(18,2)").alias("line_amount"),
        *carried,
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """The fact at order grain: one row per order with its lines, units and revenue."""
    return fact.groupBy("order_id", "order_date", "order_channel", "customer_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("line_amount").alias("revenue"),
        F.sum(F.when(F.col("promo_applied"), F.col("line_amount")).otherwise(F.lit(0))).alias("promo_revenue"),
    )


def fct_daily_sales(fact: DataFrame) -> DataFrame:
    """Per order date and channel: orders, lines, customers, units, revenue.

    Aggregates to order grain first (an order has one date, channel and
    customer), so distinct orders become a plain count and only customers
    need a distinct aggregate.
    """
    orders = order_totals(fact)
    daily = orders.groupBy("order_date", "order_channel").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("line_count").alias("line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast("decimal(28,2)").alias("gross_revenue"),
        F.coalesce(F.sum("promo_revenue"), F.lit(0)).cast("decimal(28,2)").alias("promo_revenue"),
    )
    return daily.withColumn(
        "avg_order_value",
        F.round(F.try_divide(F.col("gross_revenue"), F.col("order_count")), 2).cast("decimal(28,2)"),
    ).select(*DAILY_COLUMNS)

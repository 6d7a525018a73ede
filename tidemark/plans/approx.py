"""Approximate reports: sketches that stay small however large the groups grow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import parse_json
from tidemark.operators.sketches import approx_distinct, heavy_hitters


def approx_daily_customers(fact: DataFrame, lg_nominal_entries: int = 12) -> DataFrame:
    """Estimated distinct customers per order date and channel (exact up to 4,096 per group
    at the default size, about 1.6% standard error beyond)."""
    return approx_distinct(fact, ["order_date", "order_channel"], "customer_id", lg_nominal_entries, "est_customers")


def approx_distinct_carts(raw_orders: DataFrame, lg_nominal_entries: int = 16) -> DataFrame:
    """Estimated distinct cart ids per ingestion month, from payloads that are JSON objects
    with a text ``cart_id`` (exact up to 65,536 per month, about 0.4% error beyond)."""
    month = F.trunc(F.col("_ingested_at"), "month").alias("ingest_month")
    # Only an object has a value at this path. The filter stays behind the generator, so a payload is parsed once.
    found = raw_orders.select(month, F.explode(F.array(F.try_variant_get(parse_json("payload"), "$.cart_id", "variant"))).alias("cart"))
    carts = found.select("ingest_month", F.when(F.schema_of_variant("cart") == "STRING", F.try_variant_get("cart", "$", "string")).alias("cart_id")).filter(
        F.col("cart_id").isNotNull())
    return approx_distinct(carts, ["ingest_month"], "cart_id", lg_nominal_entries, "est_carts")


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile order value per channel; each is an actual order
    value whose rank is within order_count/accuracy of the target rank."""
    orders = fact.groupBy("order_id", "order_channel").agg(F.sum("line_amount").cast("double").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("order_channel").agg(F.count(F.lit(1)).alias("order_count"), q.alias("q")).select(
        "order_channel", "order_count",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_top_products(fact: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Products selling more than ``share`` of all units, with estimated units.

    With ``k`` counters an estimate is at most N/(k+1) below the truth and never
    above it, so reporting estimates above ``share - 1/(k+1)`` of N includes every
    product above ``share`` and none at or below ``share - 1/(k+1)``.
    """
    total = fact.agg(F.sum("quantity")).scalar()
    est = heavy_hitters(fact, "product_id", "quantity", k)
    threshold = total * F.lit(share - 1 / (k + 1))
    return est.filter(F.col("estimate") > threshold).select(
        F.col("item").alias("product_id"), F.col("estimate").cast("bigint").alias("est_units")
    )

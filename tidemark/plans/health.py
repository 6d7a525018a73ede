"""Health table: row counts per layer with silver reject rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.context import RunContext
from tidemark.operators.gates import REASON, count_tables

LAYER_TABLES = [
    ("bronze", "bronze_customers"), ("bronze", "bronze_products"), ("bronze", "bronze_orders"),
    ("silver", "silver_customers"), ("silver", "silver_products"), ("silver", "silver_orders"),
    ("silver", "silver_order_items"),
    ("gold", "dim_customers"), ("gold", "dim_products"), ("gold", "fct_order_items"),
    ("gold", "fct_daily_sales"),
]
SILVER_ENTITY = {
    "silver_customers": "customer", "silver_products": "product",
    "silver_orders": "order", "silver_order_items": "order_item",
}


def rejected_pct(rejected, rows):
    """round(100 * rejected / (rows + rejected), 2) in exact decimal; null for 0/0."""
    num = F.col(rejected).cast("decimal(20,0)") * F.lit(100)
    den = (F.col(rows) + F.col(rejected)).cast("decimal(20,0)")
    return F.round(F.try_divide(num, F.when(den != 0, den)), 2).cast("decimal(5,2)")


def dq_layer_reconciliation(tables: dict[str, DataFrame], quarantine: DataFrame, ctx: RunContext) -> DataFrame:
    layers = F.create_map(*[F.lit(x) for layer, name in LAYER_TABLES for x in (name, layer)])
    counts = count_tables({name: tables[name] for _, name in LAYER_TABLES}).select(
        layers[F.col("table_name")].alias("layer"), F.col("table_name").alias("model_name"), "row_count")
    entity_map = F.create_map(*[x for k, v in SILVER_ENTITY.items() for x in (F.lit(k), F.lit(v))])
    rejects = quarantine.groupBy("entity").agg(F.count(F.lit(1)).alias("rejected_row_count"))
    joined = counts.withColumn("entity", F.try_element_at(entity_map, F.col("model_name"))).join(
        rejects, "entity", "left"
    )
    return joined.select(
        "layer", "model_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.coalesce(F.col("rejected_row_count"), F.lit(0)).cast("bigint").alias("rejected_row_count"),
    ).withColumn("rejected_pct", rejected_pct("rejected_row_count", "row_count")).withColumn(
        "measured_at", ctx.as_of_lit()
    )


def quarantine_summary(run) -> DataFrame:
    """Rejects per entity and reason, with the reason's share of the entity's
    deduplicated rows (for lines: all flattened lines of accepted orders)."""
    labelled = {"customer": run.int_customers, "product": run.int_products, "order": run.int_orders, "order_item": run.int_order_items}
    rows = reduce(DataFrame.unionAll, [df.select(F.lit(entity).alias("entity"), REASON) for entity, df in labelled.items()])
    reasons = rows.groupBy("entity", REASON).agg(F.count("*").alias("rejected_rows"))
    entity_rows = F.sum("rejected_rows").over(Window.partitionBy("entity"))
    share = F.round(F.col("rejected_rows").cast("decimal(20,0)") * F.lit(100) / F.col("entity_rows").cast("decimal(20,0)"), 2)
    return reasons.withColumn("entity_rows", entity_rows).where(F.col(REASON).isNotNull()).select(
        "entity", REASON, "rejected_rows", "entity_rows", share.cast("decimal(5,2)").alias("pct_of_entity"))

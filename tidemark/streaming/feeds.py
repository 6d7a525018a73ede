"""Streaming jobs over landing files of the retail feeds.

Each job reads a folder of landed Parquet files as a file stream with a
declared schema, keeps per-key state in Spark's state store through a
streaming aggregation, and writes updated keys to a ``KeyedSink``. Ordering
structs make every aggregation independent of arrival order and batch size:
the state per key is the minimum of a struct whose field order encodes
"which row wins".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tidemark.functions import conform_enum, json_field, parse_json
from tidemark.operators.gates import label_failures
from tidemark.operators.history import newest_first_ranking
from tidemark.plans.bronze import type_customers, type_orders, type_products
from tidemark.plans.silver import clean_products, product_rules
from tidemark.sources.feeds import CUSTOMER_FEED_COLUMNS, ORDER_FEED_COLUMNS, PRODUCT_FEED_COLUMNS
from tidemark.streaming.sinks import KeyedSink, run_available


def feed_schema(columns: list[str]) -> StructType:
    return StructType(
        [StructField(c, StringType()) for c in columns + ["_source_file"]]
        + [StructField("_ingested_at", TimestampNTZType())]
    )


ORDER_SCHEMA = feed_schema(ORDER_FEED_COLUMNS)
CUSTOMER_SCHEMA = feed_schema(CUSTOMER_FEED_COLUMNS)
PRODUCT_SCHEMA = feed_schema(PRODUCT_FEED_COLUMNS)


def read_landing_stream(spark: SparkSession, source_dir: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def newest_first_key(ts: Column) -> list[Column]:
    """Struct fields ordering a null time first, then newer times first."""
    has_ts, neg_ts = newest_first_ranking(ts)
    return [has_ts.alias("_has_ts"), neg_ts.alias("_neg_ts")]


def _run(spark, updates, work_dir, keys):
    sink = KeyedSink(spark, f"{work_dir}/sink", keys)
    run_available(spark, updates, sink, f"{work_dir}/checkpoint")
    return sink


def stream_bronze_orders(spark: SparkSession, source_dir: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze orders from a stream of landing files: one row per record hash, holding
    the earliest-arrived copy (ties by customer text, then store code)."""
    typed = type_orders(read_landing_stream(spark, source_dir, ORDER_SCHEMA, max_files_per_trigger))
    best = typed.groupBy("_record_hash").agg(F.min(F.struct(
        "_ingested_at", "_customer_text", "store_code", "order_id", "customer_id", "order_ts", "payload_text"
    )).alias("best"))
    view = _run(spark, best, work_dir, ["_record_hash"]).view(best.schema)
    return view.select("best.order_id", "best.customer_id", "best.order_ts", "best.payload_text",
                       "best.store_code", "_record_hash")


def order_row_reason(typed: DataFrame) -> DataFrame:
    """The first failing row-level order rule, or 'ok'."""
    labelled = label_failures(typed.withColumn("_payload", parse_json("payload_text")), [
        ("missing_order_id", F.col("order_id").isNull()),
        ("unparseable_order_ts", F.col("order_ts").isNull()),
        ("malformed_json_payload", F.col("_payload").isNull()),
    ], reason_col="reason")
    return labelled.withColumn("reason", F.coalesce(F.col("reason"), F.lit("ok")))


def stream_file_rejections(spark: SparkSession, source_dir: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per landing file and reason, the count of order rows failing the row-level rules."""
    typed = type_orders(read_landing_stream(spark, source_dir, ORDER_SCHEMA, max_files_per_trigger),
                        keep=("_source_file",))
    counts = order_row_reason(typed).groupBy("_source_file", "reason").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return _run(spark, counts, work_dir, ["_source_file", "reason"]).view(counts.schema)


def stream_daily_channel_orders(spark: SparkSession, source_dir: str, work_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct orders per order date and channel, counting only each order's newest version."""
    typed = type_orders(read_landing_stream(spark, source_dir, ORDER_SCHEMA, max_files_per_trigger))
    usable = typed.withColumn("_payload", parse_json("payload_text")).filter(
        F.col("order_id").isNotNull() & F.col("order_ts").isNotNull() & F.col("_payload").isNotNull()
    )
    versions = usable.select(
        "order_id",
        F.struct(
            (-F.unix_micros(F.col("order_ts").cast("timestamp"))).alias("_neg_ts"),
            F.col("payload_text"),
            F.to_date("order_ts").alias("order_date"),
            conform_enum(json_field("_payload", "$.channel")).alias("order_channel"),
        ).alias("v"),
    )
    best = versions.groupBy("order_id").agg(F.min("v").alias("best"))
    per_order = _run(spark, best, work_dir, ["order_id"]).view(best.schema)
    return per_order.groupBy(F.col("best.order_date").alias("order_date"),
                             F.col("best.order_channel").alias("order_channel")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


def stream_late_arrivals(spark: SparkSession, source_dir: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per ingestion day: rows with a typed order time, rows later than the one- and
    three-day lookbacks allow, and the largest delay in whole hours (rounded down)."""
    typed = type_orders(read_landing_stream(spark, source_dir, ORDER_SCHEMA, max_files_per_trigger))
    rows = typed.filter(F.col("order_ts").isNotNull())
    ing, ts = F.col("_ingested_at"), F.col("order_ts")
    delay_hours = F.floor(
        (F.unix_micros(ing.cast("timestamp")) - F.unix_micros(ts.cast("timestamp"))) / F.lit(3_600_000_000)
    )
    per_day = rows.groupBy(F.to_date(ing).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts < ing - F.expr("INTERVAL 1 DAY")).cast("bigint").alias("late_1d"),
        F.count_if(ts < ing - F.expr("INTERVAL 3 DAYS")).cast("bigint").alias("late_3d"),
        F.max(delay_hours).cast("bigint").alias("max_delay_hours"),
    )
    return _run(spark, per_day, work_dir, ["ingest_date"]).view(per_day.schema)


def stream_customer_latest(spark: SparkSession, source_dir: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The newest version of each customer, whatever the arrival order."""
    typed = type_customers(read_landing_stream(spark, source_dir, CUSTOMER_SCHEMA, max_files_per_trigger))
    ts = F.col("source_updated_at")
    best = typed.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min(F.struct(
        *newest_first_key(ts), "first_name", "last_name", "email", "country", "signup_date", "source_updated_at",
    )).alias("best"))
    view = _run(spark, best, work_dir, ["customer_id"]).view(best.schema)
    return view.select("customer_id", "best.first_name", "best.last_name", "best.email", "best.country",
                       "best.signup_date", "best.source_updated_at")


def stream_product_prices(spark: SparkSession, source_dir: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The current accepted price of each product; a product whose newest version is
    rejected has no row (a later bad version retracts it)."""
    typed = type_products(read_landing_stream(spark, source_dir, PRODUCT_SCHEMA, max_files_per_trigger))
    ts = F.col("source_updated_at")
    best = typed.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.min(F.struct(
        *newest_first_key(ts), "product_name", "category", "unit_price",
    )).alias("best"))
    view = _run(spark, best, work_dir, ["product_id"]).view(best.schema)
    current = clean_products(view.select("product_id", "best.product_name", "best.category", "best.unit_price"))
    gated = label_failures(current, product_rules())
    return gated.filter(F.col("dq_failure_reason").isNull()).select(
        "product_id", "product_name", "category", "unit_price"
    )

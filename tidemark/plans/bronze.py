"""Bronze: typed, audit-stamped landing rows. Nothing is dropped or fixed here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.context import RunContext
from tidemark.functions import lenient_date, lenient_timestamp, money, parse_json, surrogate_key, whole_number

CUSTOMER_HASH = ["customer_id", "source_updated_at"]
PRODUCT_HASH = ["product_id", "source_updated_at"]
ORDER_HASH = ["order_id", "order_ts", "payload_text"]

BRONZE_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_ts", "payload_text", "store_code",
    "_record_hash", "_source_system", "_loaded_at", "_batch_id",
]
AUDIT_COLUMNS = ["_record_hash", "_source_system", "_loaded_at", "_batch_id"]
ORDER_FEED_COLUMNS = ["order_id", "customer_id", "order_ts", "payload", "store_code", "_source_file", "_ingested_at"]


def new_order_columns(raw: DataFrame) -> tuple[str, ...]:
    """Columns that the order feed has gained; bronze carries them as they are."""
    return tuple(c for c in raw.columns if c not in ORDER_FEED_COLUMNS)


def stamp_audit(df: DataFrame, hash_columns: list[str], ctx: RunContext) -> DataFrame:
    """Add the record hash, source system, run start and batch id."""
    return df.withColumns({
        "_record_hash": surrogate_key(df, hash_columns),
        "_source_system": F.lit(ctx.source_system),
        "_loaded_at": ctx.as_of_lit(),
        "_batch_id": F.lit(ctx.batch_id),
    })


def type_customers(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        whole_number("customer_id").alias("customer_id"),
        "first_name", "last_name", "email", "country",
        lenient_date("signup_date").alias("signup_date"),
        lenient_timestamp("updated_at").alias("source_updated_at"),
        *keep,
    )


def bronze_customers(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """One typed row per feed row, duplicates and bad values kept."""
    return stamp_audit(type_customers(raw), CUSTOMER_HASH, ctx)


def type_products(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        whole_number("product_id").alias("product_id"),
        "product_name", "category",
        money("unit_price").alias("unit_price"),
        lenient_timestamp("updated_at").alias("source_updated_at"),
        *keep,
    )


def bronze_products(raw: DataFrame, ctx: RunContext) -> DataFrame:
    return stamp_audit(type_products(raw), PRODUCT_HASH, ctx)


def type_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed and hashed order rows, one per feed row, with the arrival stamp kept
    for choosing among copies (and any ``keep`` columns passed through)."""
    store = F.col("store_code") if "store_code" in raw.columns else F.lit(None).cast("string")
    typed = raw.select(
        whole_number("order_id").alias("order_id"),
        whole_number("customer_id").alias("customer_id"),
        lenient_timestamp("order_ts").alias("order_ts"),
        F.col("payload").alias("payload_text"),
        store.alias("store_code"),
        F.col("customer_id").alias("_customer_text"),
        "_ingested_at",
        *keep,
    )
    return typed.withColumn("_record_hash", surrogate_key(typed, ORDER_HASH))


def _earliest_arrival() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("_ingested_at", "_customer_text", "store_code")]


def first_copy_per_hash(typed: DataFrame) -> DataFrame:
    """One row per record hash: the earliest arrival, then the smallest customer
    text and store code, nulls first. Deterministic, so loading twice is a no-op."""
    return _first_row(typed, [F.col(c) for c in ORDER_HASH], _earliest_arrival())


def newest_per_order(typed: DataFrame) -> DataFrame:
    """The first copy of the newest version of every order, in one step: what is left
    of ``first_copy_per_hash`` when only the newest version per order id counts.

    A null time counts as newest, and the smallest payload breaks ties. Rows without
    an order id have no newer version, so each of their hashes stays.
    """
    no_id = F.col("order_id").isNull()
    newest = [F.col("order_ts").desc_nulls_first(), F.col("payload_text").asc_nulls_first()]
    return _first_row(typed, [F.col("order_id"), *[F.when(no_id, F.col(c)) for c in ORDER_HASH[1:]]], [*newest, *_earliest_arrival()])


def _first_row(typed: DataFrame, keys: list[Column], order: list[Column]) -> DataFrame:
    """The first row per key. The record hash follows from the columns it is made of, so it is
    added afterwards and not shuffled.

    A key holding many rows is cut down before the shuffle by the partial
    group limit Spark plans under a top-1 window.
    """
    ranked = typed.drop("_record_hash").withColumn("_copy", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    first = ranked.filter(F.col("_copy") == 1).drop("_copy")
    return first.withColumn("_record_hash", surrogate_key(first, ORDER_HASH))


def bronze_orders(raw: DataFrame, ctx: RunContext, with_payload: bool = True) -> DataFrame:
    """Full refresh: each distinct version (record hash) once, raw and parsed payload kept."""
    added = new_order_columns(raw)
    return finish_bronze_orders(first_copy_per_hash(type_orders(raw, added)), ctx, with_payload, added)


def newest_bronze_orders(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """The rows of a full refresh that hold the newest version of their order, without the parsed payload."""
    added = new_order_columns(raw)
    return finish_bronze_orders(newest_per_order(type_orders(raw, added)), ctx, with_payload=False, added=added)


def finish_bronze_orders(kept: DataFrame, ctx: RunContext, with_payload: bool = True, added: tuple[str, ...] = ()) -> DataFrame:
    out = kept.withColumns({
        "_source_system": F.lit(ctx.source_system),
        "_loaded_at": ctx.as_of_lit(),
        "_batch_id": F.lit(ctx.batch_id),
    }).select(*BRONZE_ORDER_COLUMNS, *added)
    if with_payload:
        out = out.withColumn("payload", parse_json("payload_text"))
    return out

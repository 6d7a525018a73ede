"""Silver: deduplicated, cleaned and gated entities, with every reject labelled.

Each entity has a labelled stage holding every deduplicated row with its
audit stamps and a nullable ``dq_failure_reason``; the silver table is the
rows without a reason. Rejection cascades: a rejected customer rejects their
orders, a rejected product rejects its lines, and lines of rejected orders are
never produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.context import RunContext
from tidemark.functions import conform_enum, fill_blank, json_field, json_whole_number, parse_json, surrogate_key, truthy
from tidemark.operators.cleaning import clean_names, repair_email
from tidemark.operators.cleaning import conform_country as conform_country_column
from tidemark.operators.dedupe import dedupe_latest, newest_first
from tidemark.operators.gates import REASON, RejectSource, collect_rejects, flag_unknown_keys, label_failures
from tidemark.operators.semistructured import item_count, rows_of_items, typed_items
from tidemark.plans.bronze import ORDER_HASH

SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "has_valid_email", "country_code",
    "signup_date", "source_updated_at",
]
SILVER_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "unit_price", "source_updated_at"]
SILVER_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_ts", "order_date", "order_channel", "order_device",
    "promo_applied", "promo_code", "payload_item_count",
]
SILVER_ITEM_COLUMNS = ["order_id", "line_number", "product_id", "quantity", "order_ts"]
ORDER_ATTRIBUTES = [
    "customer_id", "order_ts", "order_date", "order_channel", "order_device",
    "promo_applied", "promo_code",
]
AUDIT = ["_record_hash", "_source_system", "_loaded_at", "_batch_id"]
PAYLOAD_COLUMNS = ["payload", "payload_text"]
READ_COLUMNS = ["items", "well_formed"]
UNCATEGORIZED = "Uncategorized"


def carried_columns(df: DataFrame, *known: list[str]) -> list[str]:
    """Columns that joined the order feed later; they travel along to the fact as they are."""
    return [c for c in df.columns if not any(c in columns for columns in known)]


def _accepted(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col(REASON).isNull())


# ---- customers -------------------------------------------------------------

def customer_order():
    """Newest source time first (null newest), then newest load, then the data columns."""
    return newest_first(
        ["source_updated_at", "_loaded_at"], ["first_name", "last_name", "email", "country", "signup_date"]
    )


def clean_customers(df: DataFrame) -> DataFrame:
    return conform_country_column(repair_email(clean_names(df, ["first_name", "last_name"]), "email"), "country")


def customer_rules():
    """Customer gate, first match wins."""
    return [("missing_customer_id", F.col("customer_id").isNull()), ("unparseable_signup_date", F.col("signup_date").isNull())]


def label_customers(bronze: DataFrame) -> DataFrame:
    """Newest version per customer id, cleaned and labelled. A newer bad version
    hides an older good one; null ids are each kept and rejected."""
    latest = dedupe_latest(bronze, ["customer_id"], customer_order())
    return label_failures(clean_customers(latest).select(*SILVER_CUSTOMER_COLUMNS, *AUDIT), customer_rules())


def silver_customers(labelled: DataFrame) -> DataFrame:
    return _accepted(labelled).select(*SILVER_CUSTOMER_COLUMNS)


# ---- products --------------------------------------------------------------

def product_order():
    return newest_first(["source_updated_at", "_loaded_at"], ["product_name", "category", "unit_price"])


def clean_products(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "product_name": F.trim(F.col("product_name")),
        "category": fill_blank("category", UNCATEGORIZED),
    })


def product_rules():
    """Product gate, first match wins."""
    return [
        ("missing_product_id", F.col("product_id").isNull()),
        ("missing_product_name", F.col("product_name").isNull() | (F.col("product_name") == "")),
        ("missing_unit_price", F.col("unit_price").isNull()),
        ("non_positive_unit_price", F.col("unit_price") <= 0),
    ]


def label_products(bronze: DataFrame) -> DataFrame:
    latest = dedupe_latest(bronze, ["product_id"], product_order())
    cleaned = clean_products(latest).select(*SILVER_PRODUCT_COLUMNS, *AUDIT)
    return label_failures(cleaned, product_rules())


def silver_products(labelled: DataFrame) -> DataFrame:
    return _accepted(labelled).select(*SILVER_PRODUCT_COLUMNS)


# ---- orders ----------------------------------------------------------------

def order_order():
    return newest_first(["order_ts", "_loaded_at"], ["payload_text"])


def read_orders(bronze: DataFrame) -> DataFrame:
    """Newest version per order id, with the fields and items of its payload extracted and repaired.

    The parsed payload and the record hash follow from other columns, so they are made
    again after the shuffle, which then moves half as much.
    """
    latest = dedupe_latest(bronze.drop("payload", "_record_hash"), ["order_id"], order_order())
    return read_payloads(latest.withColumn("_record_hash", surrogate_key(latest, ORDER_HASH)))


def read_payloads(latest: DataFrame) -> DataFrame:
    """The given order versions with the fields and items of their payloads extracted and repaired.

    The fields come out of a generator of one row, so that later filters on them
    stay behind it and no payload is parsed more than once.
    """
    promo_code = fill_blank(json_field("payload", "$.promo.code"))
    fields = F.struct(
        conform_enum(json_field("payload", "$.channel")).alias("order_channel"),
        F.lower(F.trim(json_field("payload", "$.device"))).alias("order_device"),
        (truthy(json_field("payload", "$.promo.applied")) & promo_code.isNotNull()).alias("promo_applied"),
        promo_code.alias("promo_code"),
        item_count("payload", "$.items").alias("payload_item_count"),
        typed_items("payload", "$.items", {
            "product_id": lambda v: json_whole_number(v, "$.product_id"),
            "quantity": lambda v: json_whole_number(v, "$.qty"),
        }).alias("items"),
        F.col("payload").isNotNull().alias("well_formed"),
    )
    return latest.withColumn("payload", parse_json("payload_text")).select(
        "order_id", "customer_id", "order_ts", F.to_date("order_ts").alias("order_date"), F.inline(F.array(fields)),
        *carried_columns(latest, ["order_id", "customer_id", "order_ts"], PAYLOAD_COLUMNS, AUDIT), *AUDIT,
    )


def newest_of_loads(read: DataFrame) -> DataFrame:
    """Newest version per order id among orders that were read load by load.

    Each load has its own time, so versions of one order from different loads differ
    in it, and ``read_orders`` has chosen among those of the same load.
    """
    return dedupe_latest(read, ["order_id"], newest_first(["order_ts", "_loaded_at"], ["_record_hash"]))


def label_orders(read: DataFrame, accepted_customers: DataFrame, ctx: RunContext) -> DataFrame:
    """The newest version of every order, labelled. Superseded versions never reach
    the gate, so they are not quarantined."""
    flagged = flag_unknown_keys(read, accepted_customers.select("customer_id"), "customer_id")
    latest_allowed = F.date_add(ctx.as_of_date_lit(), ctx.future_order_tolerance_days)
    return label_failures(flagged, [
        ("missing_order_id", F.col("order_id").isNull()),
        ("unparseable_order_ts", F.col("order_ts").isNull()),
        ("malformed_json_payload", ~F.col("well_formed")),
        ("future_dated_order", F.col("order_date") > latest_allowed),
        ("unknown_customer", F.col("_unknown_key")),
    ]).drop("_unknown_key")


def silver_orders(labelled: DataFrame) -> DataFrame:
    return _accepted(labelled).select(*SILVER_ORDER_COLUMNS)


# ---- order lines -----------------------------------------------------------

def item_rules():
    """Order-line gate, first match wins."""
    return [
        ("missing_product_id", F.col("product_id").isNull()),
        ("missing_quantity", F.col("quantity").isNull()),
        ("non_positive_quantity", F.col("quantity") <= 0),
        ("unknown_or_unpriced_product", F.col("_unknown_key")),
    ]


def label_order_items(labelled_orders: DataFrame, accepted_products: DataFrame) -> DataFrame:
    """One line per element of each accepted order's item array, labelled.

    Lines carry their order's attributes and stamps, so the fact needs no
    second join back to the orders.
    """
    orders = _accepted(labelled_orders)
    lines = rows_of_items(
        orders, "items",
        keep=["order_id", *ORDER_ATTRIBUTES, *carried_columns(orders, SILVER_ORDER_COLUMNS, READ_COLUMNS, AUDIT, [REASON]), "_batch_id", "_loaded_at"],
    )
    flagged = flag_unknown_keys(lines, accepted_products.select("product_id"), "product_id")
    return label_failures(flagged, item_rules()).drop("_unknown_key")


def silver_order_items(labelled_items: DataFrame) -> DataFrame:
    return _accepted(labelled_items).select(*SILVER_ITEM_COLUMNS)


# ---- quarantine ------------------------------------------------------------

QUARANTINE_MODELS = {
    "customer": "int_customers_cleaned",
    "product": "int_products_cleaned",
    "order": "int_orders_cleaned",
    "order_item": "int_order_items_cleaned",
}


def silver_quarantine(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every rejected row of the four labelled stages in one narrow table."""
    return collect_rejects([
        RejectSource("customer", QUARANTINE_MODELS["customer"], customers, F.col("customer_id").cast("string")),
        RejectSource("product", QUARANTINE_MODELS["product"], products, F.col("product_id").cast("string")),
        RejectSource("order", QUARANTINE_MODELS["order"], orders, F.col("order_id").cast("string")),
        RejectSource(
            "order_item", QUARANTINE_MODELS["order_item"], items,
            F.concat(F.col("order_id").cast("string"), F.lit("-"), F.col("line_number").cast("string")),
        ),
    ])

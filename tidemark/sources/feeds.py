"""The landed retail feeds: customers, product catalog changes, orders, load schedule."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = {
    "customers": "raw_customers",
    "products": "raw_products",
    "orders": "raw_orders",
    "runs": "load_runs",
}

CUSTOMER_FEED_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "country", "signup_date", "updated_at",
]
PRODUCT_FEED_COLUMNS = ["product_id", "product_name", "category", "unit_price", "updated_at"]
ORDER_FEED_COLUMNS = ["order_id", "customer_id", "order_ts", "payload", "store_code"]
LOADER_COLUMNS = ["_source_file", "_ingested_at"]


@dataclass(frozen=True)
class Feeds:
    """Landing tables exactly as received: text values plus the loader stamps."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    runs: DataFrame

    def visible_at(self, as_of: dt.datetime) -> "Feeds":
        """The rows a run starting at ``as_of`` can see (landed by then)."""
        bound = F.lit(as_of).cast("timestamp_ntz")
        return replace(
            self,
            customers=self.customers.filter(F.col("_ingested_at") <= bound),
            products=self.products.filter(F.col("_ingested_at") <= bound),
            orders=self.orders.filter(F.col("_ingested_at") <= bound),
        )


def read_feeds(spark: SparkSession, directory: str) -> Feeds:
    """Read the four landing tables stored as Parquet under ``directory``."""
    base = directory.rstrip("/")
    tables = {k: spark.read.parquet(f"{base}/{v}.parquet") for k, v in FEED_TABLES.items()}
    return Feeds(**tables)

"""One run of the retail pipeline, composed from the layer functions.

Every layer is a lazy DataFrame; a query asks for the layer it needs and
Catalyst plans the whole chain at once. A build passes a ``keep`` hook that
stores each layer and continues from the stored copy, which cuts lineage and
lets every later layer reuse one stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import RunContext
from tidemark.operators.gates import REASON
from tidemark.plans import bronze, gold, health, silver
from tidemark.plans.history import product_history
from tidemark.sources.feeds import Feeds

Keep = Callable[[str, DataFrame], DataFrame]

# The fifteen stored tables of a build, in dependency order.
BUILD_TABLES = [
    "bronze_customers", "bronze_products", "bronze_orders",
    "silver_customers", "silver_products", "silver_orders", "silver_order_items",
    "silver_quarantine", "products_snapshot", "dim_customers", "dim_products", "dim_dates",
    "fct_order_items", "fct_daily_sales", "dq_layer_reconciliation",
]


def layer_of(table: str) -> str:
    """The layer of a stored table: bronze, silver or gold."""
    prefix = table.split("_")[0]
    return prefix if prefix in ("bronze", "silver") else "gold"


class RetailRun:
    """The layers of one run over the given feeds and context.

    ``bronze_orders`` and ``history`` may be supplied by a scheduler that
    keeps them between runs; otherwise they are built in full from the feeds
    (the history over ``schedule``).
    """

    def __init__(self, spark: SparkSession, feeds: Feeds, ctx: RunContext,
                 schedule: list[RunContext] | None = None, history: DataFrame | None = None,
                 bronze_orders: DataFrame | None = None, keep: Keep | None = None):
        self.spark = spark
        self.feeds = feeds
        self.ctx = ctx
        self.schedule = schedule
        self._history = history
        self._bronze_orders = bronze_orders
        self._keep = keep or (lambda name, df: df)
        self._stores = keep is not None
        self._read_orders: DataFrame | None = None

    def supply(self, bronze_orders: DataFrame | None, history: DataFrame | None, read_orders: DataFrame | None = None) -> None:
        """Use these tables, kept between runs, for the layers not built yet. ``read_orders`` holds orders read load by load."""
        self._bronze_orders, self._history, self._read_orders = bronze_orders, history, read_orders

    # bronze
    @cached_property
    def bronze_customers(self) -> DataFrame:
        return self._keep("bronze_customers", bronze.bronze_customers(self.feeds.customers, self.ctx))

    @cached_property
    def bronze_products(self) -> DataFrame:
        return self._keep("bronze_products", bronze.bronze_products(self.feeds.products, self.ctx))

    @cached_property
    def bronze_orders(self) -> DataFrame:
        if self._bronze_orders is not None:
            return self._bronze_orders
        # A stored bronze table keeps the parsed payload; a lazily planned one leaves parsing
        # to silver, after deduplication, so superseded versions are never parsed or shuffled.
        return self._keep("bronze_orders", bronze.bronze_orders(self.feeds.orders, self.ctx, with_payload=self._stores))

    # silver
    @cached_property
    def int_customers(self) -> DataFrame:
        return self._keep("int_customers_cleaned", silver.label_customers(self.bronze_customers))

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self._keep("silver_customers", silver.silver_customers(self.int_customers))

    @cached_property
    def int_products(self) -> DataFrame:
        return self._keep("int_products_cleaned", silver.label_products(self.bronze_products))

    @cached_property
    def silver_products(self) -> DataFrame:
        return self._keep("silver_products", silver.silver_products(self.int_products))

    @cached_property
    def int_orders(self) -> DataFrame:
        if self._read_orders is not None:
            read = silver.newest_of_loads(self._read_orders)
        elif self._stores or self._bronze_orders is not None:
            read = silver.read_orders(self.bronze_orders)
        else:  # nobody asks for the superseded versions of a table that is not stored
            read = silver.read_payloads(bronze.newest_bronze_orders(self.feeds.orders, self.ctx))
        return self._keep("int_orders_cleaned", silver.label_orders(read, self.silver_customers, self.ctx))

    @cached_property
    def silver_orders(self) -> DataFrame:
        return self._keep("silver_orders", silver.silver_orders(self.int_orders))

    @cached_property
    def int_order_items(self) -> DataFrame:
        return self._keep(
            "int_order_items_cleaned", silver.label_order_items(self.int_orders, self.silver_products)
        )

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return self._keep("silver_order_items", silver.silver_order_items(self.int_order_items))

    @cached_property
    def silver_quarantine(self) -> DataFrame:
        return self._keep("silver_quarantine", silver.silver_quarantine(
            self.int_customers, self.int_products, self.int_orders, self.int_order_items
        ))

    # history and gold
    @cached_property
    def products_snapshot(self) -> DataFrame:
        if self._history is not None:
            return self._history
        if self.schedule is None:
            raise ValueError("a product history or a schedule is needed")
        return self._keep("products_snapshot", product_history(self.feeds.products, self.schedule))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._keep("dim_customers", gold.dim_customers(self.silver_customers, self.ctx))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._keep("dim_products", gold.dim_products(self.products_snapshot))

    @cached_property
    def dim_dates(self) -> DataFrame:
        return self._keep("dim_dates", gold.dim_dates(self.spark, self.ctx))

    @cached_property
    def accepted_lines(self) -> DataFrame:
        """Accepted order lines with their order's attributes."""
        return self.int_order_items.filter(F.col(REASON).isNull())

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return self._keep(
            "fct_order_items", gold.fct_order_items(self.accepted_lines, self.dim_customers, self.dim_products)
        )

    @cached_property
    def fct_daily_sales(self) -> DataFrame:
        return self._keep("fct_daily_sales", gold.fct_daily_sales(self.fct_order_items))

    @cached_property
    def dq_layer_reconciliation(self) -> DataFrame:
        tables = {name: getattr(self, name) for _, name in health.LAYER_TABLES}
        return self._keep(
            "dq_layer_reconciliation",
            health.dq_layer_reconciliation(tables, self.silver_quarantine, self.ctx),
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

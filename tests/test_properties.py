"""Laws of the pipeline on the real landing tables and on a made-up timely feed."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, make_feeds, ts
from tidemark import jobs
from tidemark.checks import core
from tidemark.context import schedule
from tidemark.plans.schedule import FACT_ONLY, ScheduledPipeline, visible_full_build


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(spark, request):
    return jobs.retail_run(spark, data_dir(request.param))


def test_accepted_plus_rejected_equals_deduplicated(run):
    quarantine = {r["entity"]: r["n"] for r in run.silver_quarantine.groupBy("entity").agg(F.count("*").alias("n")).collect()}
    pairs = [("customer", run.int_customers, run.silver_customers), ("product", run.int_products, run.silver_products),
             ("order", run.int_orders, run.silver_orders), ("order_item", run.int_order_items, run.silver_order_items)]
    for entity, labelled, accepted in pairs:
        assert accepted.count() + quarantine.get(entity, 0) == labelled.count(), entity


def test_versions_never_overlap_and_keys_are_unique(run):
    assert core.check_no_overlap(run.dim_products, "product_id", "product_key").count() == 0
    assert core.check_unique(run.fct_order_items, "order_item_key").count() == 0
    assert core.check_unique(run.silver_orders, "order_id").count() == 0
    assert core.check_sum_matches(run.fct_order_items, "line_amount", run.fct_daily_sales, "gross_revenue").count() == 0


def test_bronze_full_refresh_is_idempotent(spark, run):
    from tidemark.plans.bronze import bronze_orders

    once = bronze_orders(run.feeds.orders, run.ctx, with_payload=False)
    twice = bronze_orders(run.feeds.orders.unionByName(run.feeds.orders), run.ctx, with_payload=False)
    assert Counter(once.collect()) == Counter(twice.collect())


# Made-up feed where every order lands within an hour of being placed.
def timely_feed(spark):
    customers = [("1", "ann", "lee", "a@b.co", "US", "2023-01-01", "2023-01-01 00:00:00", "c", ts("2023-01-01 00:00:00"))]
    products = [
        ("1", "Lamp", "Light", "10.00", "2023-01-01 00:00:00", "p", ts("2023-01-01 00:00:00")),
        ("1", "Lamp", "Light", "12.00", "2023-02-15 00:00:00", "p", ts("2023-02-15 00:00:00")),
    ]
    orders = []
    for i in range(60):
        day = ts("2023-01-02 10:00:00").replace(day=1 + i % 28, month=1 + i // 28)
        payload = f'{{"channel": "web", "items": [{{"product_id": 1, "qty": {1 + i % 3}}}]}}'
        orders.append((str(100 + i), "1", day.isoformat(sep=" "), payload, None, "o", day.replace(minute=30)))
    runs = [(i + 1, f"b{i}", ts(f"2023-0{i + 2}-01 00:00:00"), "incremental", 1, "succeeded") for i in range(3)]
    return make_feeds(spark, customers, products, orders, runs)


def test_incremental_fact_equals_full_rebuild_when_arrivals_are_timely(spark, tmp_path):
    feeds = timely_feed(spark)
    runs = schedule(feeds.runs)
    pipeline = ScheduledPipeline(spark, feeds, str(tmp_path), FACT_ONLY).replay(runs)
    incremental = pipeline.table("fct_order_items")
    full = visible_full_build(spark, feeds, runs[-1], pipeline.table("products_snapshot")).fct_order_items
    cols = [c for c in full.columns]
    assert Counter(incremental.select(*cols).collect()) == Counter(full.collect())
    assert incremental.count() == 60

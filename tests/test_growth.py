"""What is sent to every task, shuffled or computed twice must not grow faster than the data."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import RAW_ORDERS, ts
from tests.test_plans import plan_text
from tidemark.context import RunContext
from tidemark.functions import surrogate_key
from tidemark.plans import bronze, silver
from tidemark.plans.approx import approx_distinct_carts
from tidemark.plans.forecast import daily_revenue_forecast
from tidemark.plans.schedule import orders_in_window
from tidemark.sources import tables
from tidemark.sources.tables import TableStore, mark_possible_matches, write_clustered

CONTEXT = RunContext(as_of=ts("2023-03-01 00:00:00"), batch_id="b1")


def made_up_orders(spark):
    """Made-up rows: copies, corrections, equal times, a missing time and missing ids."""
    def row(oid, when, payload, landed, customer="7"):
        return (oid, customer, when, payload, None, "o", ts(landed))

    return spark.createDataFrame([
        row("1", "2023-01-10 00:00:00", '{"a": 1}', "2023-01-12 00:00:00", "9"), row("1", "2023-01-10 00:00:00", '{"a": 1}', "2023-01-11 00:00:00"),
        row("2", "2023-01-10 00:00:00", '{"a": 1}', "2023-01-11 00:00:00"), row("2", "2023-01-12 00:00:00", '{"a": 2}', "2023-01-13 00:00:00"),
        row("3", "2023-01-10 00:00:00", '{"b": 1}', "2023-01-11 00:00:00"), row("3", "2023-01-10 00:00:00", '{"a": 1}', "2023-01-12 00:00:00"),
        row("4", "2023-01-10 00:00:00", None, "2023-01-11 00:00:00"), row("4", "bad", '{"a": 1}', "2023-01-10 00:00:00"),
        row(None, "2023-01-10 00:00:00", '{"a": 1}', "2023-01-11 00:00:00"), row(None, "2023-01-10 00:00:00", '{"a": 1}', "2023-01-12 00:00:00"),
        row(None, "2023-01-10 00:00:00", '{"a": 2}', "2023-01-11 00:00:00"), row(None, None, None, "2023-01-11 00:00:00"),
    ], RAW_ORDERS)


def rows(df):
    return sorted(map(str, df.collect()))


def test_newest_orders_in_one_step_equal_those_of_the_stored_table(spark):
    raw = made_up_orders(spark)
    stored = silver.read_orders(bronze.bronze_orders(raw, CONTEXT))
    direct = silver.read_payloads(bronze.newest_bronze_orders(raw, CONTEXT))
    assert rows(direct.select(*stored.columns)) == rows(stored) and direct.count() == 7
    assert plan_text(direct).count("Exchange") == 1


def test_orders_of_the_lookback_window_need_no_join(spark):
    orders = bronze.bronze_orders(made_up_orders(spark), CONTEXT)
    window = orders_in_window(orders, ts("2023-01-14 00:00:00"))
    assert "Join" not in plan_text(window)
    newest = {r["order_id"]: r["order_ts"] for r in silver.read_orders(window).where("order_id is not null").collect()}
    assert newest == {2: dt.datetime(2023, 1, 12), 4: None}


def test_keys_of_changed_rows_are_not_sent_to_every_task(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(tables, "write_clustered", lambda df, *rest: written.append(df) or write_clustered(df, *rest))
    fact = spark.range(60).select("id", F.expr("date_add(date'2023-01-01', cast(id as int))").alias("day"), F.lit("old").alias("value"))
    store = TableStore(spark, str(tmp_path))
    store.stage_months("fact", fact, 1, "day", ["id"])
    store.commit(1)
    moved = fact.where("id in (3, 40)").withColumns({"day": F.lit(dt.date(2023, 2, 5)), "value": F.lit("new")})
    after = store.replace_rows("fact", moved, 2, ["id"], "day", ["id"])
    assert {r["id"] for r in after.where("value = 'new'").collect()} == {3, 40} and after.count() == 60
    plan = plan_text(written[-1])
    assert "SortMergeJoin" in plan and "BroadcastHashJoin [id" not in plan


def test_marks_never_miss_a_match(spark):
    marked = mark_possible_matches(spark.range(20_000), spark.range(0, 20_000, 7), "id", "touched")
    counts = {r["touched"]: r["count"] for r in marked.groupBy("touched").count().collect()}
    assert marked.where("id % 7 = 0 and not touched").isEmpty() and counts[True] < 3_000


def test_hashes_are_made_again_or_shuffled_as_bytes_and_stored_as_text(spark, tmp_path):
    df = spark.range(5).select("id", F.md5(F.col("id").cast("string")).alias("key"), F.lit(dt.date(2023, 1, 1)).alias("day"))
    df = df.unionByName(df.limit(1).withColumn("key", F.lit(None).cast("string")))
    df = df.withColumn("own", surrogate_key(df, ["id", "day"]))
    stored = write_clustered(df, str(tmp_path / "t"), "day", ["id"], {"own": ["id", "day"], "key": []})
    assert rows(stored.select(*df.columns)) == rows(df)


def test_payloads_are_parsed_once(spark):
    raw = made_up_orders(spark)
    orders = silver.read_payloads(bronze.newest_bronze_orders(raw, CONTEXT)).where("well_formed and order_channel = 'other'")
    carts = approx_distinct_carts(raw)
    for df in (orders.select("order_id", F.explode("items")), carts):
        assert sum("end of text" in line for line in plan_text(df).splitlines()) == 1


def test_carts_count_only_texts_in_objects(spark):
    payloads = ['{"cart_id": "a"}', '{"cart_id": "a"}', '{"cart_id": "b"}', '{"cart_id": 5}', '[{"cart_id": "c"}]', '"cart_id"', "{", None, '{"cart_id": null}']
    raw = spark.createDataFrame([("1", "7", None, p, None, "o", ts("2023-01-11 00:00:00")) for p in payloads], RAW_ORDERS)
    assert [r["est_carts"] for r in approx_distinct_carts(raw).collect()] == [2]


def test_the_forecast_reads_stored_daily_sales(spark, monkeypatch):
    from tests.conftest import data_dir
    from tidemark import jobs

    given = []
    monkeypatch.setattr("tidemark.plans.forecast.daily_revenue_forecast", lambda daily: given.append(daily) or daily_revenue_forecast(daily))
    assert not jobs.daily_revenue_forecast(spark, data_dir("sf0.001")).isEmpty()
    assert "Join" not in plan_text(given[0])

"""Streaming jobs over small made-up landing files, checked against batch results."""

from collections import Counter
import pytest

from tests.conftest import RAW_ORDERS, RAW_PRODUCTS, make_feeds, ts
from tidemark.context import RunContext
from tidemark.plans.bronze import bronze_orders
from tidemark.plans.pipeline import RetailRun
from tidemark.streaming import feeds as streams

CTX = RunContext(as_of=ts("2024-06-01 00:00:00"), batch_id="b")

# Made-up order versions: replays, a correction moving an order to another channel and day,
# duplicate rows, a bad payload and a bad time.
ORDER_ROWS = [
    ("1", "7", "2024-05-01 09:00:00", '{"channel": "web", "items": []}', None, "f1", ts("2024-05-01 10:00:00")),
    ("1", "7", "2024-05-01 09:00:00", '{"channel": "web", "items": []}', None, "f1", ts("2024-05-01 10:00:00")),
    ("1", "7", "2024-05-02 09:00:00", '{"channel": "App", "items": []}', None, "f2", ts("2024-05-03 10:00:00")),
    ("2", " 8", "2024-05-01 12:00:00", '{"channel": "kiosk"}', "S1", "f2", ts("2024-05-03 11:00:00")),
    ("2", "8", "2024-05-01 12:00:00", '{"channel": "kiosk"}', None, "f1", ts("2024-05-01 13:00:00")),
    ("3", "9", "2024-04-01 00:00:00", '{"channel": ', None, "f3", ts("2024-05-04 00:00:00")),
    ("n/a", "9", "bad", '{"channel": "web"}', None, "f3", ts("2024-05-04 00:00:00")),
    ("4", "9", "2024-05-04 08:00:00", '{"channel": "store", "channel": "web"}', None, "f3", ts("2024-05-04 09:00:00")),
    ("5", "9", "2024-05-05 08:00:00", '{"channel": "store"}', None, "f4", ts("2024-05-05 09:00:00")),
]
PRODUCT_ROWS = [
    ("1", "Lamp", "Light", "10.00", "2024-01-01 00:00:00", "p1", ts("2024-01-01 00:00:00")),
    ("1", "Lamp", "Light", None, "2024-02-01 00:00:00", "p2", ts("2024-02-01 00:00:00")),
    ("2", "Desk", " ", "50.00", "2024-01-01 00:00:00", "p1", ts("2024-01-01 00:00:00")),
    ("2", "Desk", "Office", "55.00", "2024-03-01 00:00:00", "p3", ts("2024-03-01 00:00:00")),
    ("3", " Rug ", "Home", "5.00", None, "p3", ts("2024-03-01 00:00:00")),
]


def land(spark, folder, rows, schema, files):
    """Write rows as several Parquet landing files (one write per file)."""
    chunk = max(1, len(rows) // files)
    for i in range(0, len(rows), chunk):
        spark.createDataFrame(rows[i:i + chunk], schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files_per_trigger", [1, None])
def test_bronze_stream_equals_batch_bronze(spark, tmp_path, files_per_trigger):
    landing = str(tmp_path / "landing")
    land(spark, landing, ORDER_ROWS[::-1], RAW_ORDERS, files=4)
    got = streams.stream_bronze_orders(spark, landing, str(tmp_path / "work"), files_per_trigger)
    want = bronze_orders(spark.createDataFrame(ORDER_ROWS, RAW_ORDERS), CTX).select(*got.columns)
    assert Counter(got.collect()) == Counter(want.collect())


def test_stream_restart_resumes_without_loss_or_duplication(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, landing, ORDER_ROWS[:4], RAW_ORDERS, files=2)
    streams.stream_file_rejections(spark, landing, work, 1)
    land(spark, landing, ORDER_ROWS[4:], RAW_ORDERS, files=2)
    got = {(r["_source_file"], r["reason"]): r["row_count"] for r in streams.stream_file_rejections(spark, landing, work, 1).collect()}
    assert sum(got.values()) == len(ORDER_ROWS)
    assert got[("f3", "missing_order_id")] == 1 and got[("f3", "malformed_json_payload")] == 2
    assert got[("f1", "ok")] == 3


def test_daily_channel_orders_follow_corrections(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, ORDER_ROWS, RAW_ORDERS, files=3)
    got = {(str(r["order_date"]), r["order_channel"]): r["order_count"]
           for r in streams.stream_daily_channel_orders(spark, landing, str(tmp_path / "w"), 1).collect()}
    assert got == {("2024-05-02", "app"): 1, ("2024-05-01", "other"): 1, ("2024-05-05", "store"): 1}


def test_late_arrivals_per_ingestion_day(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, ORDER_ROWS, RAW_ORDERS, files=3)
    got = {str(r["ingest_date"]): tuple(r)[1:] for r in streams.stream_late_arrivals(spark, landing, str(tmp_path / "w"), 2).collect()}
    assert got["2024-05-04"] == (2, 1, 1, 792)
    assert got["2024-05-03"] == (2, 2, 0, 47)


def test_product_prices_stream_equals_silver_products(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, PRODUCT_ROWS[::-1], RAW_PRODUCTS, files=5)
    got = streams.stream_product_prices(spark, landing, str(tmp_path / "w"), 1)
    feeds = make_feeds(spark, products=PRODUCT_ROWS)
    want = RetailRun(spark, feeds, CTX).silver_products.select(*got.columns)
    assert Counter(got.collect()) == Counter(want.collect())
    assert {r["product_id"] for r in got.collect()} == {2, 3}

from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import make_feeds, ts
from tidemark.context import schedule
from tidemark.operators.dedupe import dedupe_latest, newest_first
from tidemark.operators.gates import label_failures
from tidemark.operators.history import point_in_time_join, scd2_snapshot, validity_windows
from tidemark.operators.semistructured import flatten_items, item_count
from tidemark.functions import json_whole_number, parse_json
from tidemark.plans.history import history_as_of, product_history, snapshot_step
from tidemark.plans.pipeline import RetailRun


def test_dedupe_keeps_null_keys_separate_unless_collapsed(spark):
    df = spark.createDataFrame(
        [(1, ts("2024-01-02 00:00:00"), "b"), (1, ts("2024-01-01 00:00:00"), "a"), (1, None, "c"),
         (None, None, "x"), (None, None, "y")],
        "k long, t timestamp_ntz, v string",
    )
    order = newest_first(["t"], ["v"])
    kept = dedupe_latest(df, ["k"], order).collect()
    assert sorted((r["k"] or 0, r["v"]) for r in kept) == [(0, "x"), (0, "y"), (1, "c")]
    assert dedupe_latest(df, ["k"], order, null_keys="collapse").count() == 2


def test_dedupe_ignores_input_order(spark):
    rows = [(i % 5, ts("2024-01-01 00:00:00"), f"v{i % 3}") for i in range(40)]
    a = dedupe_latest(spark.createDataFrame(rows, "k long, t timestamp_ntz, v string"), ["k"], newest_first(["t"], ["v"]))
    b = dedupe_latest(spark.createDataFrame(rows[::-1], "k long, t timestamp_ntz, v string").repartition(7), ["k"],
                      newest_first(["t"], ["v"]))
    assert sorted(a.collect()) == sorted(b.collect())


def test_label_failures_first_rule_wins(spark):
    df = spark.createDataFrame([(None, -1), (1, -1), (1, 5)], "a long, b long")
    out = label_failures(df, [("no_a", F.col("a").isNull()), ("neg_b", F.col("b") < 0)]).collect()
    assert [r["dq_failure_reason"] for r in out] == ["no_a", "neg_b", None]


def test_flatten_items_only_arrays_give_lines(spark):
    payloads = ['{"items": [{"product_id": 1, "qty": "2"}, {"product_id": 2.5, "qty": "abc"}]}',
                '{"items": {"product_id": 1}}', '{"Items": [{"product_id": 1}]}', "null", '{"items": []}']
    df = spark.createDataFrame(list(enumerate(payloads)), "id long, p string").withColumn("v", parse_json("p"))
    lines = flatten_items(df, "v", "$.items", {
        "product_id": lambda v: json_whole_number(v, "$.product_id"),
        "quantity": lambda v: json_whole_number(v, "$.qty")}, keep=["id"]).collect()
    assert [(r["id"], r["line_number"], r["product_id"], r["quantity"]) for r in lines] == [(0, 0, 1, 2), (0, 1, 3, None)]
    counts = [r[0] for r in df.orderBy("id").select(item_count("v", "$.items")).collect()]
    assert counts == [2, 0, 0, 0, 0]


def _products(spark, rows):
    return spark.createDataFrame(rows, "product_id long, product_name string, category string, unit_price decimal(10,2)")


def test_scd2_snapshot_opens_closes_and_reopens(spark):
    t1, t2, t3, t4 = (ts(f"2024-0{m}-01 00:00:00") for m in (1, 2, 3, 4))
    cols = ["product_name", "category", "unit_price"]
    h1 = scd2_snapshot(None, _products(spark, [(1, "a", "c", Decimal("10")), (2, "b", "c", Decimal("5"))]), ["product_id"], cols, t1)
    h2 = scd2_snapshot(h1, _products(spark, [(1, "a", "c", Decimal("12"))]), ["product_id"], cols, t2)
    h2_again = scd2_snapshot(h2, _products(spark, [(1, "a", "c", Decimal("12"))]), ["product_id"], cols, t3)
    assert sorted(h2_again.collect()) == sorted(h2.collect())
    h3 = scd2_snapshot(h2, _products(spark, [(1, "a", "c", Decimal("12")), (2, "b", "c", Decimal("5"))]), ["product_id"], cols, t4)
    got = sorted((r["product_id"], r["unit_price"], r["valid_from"], r["valid_to"]) for r in h3.collect())
    assert got == [
        (1, Decimal("10.00"), t1, t2), (1, Decimal("12.00"), t2, None),
        (2, Decimal("5.00"), t1, t2), (2, Decimal("5.00"), t4, None),
    ]


def test_point_in_time_join_uses_half_open_windows(spark):
    t2 = ts("2024-02-01 00:00:00")
    hist = scd2_snapshot(
        scd2_snapshot(None, _products(spark, [(1, "a", "c", Decimal("10"))]), ["product_id"], ["product_name", "category", "unit_price"], ts("2024-01-01 00:00:00")),
        _products(spark, [(1, "a", "c", Decimal("12"))]), ["product_id"], ["product_name", "category", "unit_price"], t2)
    versions = validity_windows(hist, ["product_id"])
    facts = spark.createDataFrame([(1, ts("2000-01-01 00:00:00")), (1, t2), (1, ts("2024-01-31 23:59:59"))], "product_id long, order_ts timestamp_ntz")
    got = sorted((r["order_ts"], r["unit_price"]) for r in point_in_time_join(facts, versions, ["product_id"], "order_ts").collect())
    assert got == [(ts("2000-01-01 00:00:00"), Decimal("10.00")), (ts("2024-01-31 23:59:59"), Decimal("10.00")), (t2, Decimal("12.00"))]


# Made-up catalog changes landing between scheduled runs.
LAND = ts("2023-01-01 00:00:00")
PRODUCT_ROWS = [
    ("1", "Lamp", "Light", "10.00", "2023-01-01 00:00:00", "f1", ts("2023-01-01 00:00:00")),
    ("2", "Desk", "Office", "50.00", "2023-01-01 00:00:00", "f1", ts("2023-01-01 00:00:00")),
    ("1", "Lamp", "Light", "12.00", "2023-02-10 00:00:00", "f2", ts("2023-02-10 00:00:00")),
    ("2", "Desk", "Office", None, "2023-02-10 00:00:00", "f2", ts("2023-02-10 00:00:00")),
    ("2", "Desk", "Office", "55.00", "2023-03-10 00:00:00", "f3", ts("2023-03-10 00:00:00")),
    ("1", "Lamp", "Light", "12.00", "2023-03-11 00:00:00", "f3", ts("2023-03-11 00:00:00")),
    ("3", "Rug", " ", "5.00", None, "f3", ts("2023-03-12 00:00:00")),
    ("3", "Rug", "Home", "6.00", "2023-01-01 00:00:00", "f4", ts("2023-04-20 00:00:00")),
    (None, "Ghost", "x", "1.00", "2023-01-01 00:00:00", "f4", ts("2023-04-20 00:00:00")),
]
RUNS = [
    (1, "b1", ts("2023-02-01 00:00:00"), "incremental", 1, "succeeded"),
    (2, "b2", ts("2023-03-01 00:00:00"), "incremental", 1, "succeeded"),
    (3, "b3", ts("2023-04-01 00:00:00"), "incremental", 1, "aborted"),
    (4, "b3", ts("2023-04-01 03:00:00"), "incremental", 2, "succeeded"),
    (5, "b5", ts("2023-05-01 00:00:00"), "full_refresh", 1, "succeeded"),
]


def test_product_history_equals_a_snapshot_per_run(spark):
    feeds = make_feeds(spark, products=PRODUCT_ROWS, runs=RUNS)
    runs = schedule(feeds.runs)
    history = None
    for ctx in runs:
        current = RetailRun(spark, feeds.visible_at(ctx.as_of), ctx).silver_products
        step = snapshot_step(history, current, ctx)
        history = spark.createDataFrame(step.collect(), step.schema)
    closed_form = product_history(feeds.products, runs)
    assert sorted(closed_form.collect()) == sorted(history.collect())
    got = sorted((r["product_id"], r["unit_price"], r["valid_from"], r["valid_to"]) for r in closed_form.collect())
    assert got == [
        (1, Decimal("10.00"), ts("2023-02-01 00:00:00"), ts("2023-03-01 00:00:00")),
        (1, Decimal("12.00"), ts("2023-03-01 00:00:00"), None),
        (2, Decimal("50.00"), ts("2023-02-01 00:00:00"), ts("2023-03-01 00:00:00")),
        (2, Decimal("55.00"), ts("2023-04-01 03:00:00"), None),
        (3, Decimal("5.00"), ts("2023-04-01 03:00:00"), None),
    ]
    as_of_march = history_as_of(closed_form, ts("2023-03-01 00:00:00")).collect()
    assert {(r["product_id"], r["unit_price"], r["valid_to"]) for r in as_of_march} == {
        (1, Decimal("10.00"), ts("2023-03-01 00:00:00")), (1, Decimal("12.00"), None),
        (2, Decimal("50.00"), ts("2023-03-01 00:00:00"))}

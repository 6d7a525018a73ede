import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.checks import core
from tidemark.checks.suite import Check, Publisher, publish_if_clean, run_checks


def test_row_and_grouped_checks_fire_on_bad_rows_only(spark):
    # Made-up rows, some violating each check.
    df = spark.createDataFrame(
        [(1, " a", "x@y.com", -1, "US"), (1, "b", "bad", 0, "USA"), (2, "c", None, 5, None), (None, "d ", "z@w.io", 3, "XX")],
        "k long, name string, email string, n long, cc string",
    )
    assert core.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in core.check_unique(df, "k").collect()] == [(1, 2)]
    assert sorted(r["failing_value"] for r in core.check_trimmed(df, "name").collect()) == [" a", "d "]
    assert [r["failing_value"] for r in core.check_valid_email(df, "email").collect()] == ["bad"]
    assert [tuple(r) for r in core.check_not_negative(df, "n").collect()] == [(-1, 1)]
    assert core.check_not_negative(df, "n", allow_zero=False).count() == 2
    assert core.check_values_between(df, "n", 1, 4).count() == 3
    assert core.check_length_between(df, "cc", 2, 2).count() == 1
    assert core.check_not_in_set(df, "cc", ["XX"]).count() == 1
    assert [r["value_field"] for r in core.check_accepted_values(df, "cc", ["US", "XX"]).collect()] == ["USA"]
    assert core.check_row_count_between(df, 5, None).count() == 1 and core.check_row_count_equals(df, 4).count() == 0
    share = core.check_not_null_proportion(df, "email", 0.8).collect()
    assert [r["non_null_share"] for r in share] == [0.75]
    parent = spark.createDataFrame([(2,)], "k long")
    assert core.check_relationships(df, "k", parent, "k").count() == 2
    future = core.check_not_in_future(
        spark.createDataFrame([(dt.datetime(2024, 1, 2, 1),), (dt.datetime(2024, 1, 2),)], "t timestamp_ntz"),
        "t", dt.datetime(2024, 1, 1), 1).collect()
    assert [r["failing_value"] for r in future] == [dt.datetime(2024, 1, 2, 1)]


def test_totals_and_overlap_checks(spark):
    fact = spark.createDataFrame([(Decimal("10.00"), 1), (Decimal("5.00"), 2)], "line_amount decimal(18,2), quantity long")
    daily = spark.createDataFrame([(Decimal("15.00"), 3)], "gross_revenue decimal(28,2), units_sold long")
    assert core.check_sum_matches(fact, "line_amount", daily, "gross_revenue").count() == 0
    assert core.check_aggregate_reconciles(daily, fact).count() == 0
    off = spark.createDataFrame([(Decimal("15.02"), 3)], "gross_revenue decimal(28,2), units_sold long")
    assert [tuple(r) for r in core.check_sum_matches(fact, "line_amount", off, "gross_revenue").collect()] == [
        (Decimal("15.00"), Decimal("15.02"), Decimal("-0.02"))]
    empty = fact.limit(0)
    assert core.check_counts_match(empty, fact).collect()[0]["difference"] == -2
    ts = dt.datetime
    versions = spark.createDataFrame([
        (1, "a", ts(1900, 1, 1), ts(2024, 1, 1)), (1, "b", ts(2024, 1, 1), ts(9999, 12, 31)),
        (2, "c", ts(1900, 1, 1), ts(2024, 2, 1)), (2, "d", ts(2024, 1, 1), ts(9999, 12, 31)),
    ], "product_id long, product_key string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    pairs = core.check_no_overlap(versions, "product_id", "product_key").collect()
    assert [(r["product_id"], r["first_key"], r["second_key"]) for r in pairs] == [(2, "c", "d")]


def test_run_checks_statuses_and_thresholds(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "k long")
    checks = [
        Check("t", "not_null", "k", "warn", row_violation="k is null"),
        Check("t", "not_null_strict", "k", "error", row_violation="k is null"),
        Check("t", "positive", "k", row_violation="k <= 0"),
        Check("t", "nulls", "k", "warn", violations=lambda t: core.check_not_null(t["t"], "k"), error_above=1),
    ]
    got = {r["check_name"]: (r["failures"], r["status"]) for r in run_checks({"t": df}, checks).collect()}
    assert got == {"not_null": (2, "warn"), "not_null_strict": (2, "error"), "positive": (0, "pass"), "nulls": (2, "error")}


def test_one_pass_counts_equal_the_failing_rows_of_each_check(spark):
    # Made-up rows: repeated keys, nulls, orphans and values outside their set.
    child = spark.createDataFrame([(1, "a", -1), (1, "a", -1), (1, "b", -2), (None, "a", 0), (None, "a", 5), (7, " c", None)], "k long, v string, n long")
    tables = {"child": child, "parent": spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")}
    got = {r["check_name"]: r["failures"] for r in run_checks(tables, [
        Check("child", "unique", "k", unique=("k",)),
        Check("child", "combination", "k,v", unique=("k", "v")),
        Check("child", "relationship", "k", parent=("parent", "id")),
        Check("child", "negative", "n", row_violation="n < 0", per_value=True),
        Check("child", "accepted", "v", row_violation="v not in ('a')", per_value=True),
        Check("parent", "no_failures", "id", row_violation="id > 2"),
    ]).collect()}
    assert got == {
        "unique": core.check_unique(child, "k").count(), "combination": core.check_unique_combination(child, ["k", "v"]).count(),
        "relationship": core.check_relationships(child, "k", tables["parent"], "id").count(),
        "negative": core.check_not_negative(child, "n").count(), "accepted": core.check_accepted_values(child, "v", ["a"]).count(), "no_failures": 0,
    } == {"unique": 1, "combination": 2, "relationship": 1, "negative": 2, "accepted": 2, "no_failures": 0}


def test_publish_keeps_previous_copy_when_a_gate_fails(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path / "published"))
    first = spark.createDataFrame([(1,)], "v long")
    clean = spark.createDataFrame([], "x long")
    failing = spark.createDataFrame([(1,)], "x long")
    out = publish_if_clean({"gate": clean}, first, publisher).collect()
    assert [(r["check_name"], r["status"]) for r in out] == [("gate", "pass")]
    assert publisher.current().collect()[0]["v"] == 1
    out = publish_if_clean({"gate": failing}, spark.createDataFrame([(2,)], "v long"), publisher).collect()
    assert out[0]["status"] == "error"
    assert publisher.current().collect()[0]["v"] == 1


def test_combination_expression_flatten_and_daily_checks_fire(spark):
    # Made-up lines: a repeated pair, a repeated pair with a null, and an order whose line is missing.
    lines = spark.createDataFrame([(1, 0, 5), (1, 0, 6), (1, 1, None), (None, 2, 1), (None, 2, 1)], "order_id long, line_number int, n long")
    assert {tuple(r) for r in core.check_unique_combination(lines, ["order_id", "line_number"]).collect()} == {(1, 0, 2), (None, 2, 2)}
    assert sorted(r["n"] for r in core.check_expression(lines, F.col("n") > 5).collect()) == [1, 1, 5]
    orders = spark.createDataFrame([(1, 3), (2, 0), (3, 1)], "order_id long, payload_item_count int")
    assert [tuple(r) for r in core.check_flatten_complete(orders, lines).collect()] == [(3, 1, 0)]
    fact = spark.createDataFrame([(Decimal("10.00"), 1)], "line_amount decimal(18,2), quantity long")
    daily = spark.createDataFrame([(Decimal("10.00"), 2)], "gross_revenue decimal(28,2), units_sold long")
    assert [tuple(r) for r in core.check_aggregate_reconciles(daily, fact).collect()] == [(Decimal("10.00"), Decimal("10.00"), 1, 2)]

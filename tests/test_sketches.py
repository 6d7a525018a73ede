import random

from pyspark.sql import functions as F

from tidemark.operators.sketches import approx_distinct, heavy_hitters
from tidemark.plans.approx import approx_order_value_quantiles, approx_top_products


def skewed_lines(spark, n=30000, seed=7):
    """Made-up order lines: one product holds a third of all rows; a long tail shares the rest."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        product = 1 if i % 3 == 0 else (2 + rnd.randrange(40) if rnd.random() < 0.5 else 100 + rnd.randrange(5000))
        rows.append((i // 3, product, rnd.randrange(1, 5), rnd.choice(["web", "app"]), float(rnd.randrange(1, 1000))))
    return spark.createDataFrame(rows, "order_id long, product_id long, quantity long, order_channel string, line_amount double")


def test_heavy_hitters_bound_against_brute_force(spark):
    lines = skewed_lines(spark).repartition(6)
    k = 200
    total = lines.agg(F.sum("quantity")).collect()[0][0]
    exact = {r["product_id"]: r["u"] for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    est = {r["item"]: r["estimate"] for r in heavy_hitters(lines, "product_id", "quantity", k).collect()}
    for item, true_units in exact.items():
        e = est.get(item, 0)
        assert true_units - total / (k + 1) <= e <= true_units


def test_top_products_reports_exactly_the_heavy_ones(spark):
    lines = skewed_lines(spark).withColumn("line_amount", F.col("line_amount").cast("decimal(18,2)"))
    total = lines.agg(F.sum("quantity")).collect()[0][0]
    exact = {r["product_id"]: r["u"] for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    got = {r["product_id"]: r["est_units"] for r in approx_top_products(lines).collect()}
    for item, units in exact.items():
        if units > 0.01 * total:
            assert item in got and abs(got[item] - units) <= 0.001 * total
        if units <= 0.009 * total:
            assert item not in got


def test_distinct_estimates_are_exact_for_small_groups(spark):
    lines = skewed_lines(spark, n=6000)
    exact = {r["order_channel"]: r["n"] for r in lines.groupBy("order_channel").agg(F.count_distinct("product_id").alias("n")).collect()}
    est = {r["order_channel"]: r["estimate"] for r in approx_distinct(lines, ["order_channel"], "product_id").collect()}
    assert est == exact


def test_quantiles_are_order_values_within_rank_error(spark):
    lines = skewed_lines(spark, n=9000).withColumn("line_amount", F.col("line_amount").cast("decimal(18,2)"))
    got = {r["order_channel"]: r for r in approx_order_value_quantiles(lines).collect()}
    orders = lines.groupBy("order_id", "order_channel").agg(F.sum("line_amount").cast("double").alias("v")).collect()
    for channel, row in got.items():
        values = sorted(r["v"] for r in orders if r["order_channel"] == channel)
        n = len(values)
        assert row["order_count"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n

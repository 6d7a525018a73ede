"""Reports compared with brute-force pandas computations over the same fact."""

import datetime as dt
import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.plans import approx
from tidemark.plans.forecast import daily_revenue_forecast


def cents(x) -> Decimal:
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module")
def run(spark):
    return jobs.retail_run(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def fact(run):
    rows = [r.asDict() for r in run.fct_order_items.collect()]
    df = pd.DataFrame(rows)
    df["order_month"] = df["order_date"].map(lambda d: d.replace(day=1))
    return df


def as_dict(df, keys):
    return {tuple(r[k] for k in keys): r for r in (x.asDict() for x in df.collect())}


def test_approx_counts_equal_exact_counts_at_this_size(spark, run):
    daily = as_dict(run.fct_daily_sales, ["order_date", "order_channel"])
    est = as_dict(approx.approx_daily_customers(run.fct_order_items), ["order_date", "order_channel"])
    assert {k: v["est_customers"] for k, v in est.items()} == {k: v["customer_count"] for k, v in daily.items()}
    raw = run.feeds.orders.select("payload", "_ingested_at").toPandas()

    def no_repeated_keys(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)
    carts = {}
    for payload, at in zip(raw["payload"], raw["_ingested_at"]):
        try:
            doc = json.loads(payload, object_pairs_hook=no_repeated_keys) if payload else None
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("cart_id"), str):
            carts.setdefault(at.date().replace(day=1), set()).add(doc["cart_id"])
    got = {r["ingest_month"]: r["est_carts"] for r in approx.approx_distinct_carts(run.feeds.orders).collect()}
    assert got == {m: len(s) for m, s in carts.items()}


def test_forecast_beats_flat_mean_on_held_out_weeks(spark):
    # Made-up daily revenue with a weekly pattern and noise.
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(200):
        day = start + dt.timedelta(days=i)
        base = 1000.0 * (1.8 if day.weekday() >= 5 else 0.8)
        noise = ((i * 7919) % 97 - 48) * 2.0
        rows.append((day, "web", Decimal(str(round(base + noise, 2)))))
    daily = spark.createDataFrame(rows, "order_date date, order_channel string, gross_revenue decimal(28,2)")
    cutoff = start + dt.timedelta(days=171)
    train = daily.filter(daily.order_date <= cutoff)
    fc = {r["forecast_date"]: r for r in daily_revenue_forecast(train, as_of=cutoff).collect()}
    actual = {r[0]: float(r[2]) for r in rows if cutoff < r[0] <= cutoff + dt.timedelta(days=28)}
    assert set(fc) == set(actual)
    flat = sum(float(r[2]) for r in rows if cutoff - dt.timedelta(days=27) <= r[0] <= cutoff) / 28
    model_err = sum(abs(fc[d]["forecast_revenue"] - v) for d, v in actual.items()) / 28
    flat_err = sum(abs(flat - v) for v in actual.values()) / 28
    assert model_err < 0.5 * flat_err
    assert all(fc[d]["lower"] <= fc[d]["forecast_revenue"] <= fc[d]["upper"] for d in fc)

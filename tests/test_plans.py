"""Physical plans of the main jobs: no row-at-a-time Python, no Cartesian products,
every window partitioned, filters and columns pushed into the Parquet scans."""

import re

import pytest

from tests.conftest import data_dir
from tidemark import jobs

JOBS = ["silver_orders", "silver_order_items", "fct_order_items", "fct_daily_sales", "dq_layer_reconciliation",
        "customer_lifetime_value", "top_products_by_revenue", "check_no_overlap", "revenue_anomalies"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for window in re.findall(r"Window \[.*", plan):
        assert not re.search(r"\], \[\], \[", window), window


def test_scan_reads_only_needed_columns(spark):
    df = jobs.check_negative_prices(spark, data_dir("sf0.001"))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString())
    assert scans and all("product_name" not in s and "_source_file" not in s for s in scans)

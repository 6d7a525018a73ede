"""A small hand-written feed run through the whole pipeline, with results worked out by hand."""

from decimal import Decimal

import pytest

from tests.conftest import make_feeds, ts
from tidemark.context import last_run, schedule
from tidemark.plans.check_suite import singular_checks, suite_tables
from tidemark.checks.suite import run_checks
from tidemark.plans.pipeline import RetailRun

LANDED = ts("2024-04-01 00:00:00")


def order(order_id, customer, when, payload):
    return (order_id, customer, when, payload, None, "orders_1.csv", LANDED)


# Made-up customers, products and orders for the test.
CUSTOMERS = [
    ("1", "ann", "lee", "Ann@Example.com", "usa", "2023-01-01", "2023-01-01 00:00:00", "c.csv", LANDED),
    ("2", "bo", "kim", None, " south korea", "2023-02-01", "2023-02-01 00:00:00", "c.csv", LANDED),
]
PRODUCTS = [
    ("1", "Lamp", "Lighting", "10.00", "2023-01-01 00:00:00", "p.csv", LANDED),
    ("2", "Cable", " ", "2.50", "2023-01-01 00:00:00", "p.csv", LANDED),
    ("3", "Desk", "Office", None, "2023-01-01 00:00:00", "p.csv", LANDED),
]
ORDERS = [
    order("1", "1", "2024-05-01 09:00:00",
          '{"channel": " WEB ", "promo": {"applied": true, "code": "SAVE"}, "items": [{"product_id": 1, "qty": 2}, {"product_id": 2, "qty": 1}]}'),
    order("2", "1", "2024-05-01 10:00:00", '{"channel": "web", "items": [{"product_id": 1, "qty": 9}]}'),
    order("2", "1", "2024-05-01 11:00:00",
          '{"channel": "web", "promo": {"applied": true}, "items": [{"product_id": 2, "qty": 1}, {"product_id": 2, "qty": 2}]}'),
    order("3", "2", "2024-05-02 09:00:00",
          '{"channel": "kiosk", "items": [{"product_id": 1, "qty": 0}, {"product_id": 1, "qty": 1}, {"product_id": 3, "qty": 1}]}'),
    order("4", "2", "2024-05-02 10:00:00", '{"channel": "app", "items": [{"product_id": 99, "qty": 1}]}'),
    order("5", "2", "2024-05-02 11:00:00", '{"channel": "web", "items": [{"product_id": 1'),
    order("6", "1", "2030-01-01 00:00:00", '{"channel": "web", "items": [{"product_id": 1, "qty": 1}]}'),
    order("7", "99", "2024-05-02 12:00:00", '{"channel": "web", "items": [{"product_id": 1, "qty": 1}]}'),
    order("8", "1", "bad", '{"channel": "web", "items": [{"product_id": 1, "qty": 1}]}'),
    order(None, "1", "2024-05-02 13:00:00", '{"channel": "web", "k": 1, "items": [{"product_id": 1, "qty": 1}]}'),
]
RUNS = [(1, "b1", ts("2024-06-01 00:00:00"), "incremental", 1, "succeeded")]


@pytest.fixture(scope="module")
def run(spark):
    feeds = make_feeds(spark, CUSTOMERS, PRODUCTS, ORDERS, RUNS)
    return RetailRun(spark, feeds, last_run(feeds.runs), schedule=schedule(feeds.runs))


def test_orders_are_deduplicated_repaired_and_gated(run):
    orders = {r["order_id"]: r for r in run.silver_orders.collect()}
    assert sorted(orders) == [1, 2, 3, 4]
    assert orders[1]["order_channel"] == "web" and orders[1]["promo_applied"] and orders[1]["promo_code"] == "SAVE"
    assert not orders[2]["promo_applied"] and orders[2]["payload_item_count"] == 2
    assert orders[3]["order_channel"] == "other"
    reasons = {r["record_key"]: r["dq_failure_reason"] for r in run.silver_quarantine.filter("entity = 'order'").collect()}
    assert reasons == {"5": "malformed_json_payload", "6": "future_dated_order", "7": "unknown_customer",
                       "8": "unparseable_order_ts", "<null key>": "missing_order_id"}


def test_lines_keep_positions_and_reject_bad_items(run):
    lines = sorted((r["order_id"], r["line_number"]) for r in run.silver_order_items.collect())
    assert lines == [(1, 0), (1, 1), (2, 0), (2, 1), (3, 1)]
    rejected = {r["record_key"]: r["dq_failure_reason"] for r in run.silver_quarantine.filter("entity = 'order_item'").collect()}
    assert rejected == {"3-0": "non_positive_quantity", "3-2": "unknown_or_unpriced_product",
                        "4-0": "unknown_or_unpriced_product"}


def test_daily_sales_match_hand_worked_figures(run):
    rows = {(str(r["order_date"]), r["order_channel"]): r for r in run.fct_daily_sales.collect()}
    web = rows[("2024-05-01", "web")]
    assert (web["order_count"], web["line_count"], web["customer_count"], web["units_sold"]) == (2, 4, 1, 6)
    assert (web["gross_revenue"], web["promo_revenue"], web["avg_order_value"]) == (Decimal("30.00"), Decimal("22.50"), Decimal("15.00"))
    other = rows[("2024-05-02", "other")]
    assert (other["order_count"], other["line_count"], other["units_sold"]) == (1, 1, 1)
    assert (other["gross_revenue"], other["promo_revenue"], other["avg_order_value"]) == (Decimal("10.00"), Decimal("0.00"), Decimal("10.00"))
    assert len(rows) == 2


def test_health_rates_and_checks(run):
    health = {r["model_name"]: r for r in run.dq_layer_reconciliation.collect()}
    assert health["silver_orders"]["rejected_pct"] == Decimal("55.56")
    assert health["silver_order_items"]["rejected_pct"] == Decimal("37.50")
    assert health["silver_products"]["rejected_pct"] == Decimal("33.33")
    assert health["bronze_orders"]["rejected_row_count"] == 0
    results = {r["check_name"]: r for r in run_checks(suite_tables(run), singular_checks(run.ctx)).collect()}
    assert results["quarantine_rate_within_tolerance"]["status"] == "error"
    assert results["orders_have_at_least_one_line"]["status"] == "warn"
    assert results["orders_have_at_least_one_line"]["failures"] == 1
    assert results["fct_line_count_matches_silver"]["status"] == "pass"
    assert results["daily_sales_reconciles_to_fact"]["status"] == "pass"


def test_customers_are_cleaned(run):
    customers = {r["customer_id"]: r for r in run.silver_customers.collect()}
    assert customers[1]["first_name"] == "Ann" and customers[1]["email"] == "ann@example.com"
    assert customers[1]["country_code"] == "US" and customers[2]["country_code"] == "KR"
    assert customers[2]["has_valid_email"] is False
    products = {r["product_id"]: r for r in run.silver_products.collect()}
    assert products[2]["category"] == "Uncategorized" and 3 not in products


def test_building_twice_gives_the_same_tables(spark, tmp_path):
    from collections import Counter

    from tidemark.plans.build import build
    from tidemark.plans.pipeline import BUILD_TABLES

    feeds = make_feeds(spark, CUSTOMERS, PRODUCTS, ORDERS, RUNS)
    ctx, runs = last_run(feeds.runs), schedule(feeds.runs)
    first = build(spark, feeds, ctx, str(tmp_path / "a"), schedule=runs)
    second = build(spark, feeds, ctx, str(tmp_path / "b"), schedule=runs)
    for name in BUILD_TABLES:
        a, b = first.table(name), second.table(name)
        cols = [c for c in a.columns if c != "payload"]
        assert Counter(a.select(*cols).collect()) == Counter(b.select(*cols).collect()), name

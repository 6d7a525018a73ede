"""The retail pipeline's declared checks: 135 column and table checks plus 6 cross-table ones.

Bronze checks warn (landing keeps bad rows on purpose) except the merge key;
silver and gold checks are errors unless noted.
"""

from __future__ import annotations

import datetime as dt

from tidemark.checks import core
from tidemark.checks.suite import Check
from tidemark.context import RunContext
from tidemark.functions.text import COUNTRY_SPELLINGS, EMAIL_PATTERN, KNOWN_CHANNELS, OTHER_CHANNEL, UNKNOWN_COUNTRY
from tidemark.plans.gold import CALENDAR_END, CALENDAR_START

COUNTRY_CODES = [*COUNTRY_SPELLINGS, UNKNOWN_COUNTRY]
CHANNELS = [*KNOWN_CHANNELS, OTHER_CHANNEL]
ENTITIES = ["customer", "product", "order", "order_item"]
# The gate reasons, in gate order per entity (14 distinct values).
REASONS = [
    "missing_customer_id", "unparseable_signup_date",
    "missing_product_id", "missing_product_name", "missing_unit_price", "non_positive_unit_price",
    "missing_order_id", "unparseable_order_ts", "malformed_json_payload", "future_dated_order", "unknown_customer",
    "missing_quantity", "non_positive_quantity", "unknown_or_unpriced_product",
]
EXPECTED_CALENDAR_DAYS = (CALENDAR_END - CALENDAR_START).days + 1


def _listed(values) -> str:
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def _not_null(table, column, severity="error"):
    return Check(table, "not_null", column, severity, row_violation=f"{column} is null")


def _unique(table, column, severity="error"):
    return Check(table, "unique", column, severity, unique=(column,))


def _not_negative(table, column, strict=False, severity="error"):
    name = "positive" if strict else "not_negative"
    return Check(table, name, column, severity, row_violation=f"{column} {'<=' if strict else '<'} 0", per_value=True)


def _trimmed(table, column):
    return Check(table, "string_is_trimmed", column, row_violation=f"{column} <> trim({column})", per_value=True)


def _accepted(table, column, values, severity="error"):
    return Check(table, "accepted_values", column, severity, row_violation=f"{column} not in {_listed(values)}", per_value=True)


def _not_in_set(table, column, values, severity="warn"):
    return Check(table, "not_in_set", column, severity, row_violation=f"{column} in {_listed(values)}")


def _between(table, column, lo, hi):
    return Check(table, "values_between", column, row_violation=f"{column} not between {lo} and {hi}")


def _relationship(table, column, parent, field):
    return Check(table, "relationships", column, parent=(parent, field))


def _combination(table, columns):
    return Check(table, "unique_combination", ",".join(columns), unique=tuple(columns))


def _future(table, column, ctx, days, severity="error"):
    latest = ctx.as_of + dt.timedelta(days=days)
    return Check(table, "not_in_future", column, severity, row_violation=f"cast({column} as timestamp_ntz) > timestamp_ntz'{latest}'")


def _valid_email(table, severity="error"):
    return Check(table, "valid_email", "email", severity, row_violation=f"not trim(email) rlike r'{EMAIL_PATTERN}'")


def bronze_checks(ctx: RunContext) -> list[Check]:
    """The twelve bronze checks; all warn except the merge key's."""
    return [
        _not_null("bronze_customers", "customer_id", "warn"),
        _not_null("bronze_customers", "signup_date", "warn"),
        _valid_email("bronze_customers", "warn"),
        _not_null("bronze_products", "product_id", "warn"),
        _not_null("bronze_products", "unit_price", "warn"),
        _not_negative("bronze_products", "unit_price", severity="warn"),
        _not_null("bronze_orders", "order_id", "warn"),
        _not_null("bronze_orders", "order_ts", "warn"),
        _not_null("bronze_orders", "payload_text", "warn"),
        _future("bronze_orders", "order_ts", ctx, 1, "warn"),
        _not_null("bronze_orders", "_record_hash", "error"),
        _unique("bronze_orders", "_record_hash", "error"),
    ]


def silver_checks(ctx: RunContext, order_count_bounds=(100, 100_000)) -> list[Check]:
    sc, sp, so, si, sq = "silver_customers", "silver_products", "silver_orders", "silver_order_items", "silver_quarantine"
    return [
        *[_not_null(sc, c) for c in ["customer_id", "has_valid_email", "country_code", "signup_date"]],
        _unique(sc, "customer_id"),
        _trimmed(sc, "first_name"), _trimmed(sc, "last_name"),
        _valid_email(sc),
        Check(sc, "not_null_proportion", "email",
              violations=lambda t: core.check_not_null_proportion(t[sc], "email", 0.75)),
        _accepted(sc, "country_code", COUNTRY_CODES),
        _not_in_set(sc, "country_code", [UNKNOWN_COUNTRY]),
        _future(sc, "signup_date", ctx, 0),
        *[_not_null(sp, c) for c in ["product_id", "product_name", "category", "unit_price"]],
        _unique(sp, "product_id"),
        _trimmed(sp, "product_name"), _trimmed(sp, "category"),
        _not_negative(sp, "unit_price", strict=True),
        _between(sp, "unit_price", 0.01, 10000),
        *[_not_null(so, c) for c in ["order_id", "customer_id", "order_ts", "order_date", "order_channel",
                                     "promo_applied", "payload_item_count"]],
        _unique(so, "order_id"),
        _relationship(so, "customer_id", sc, "customer_id"),
        _future(so, "order_ts", ctx, 1),
        _accepted(so, "order_channel", CHANNELS),
        _not_in_set(so, "order_channel", [OTHER_CHANNEL]),
        _not_negative(so, "payload_item_count"),
        Check(so, "expression_is_true", "promo_applied",
              row_violation="promo_applied and promo_code is null"),
        Check(so, "row_count_between", None,
              violations=lambda t: core.check_row_count_between(t[so], *order_count_bounds)),
        *[_not_null(si, c) for c in ["order_id", "line_number", "product_id", "quantity"]],
        _combination(si, ["order_id", "line_number"]),
        _relationship(si, "order_id", so, "order_id"),
        _relationship(si, "product_id", sp, "product_id"),
        _not_negative(si, "quantity", strict=True),
        _between(si, "quantity", 1, 100),
        *[_not_null(sq, c) for c in ["entity", "record_key", "dq_failure_reason", "rejected_in_batch_id"]],
        _accepted(sq, "entity", ENTITIES),
        _accepted(sq, "dq_failure_reason", REASONS),
    ]


def gold_checks(ctx: RunContext) -> list[Check]:
    ps, dc, dp, dd = "products_snapshot", "dim_customers", "dim_products", "dim_dates"
    fo, fd, dq = "fct_order_items", "fct_daily_sales", "dq_layer_reconciliation"
    return [
        *[_not_null(ps, c) for c in ["version_id", "product_id", "unit_price", "valid_from"]],
        _unique(ps, "version_id"),
        _not_negative(ps, "unit_price", strict=True),
        *[_not_null(dc, c) for c in ["customer_key", "customer_id", "full_name", "country_code"]],
        _unique(dc, "customer_key"), _unique(dc, "customer_id"),
        _trimmed(dc, "full_name"),
        Check(dc, "length_between", "country_code",
              row_violation="length(country_code) <> 2"),
        _not_negative(dc, "days_since_signup"),
        *[_not_null(dp, c) for c in ["product_key", "product_id", "unit_price", "valid_from", "valid_to", "is_current"]],
        _unique(dp, "product_key"),
        _combination(dp, ["product_id", "valid_from"]),
        _not_negative(dp, "unit_price", strict=True),
        _not_null(dd, "date_key"), _not_null(dd, "is_weekend"), _unique(dd, "date_key"),
        Check(dd, "accepted_range", "calendar_year",
              row_violation=f"calendar_year not between {CALENDAR_START.year} and {CALENDAR_END.year}"),
        Check(dd, "accepted_range", "calendar_month", row_violation="calendar_month not between 1 and 12"),
        Check(dd, "row_count_equals", None,
              violations=lambda t: core.check_row_count_equals(t[dd], EXPECTED_CALENDAR_DAYS)),
        *[_not_null(fo, c) for c in ["order_item_key", "customer_key", "product_key", "order_date", "quantity",
                                     "unit_price", "line_amount"]],
        _unique(fo, "order_item_key"),
        _combination(fo, ["order_id", "line_number"]),
        _relationship(fo, "customer_key", dc, "customer_key"),
        _relationship(fo, "product_key", dp, "product_key"),
        _relationship(fo, "order_date", dd, "date_key"),
        _accepted(fo, "order_channel", CHANNELS),
        _not_negative(fo, "quantity", strict=True),
        _not_negative(fo, "unit_price", strict=True),
        _not_negative(fo, "line_amount"),
        Check(fo, "sum_matches_upstream", "line_amount",
              violations=lambda t: core.check_sum_matches(t[fo], "line_amount", t[fd], "gross_revenue", 0.01)),
        Check(fo, "expression_is_true", "line_amount", row_violation="line_amount <> round(quantity * unit_price, 2)"),
        *[_not_null(fd, c) for c in ["order_date", "order_channel", "order_count", "units_sold", "gross_revenue",
                                     "promo_revenue", "avg_order_value"]],
        _not_negative(fd, "order_count", strict=True),
        *[_not_negative(fd, c) for c in ["units_sold", "gross_revenue", "promo_revenue", "avg_order_value"]],
        _relationship(fd, "order_date", dd, "date_key"),
        _combination(fd, ["order_date", "order_channel"]),
        *[_not_null(dq, c) for c in ["layer", "model_name", "row_count", "rejected_row_count"]],
        _combination(dq, ["layer", "model_name"]),
        _accepted(dq, "layer", ["bronze", "silver", "gold"]),
        _not_negative(dq, "row_count"), _not_negative(dq, "rejected_row_count"),
        Check(dq, "accepted_range", "rejected_pct",
              row_violation="rejected_pct not between 0 and 100"),
        Check(dq, "expression_is_true", "rejected_pct", "warn", row_violation="rejected_pct > 10"),
    ]


def singular_checks(ctx: RunContext, orders_without_lines_error_above: int = 25,
                    max_rejected_pct: float | None = None) -> list[Check]:
    """Cross-table checks; three store their failing rows."""
    max_pct = ctx.quarantine_error_pct if max_rejected_pct is None else max_rejected_pct
    return [
        Check(None, "fct_line_count_matches_silver", None,
              violations=lambda t: core.check_counts_match(t["fct_order_items"], t["silver_order_items"])),
        Check(None, "flatten_preserved_every_line", None,
              violations=lambda t: core.check_flatten_complete(t["silver_orders"], t["int_order_items_cleaned"]),
              store_as="check_flatten_complete"),
        Check(None, "no_overlapping_product_versions", None,
              violations=lambda t: core.check_no_overlap(t["dim_products"], "product_id", "product_key")),
        Check(None, "daily_sales_reconciles_to_fact", None,
              violations=lambda t: core.check_aggregate_reconciles(t["fct_daily_sales"], t["fct_order_items"])),
        Check(None, "orders_have_at_least_one_line", None, "warn",
              violations=lambda t: core.check_has_children(t["silver_orders"], t["silver_order_items"]),
              error_above=orders_without_lines_error_above, store_as="check_orders_without_lines"),
        Check(None, "quarantine_rate_within_tolerance", None,
              violations=lambda t: core.check_quarantine_rate(t["dq_layer_reconciliation"], max_pct),
              store_as="check_quarantine_rate"),
    ]


def all_checks(ctx: RunContext) -> list[Check]:
    return [*bronze_checks(ctx), *silver_checks(ctx), *gold_checks(ctx), *singular_checks(ctx)]


def suite_tables(run) -> dict:
    """The tables the suite reads, from a composed or stored run."""
    names = [
        "bronze_customers", "bronze_products", "bronze_orders", "silver_customers", "silver_products",
        "silver_orders", "silver_order_items", "silver_quarantine", "products_snapshot", "dim_customers",
        "dim_products", "dim_dates", "fct_order_items", "fct_daily_sales", "dq_layer_reconciliation",
    ]
    tables = {n: run.table(n) for n in names}
    tables["int_order_items_cleaned"] = run.int_order_items
    return tables

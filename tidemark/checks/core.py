"""Data-quality checks. Each returns its violations as a DataFrame; none means pass.

Nulls pass unless a check says otherwise, and bounds are inclusive. Checks
that compare two totals aggregate a tagged union in one pass instead of
joining one-row tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import is_valid_email


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- row checks ----------------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false (null passes)."""
    return df.filter(~predicate)


def check_accepted_range(df: DataFrame, column: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    c = F.col(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < F.lit(lo)) if inclusive else (c <= F.lit(lo)))
    if hi is not None:
        bad = bad | ((c > F.lit(hi)) if inclusive else (c >= F.lit(hi)))
    return df.filter(c.isNotNull() & bad)


def check_values_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    return check_accepted_range(df, column, lo, hi, inclusive=True)


def check_not_in_set(df: DataFrame, column: str, values) -> DataFrame:
    return df.filter(F.col(column).isin(*values))


def check_length_between(df: DataFrame, column: str, lo: int, hi: int) -> DataFrame:
    n = F.length(F.col(column))
    return df.filter(F.col(column).isNotNull() & ~n.between(lo, hi))


def check_valid_email(df: DataFrame, column: str) -> DataFrame:
    """``failing_value`` per row whose email is present but malformed."""
    return df.filter(F.col(column).isNotNull() & ~is_valid_email(column)).select(
        F.col(column).alias("failing_value")
    )


def check_not_in_future(df: DataFrame, column: str, as_of: dt.datetime, tolerance_days: int = 0) -> DataFrame:
    """``failing_value`` per row later than ``as_of`` plus the tolerance, compared as timestamps."""
    bound = F.lit(as_of + dt.timedelta(days=tolerance_days)).cast("timestamp_ntz")
    return df.filter(F.col(column).cast("timestamp_ntz") > bound).select(F.col(column).alias("failing_value"))


# ---- grouped checks --------------------------------------------------------------

def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-null value with its count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each repeated combination; nulls group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Each distinct non-null value outside the set, with its count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-null key has no parent row (an anti-join)."""
    keys = parent.select(F.col(field).alias(column))
    return df.filter(F.col(column).isNotNull()).join(keys, on=column, how="left_anti")


def check_not_negative(df: DataFrame, column: str, allow_zero: bool = True) -> DataFrame:
    """``(failing_value, occurrences)`` per value below zero (or at/below zero)."""
    c = F.col(column)
    bad = (c < 0) if allow_zero else (c <= 0)
    return df.filter(bad).groupBy(c.alias("failing_value")).agg(F.count(F.lit(1)).alias("occurrences"))


def check_trimmed(df: DataFrame, column: str) -> DataFrame:
    """``(failing_value, occurrences)`` per value with leading or trailing spaces."""
    c = F.col(column)
    return df.filter(c != F.trim(c)).groupBy(c.alias("failing_value")).agg(F.count(F.lit(1)).alias("occurrences"))


def check_not_null_proportion(df: DataFrame, column: str, at_least: float) -> DataFrame:
    """One row with ``non_null_share`` when it is below ``at_least``; none for an empty table."""
    share = F.try_divide(F.count(F.col(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    return df.agg(share.alias("non_null_share")).filter(F.col("non_null_share") < at_least)


def check_row_count_between(df: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    n = F.col("row_count")
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (n < lo)
    if hi is not None:
        bad = bad | (n > hi)
    return df.agg(F.count(F.lit(1)).alias("row_count")).filter(bad)


def check_row_count_equals(df: DataFrame, expected: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") != expected)


# ---- reconciliations ---------------------------------------------------------------

def _two_totals(left: DataFrame, left_expr: Column, right: DataFrame, right_expr: Column,
                out_type: str) -> DataFrame:
    """Both totals in one row, from one aggregate over a tagged union; empty sums are 0."""
    a = left.select(F.lit(0).alias("_side"), left_expr.cast(out_type).alias("_v"))
    b = right.select(F.lit(1).alias("_side"), right_expr.cast(out_type).alias("_v"))
    both = a.unionByName(b)
    return both.agg(
        F.coalesce(F.sum(F.when(F.col("_side") == 0, F.col("_v"))), F.lit(0)).cast(out_type).alias("_left"),
        F.coalesce(F.sum(F.when(F.col("_side") == 1, F.col("_v"))), F.lit(0)).cast(out_type).alias("_right"),
    )


def check_sum_matches(df: DataFrame, column: str, upstream: DataFrame, upstream_column: str,
                      tolerance: float = 0.01) -> DataFrame:
    """``(model_total, upstream_total, difference)`` when the totals differ by more than the tolerance."""
    t = _two_totals(df, F.col(column), upstream, F.col(upstream_column), "decimal(38,2)")
    return t.select(
        F.col("_left").alias("model_total"),
        F.col("_right").alias("upstream_total"),
        (F.col("_left") - F.col("_right")).cast("decimal(38,2)").alias("difference"),
    ).filter(F.abs(F.col("difference")) > F.lit(tolerance))


def check_counts_match(df: DataFrame, other: DataFrame) -> DataFrame:
    """``(fact_row_count, silver_row_count, difference)`` when row counts differ."""
    t = _two_totals(df, F.lit(1), other, F.lit(1), "bigint")
    return t.select(
        F.col("_left").alias("fact_row_count"),
        F.col("_right").alias("silver_row_count"),
        (F.col("_left") - F.col("_right")).alias("difference"),
    ).filter(F.col("difference") != 0)


def check_aggregate_reconciles(daily: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue and unit totals of the aggregate against the fact, when either disagrees."""
    parts = (
        fact.select(F.lit(0).alias("_side"), F.col("line_amount").cast("decimal(38,2)").alias("_rev"),
                    F.col("quantity").cast("bigint").alias("_units"))
        .unionByName(daily.select(F.lit(1).alias("_side"), F.col("gross_revenue").cast("decimal(38,2)").alias("_rev"),
                                  F.col("units_sold").cast("bigint").alias("_units")))
    )

    def total(side, col, typ):
        return F.coalesce(F.sum(F.when(F.col("_side") == side, F.col(col))), F.lit(0)).cast(typ)

    t = parts.agg(
        total(0, "_rev", "decimal(38,2)").alias("fact_revenue"),
        total(1, "_rev", "decimal(38,2)").alias("daily_revenue"),
        total(0, "_units", "bigint").alias("fact_units"),
        total(1, "_units", "bigint").alias("daily_units"),
    )
    return t.filter(
        (F.abs(F.col("fact_revenue") - F.col("daily_revenue")) > F.lit(0.01))
        | (F.col("fact_units") != F.col("daily_units"))
    )


def check_flatten_complete(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted orders whose flattened line count (before gating) differs from the array length."""
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("actual_line_count"))
    joined = orders.select("order_id", F.col("payload_item_count").alias("expected_line_count")).join(
        counts, "order_id", "left"
    )
    return joined.select(
        "order_id", "expected_line_count",
        F.coalesce(F.col("actual_line_count"), F.lit(0)).cast("bigint").alias("actual_line_count"),
    ).filter(F.col("expected_line_count") != F.col("actual_line_count"))


def check_has_children(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted orders with no accepted line."""
    return orders.join(lines.select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_date", "order_channel", F.col("payload_item_count").alias("lines_in_payload")
    )


def check_no_overlap(versions: DataFrame, key: str, version_key: str,
                     valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Each unordered pair of versions of one key whose half-open windows overlap.

    A window per key marks versions that start before an earlier version ends
    (ordered by start, then version key); only keys with such a version are
    joined with themselves, so a correct history joins nothing.
    """
    order = Window.partitionBy(key).orderBy(valid_from, version_key).rowsBetween(Window.unboundedPreceding, -1)
    marked = versions.withColumn("_prev_end", F.max(valid_to).over(order))
    suspects = marked.filter(F.col(valid_from) < F.col("_prev_end")).select(key).distinct()
    v = versions.join(suspects, key, "left_semi")
    a, b = v.alias("_a"), v.alias("_b")
    cond = [
        F.col(f"_a.{key}") == F.col(f"_b.{key}"),
        F.col(f"_a.{valid_from}") < F.col(f"_b.{valid_to}"),
        F.col(f"_b.{valid_from}") < F.col(f"_a.{valid_to}"),
        (F.col(f"_a.{valid_from}") < F.col(f"_b.{valid_from}"))
        | ((F.col(f"_a.{valid_from}") == F.col(f"_b.{valid_from}")) & (F.col(f"_a.{version_key}") < F.col(f"_b.{version_key}"))),
    ]
    return a.join(b, cond, "inner").select(
        F.col(f"_a.{key}").alias(key),
        F.col(f"_a.{version_key}").alias("first_key"), F.col(f"_a.{valid_from}").alias("first_from"),
        F.col(f"_a.{valid_to}").alias("first_to"),
        F.col(f"_b.{version_key}").alias("second_key"), F.col(f"_b.{valid_from}").alias("second_from"),
        F.col(f"_b.{valid_to}").alias("second_to"),
    )


def check_quarantine_rate(health: DataFrame, max_pct: float = 20.0) -> DataFrame:
    return health.filter(F.col("rejected_pct") > F.lit(max_pct)).select(
        "layer", "model_name", "row_count", "rejected_row_count", "rejected_pct"
    )

"""Keep the newest row per key of a change feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_latest(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column],
    null_keys: str = "separate",
) -> DataFrame:
    """Keep the first row per key under ``order_by``.

    ``order_by`` must be a total order over the rows that matter (break ties on
    the data columns) so the result does not depend on input order.

    ``null_keys='separate'`` keeps every row whose key has a null part: such
    rows have no identity to deduplicate on, and each must still reach the
    quarantine. ``'collapse'`` treats all null keys as one key.

    Plans as a top-1 window; Spark adds a partial group limit before the
    shuffle, so a key with many copies is cut down on the map side.
    """
    part = [F.col(k) for k in keys]
    if null_keys == "separate":
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        df = df.withColumn("_null_key_row", F.when(any_null, F.monotonically_increasing_id()))
        part.append(F.col("_null_key_row"))
    elif null_keys != "collapse":
        raise ValueError("null_keys must be 'separate' or 'collapse'")
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order_by)))
    out = ranked.filter(F.col("_rank") == 1).drop("_rank")
    return out.drop("_null_key_row") if null_keys == "separate" else out


def newest_first(ts_columns: list[str], tie_columns: list[str]) -> list[Column]:
    """Order: each time column descending with nulls first (a null time counts as
    newest), then the tie columns ascending with nulls first."""
    return [F.col(c).desc_nulls_first() for c in ts_columns] + [
        F.col(c).asc_nulls_first() for c in tie_columns
    ]

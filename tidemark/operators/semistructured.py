"""Flattening of arrays held in a JSON (variant) column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_items(
    df: DataFrame,
    variant_col: str,
    path: str,
    fields: dict[str, Callable[[Column], Column]],
    keep: list[str],
    position_col: str = "line_number",
) -> DataFrame:
    """One row per element of the array at ``path``, with its 0-based position.

    An absent key, JSON null, an object or any other non-array gives no rows;
    positions are never renumbered. ``fields`` maps output columns to
    functions of the element variant.
    """
    return rows_of_items(df.select(*keep, typed_items(variant_col, path, fields).alias("_items")), "_items", keep, position_col)


def typed_items(variant_col: str, path: str, fields: dict[str, Callable[[Column], Column]]) -> Column:
    """The array at ``path`` with the named fields of each element, so that a stored copy need not be parsed again.
    Null when there is no array."""
    elements = F.try_variant_get(F.col(variant_col), path, "array<variant>")
    return F.transform(elements, lambda item: F.struct(*[fn(item).alias(name) for name, fn in fields.items()]))


def rows_of_items(df: DataFrame, items_col: str, keep: list[str], position_col: str = "line_number") -> DataFrame:
    """One row per element of an array of typed items, with its 0-based position."""
    exploded = df.select(*keep, F.posexplode(items_col).alias("_pos", "_item"))
    return exploded.select(*keep, F.col("_pos").cast("int").alias(position_col), "_item.*")


def item_count(variant_col: str, path: str) -> Column:
    """Length of the array at ``path``, 0 when absent or not an array."""
    return F.coalesce(
        F.array_size(F.try_variant_get(F.col(variant_col), path, "array<variant>")), F.lit(0)
    ).cast("int")

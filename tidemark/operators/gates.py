"""Quality gates: label rows with a failure reason, split, and collect rejects."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "dq_failure_reason"
NULL_KEY_TEXT = "<null key>"


def label_failures(df: DataFrame, rules: list[tuple[str, Column]], reason_col: str = REASON) -> DataFrame:
    """Add ``reason_col``: the reason of the first rule whose condition holds, else null."""
    expr = None
    for reason, condition in rules:
        cond = F.coalesce(condition, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return df.withColumn(reason_col, expr if expr is not None else F.lit(None).cast("string"))


def split_gate(labelled: DataFrame, reason_col: str = REASON) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows; every row lands in exactly one."""
    return (
        labelled.filter(F.col(reason_col).isNull()),
        labelled.filter(F.col(reason_col).isNotNull()),
    )


def flag_unknown_keys(
    df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None,
    flag: str = "_unknown_key", parent_unique: bool = True,
) -> DataFrame:
    """Add a boolean ``flag``: true when the row's key has no parent row (a null key is unknown).

    A left join to the parent keys; the planner broadcasts the parent when its
    measured size allows and otherwise shuffles, splitting skewed keys.
    """
    keys = parent.select(F.col(parent_key or key).alias(key))
    if not parent_unique:
        keys = keys.dropDuplicates([key])
    keys = keys.withColumn("_parent_found", F.lit(True))
    return df.join(keys, on=key, how="left").withColumn(
        flag, F.col("_parent_found").isNull()
    ).drop("_parent_found")


@dataclass(frozen=True)
class RejectSource:
    """Where to find one entity's rejects and how to print its key."""

    entity: str
    model: str
    labelled: DataFrame
    record_key: Column
    batch_col: str = "_batch_id"
    loaded_col: str = "_loaded_at"


def collect_rejects(sources: Iterable[RejectSource], reason_col: str = REASON) -> DataFrame:
    """One narrow table of rejects from any number of entities."""
    parts = [
        s.labelled.filter(F.col(reason_col).isNotNull()).select(
            F.lit(s.entity).alias("entity"),
            F.lit(s.model).alias("rejected_by_model"),
            F.coalesce(s.record_key, F.lit(NULL_KEY_TEXT)).alias("record_key"),
            F.col(reason_col).alias("dq_failure_reason"),
            F.col(s.batch_col).alias("rejected_in_batch_id"),
            F.col(s.loaded_col).cast("timestamp_ntz").alias("rejected_at"),
        )
        for s in sources
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def count_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, empty tables included.

    The rows of all tables are counted in one aggregate, partly before its shuffle.
    """
    session = next(iter(tables.values())).sparkSession
    names = session.createDataFrame([(name,) for name in tables], "table_name string")
    rows = reduce(DataFrame.unionAll, [df.select(F.lit(name).alias("table_name")) for name, df in tables.items()])
    counts = rows.groupBy("table_name").agg(F.count("*").alias("row_count"))
    return names.join(counts, "table_name", "left").select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))

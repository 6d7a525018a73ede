"""Bounded-memory summaries that merge across partitions.

Distinct counts use Spark's theta sketches: exact until a group holds more
distinct values than the sketch's nominal entries, then an estimate whose
relative standard error is about 1/sqrt(2**lg_nominal_entries); sketches of
disjoint slices union into the sketch of the whole. Heavy hitters use a
weighted Misra-Gries summary per partition, merged by the rule of Agarwal et
al. ("Mergeable Summaries", PODS 2012): add counters, subtract the (k+1)-th
largest, drop what is not positive. Every estimate is at most the true total
and at least the true total minus N/(k+1).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_sketch(col, lg_nominal_entries: int = 12) -> Column:
    """Theta sketch aggregate of a column's values."""
    return F.theta_sketch_agg(col, lg_nominal_entries)


def sketch_estimate(sketch) -> Column:
    return F.theta_sketch_estimate(sketch).cast("bigint")


def approx_distinct(df: DataFrame, keys: list, col: str, lg_nominal_entries: int = 12,
                    out: str = "estimate") -> DataFrame:
    """Estimated distinct ``col`` values per group."""
    return df.groupBy(*keys).agg(sketch_estimate(distinct_sketch(col, lg_nominal_entries)).alias(out))


def _reduce(counters: dict, k: int) -> dict:
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {key: c - cut for key, c in counters.items() if c - cut > 0}


def misra_gries_partitions(k: int):
    """A ``mapInPandas`` function: one weighted Misra-Gries summary (at most ``k`` rows) per partition.

    Each Arrow batch is summed per key first, then folded into the summary, so
    memory holds one batch plus ``k`` counters.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for batch in batches:
            sums = batch.dropna(subset=["item"]).groupby("item")["weight"].sum()
            for item, weight in sums.items():
                counters[item] = counters.get(item, 0) + int(weight)
            counters = _reduce(counters, k)
        yield pd.DataFrame({"item": list(counters.keys()), "count": list(counters.values())},
                           columns=["item", "count"]).astype({"item": "int64", "count": "int64"})
    return summarise


def heavy_hitters(df: DataFrame, item: str, weight: str, k: int) -> DataFrame:
    """Items with their Misra-Gries estimate (never above the truth, at most N/(k+1) below).

    Partition summaries are merged with one aggregate; the (k+1)-th largest
    merged counter comes from a bounded top-(k+1) of that merged summary.
    """
    # Ship the summary code with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pairs = df.select(F.col(item).cast("long").alias("item"), F.col(weight).cast("long").alias("weight"))
    summaries = pairs.mapInPandas(misra_gries_partitions(k), "item long, count long")
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    top = merged.orderBy(F.col("count").desc()).limit(k + 1)
    cut = top.agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0)).alias("cut")).scalar()
    return merged.select(F.col("item"), (F.col("count") - cut).alias("estimate")).filter(F.col("estimate") > 0)

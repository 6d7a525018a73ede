"""Calendar spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` up to ``end``, end excluded."""
    days = (end - start).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )

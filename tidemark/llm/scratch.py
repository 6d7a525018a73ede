"""Intermediate tables in the shared checkpoint folder, so lost executors never force a recomputation from the source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and return it read back."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

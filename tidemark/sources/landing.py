"""Landing of delimited text feeds as all-text columns.

Nothing is rejected, trimmed or re-typed except the loader's arrival stamp.
Quoted fields may hold delimiters, doubled quotes and line breaks, so files
are parsed whole (multi-line mode); a feed of many files still reads in
parallel, one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def landing_schema(columns: list[str], timestamp_columns: tuple[str, ...] = ("_ingested_at",)) -> StructType:
    """All-text schema, with the loader's timestamp stamps typed."""
    return StructType([
        StructField(c, TimestampNTZType() if c in timestamp_columns else StringType(), True)
        for c in columns
    ])


def read_landing(spark: SparkSession, path: str, file_columns: list[str],
                 output_columns: list[str] | None = None,
                 timestamp_columns: tuple[str, ...] = ("_ingested_at",)) -> DataFrame:
    """Read header CSV files under ``path`` with a declared schema.

    ``file_columns`` is the column order in the files. Feeds evolve by
    appending columns, so a file written before a column existed reads it as
    null. Padding, embedded quotes, commas, newlines and non-ASCII text come
    back unchanged; an empty field reads as null.
    """
    df = (
        spark.read.schema(landing_schema(file_columns, timestamp_columns))
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    return df.select(*(output_columns or file_columns))

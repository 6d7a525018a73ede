"""Deterministic keys and record hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# Text standing for null inside a hashed key, so (null, x) and (x, null) differ.
NULL_SENTINEL = "_tidemark_null_"
TIMESTAMP_KEY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _as_key_text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_SENTINEL))


def key_text(df_schema, columns) -> list[Column]:
    """Key parts as text; timestamps are formatted explicitly before hashing."""
    parts = []
    for name in columns:
        dtype = df_schema[name].dataType
        if isinstance(dtype, (TimestampNTZType, TimestampType)):
            parts.append(
                F.coalesce(F.date_format(F.col(name), TIMESTAMP_KEY_FORMAT), F.lit(NULL_SENTINEL))
            )
        else:
            parts.append(_as_key_text(name))
    return parts


def surrogate_key(df, columns) -> Column:
    """MD5 of the key parts joined by '-', nulls replaced by a sentinel."""
    return F.md5(F.concat_ws("-", *key_text(df.schema, columns)))

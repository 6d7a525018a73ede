"""DataFrame-level conforming and repair operators over named columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import (
    clean_email, clean_name, conform_country as country_code, conform_enum as enum_value, fill_blank as blank_default,
    is_valid_email, json_field, lenient_date, lenient_timestamp, money, parse_json, whole_number,
)

# Soft casts by target type name; every one turns a bad value into null and keeps the row.
SOFT_CASTS: dict[str, Callable[[Column], Column]] = {
    "bigint": whole_number,
    "decimal(10,2)": money,
    "date": lenient_date,
    "timestamp_ntz": lenient_timestamp,
    "variant": parse_json,
}


def soft_cast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the given types; unparseable values become null."""
    return df.withColumns({c: SOFT_CASTS[t](F.col(c)) for c, t in types.items()})


def clean_names(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim and capitalise each name column word by word."""
    return df.withColumns({c: clean_name(c) for c in columns})


def repair_email(df: DataFrame, column: str, flag: str = "has_valid_email") -> DataFrame:
    """Valid addresses trimmed and lower-cased, others null, plus a never-null validity flag."""
    return df.withColumns({flag: is_valid_email(column), column: clean_email(column)})


def conform_country(df: DataFrame, column: str, out: str = "country_code") -> DataFrame:
    return df.withColumn(out, country_code(column))


def fill_blank(df: DataFrame, defaults: dict[str, str | None]) -> DataFrame:
    """Trim; blank or null becomes the column's default (null when the default is None)."""
    return df.withColumns({c: blank_default(c, d) for c, d in defaults.items()})


def conform_enum(df: DataFrame, column: str, allowed, other: str) -> DataFrame:
    return df.withColumn(column, enum_value(column, allowed, other))


def repair_flag(df: DataFrame, flag: str, evidence: str) -> DataFrame:
    """A flag holds only when it is set and its evidence exists; evidence alone does not set it."""
    return df.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)) & F.col(evidence).isNotNull())


def extract_json(df: DataFrame, column: str, paths: dict[str, tuple[str, str]]) -> DataFrame:
    """Typed columns from a variant column: ``{name: (json_path, type)}``; missing or mistyped is null."""
    return df.withColumns({name: json_field(column, path, type_) for name, (path, type_) in paths.items()})

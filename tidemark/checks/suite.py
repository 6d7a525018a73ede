"""Running checks together, storing failures and gating publication."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """One declared check.

    Most checks of one table say what they look for, so that ``run_checks`` can
    count them all in one pass:

    * ``row_violation`` is a SQL condition that is true for a failing row. With ``per_value`` the check
      counts the different values of ``column`` in failing rows.
    * ``unique`` names columns whose combination must not repeat. A null in a
      single column passes; nulls in a combination are equal.
    * ``parent`` is the table and column that must hold every value of ``column``.

    Other checks give ``violations``, a function of the tables returning the
    failing rows. Severity is ``warn`` or ``error``; with ``error_above`` a check
    warns on any failure and errors only above that many. ``table`` is null for
    checks across tables.
    """

    table: str | None
    name: str
    column: str | None = None
    severity: str = "error"
    row_violation: str | None = None
    per_value: bool = False
    unique: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None
    violations: Callable[[Tables], DataFrame] | None = None
    error_above: int | None = None
    store_as: str | None = None


RESULT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "severity", "status"]

# What a key's rows say about a check.
_ROWS, _VALUES, _REPEATED, _ORPHANS = range(4)


def _evidence(table: str, checks: list[Check]) -> str:
    """SQL for an array with evidence from one row of ``table`` for each check that reads it, or null."""
    def found(number: int, kind: int, key: str, when: str, is_parent: bool = False) -> str:
        return f"if({when}, struct({number} as number, {kind} as kind, cast({key} as string) as key, {is_parent} as is_parent), null)"

    out = []
    for number, check in enumerate(checks):
        if check.parent and check.parent[0] == table:
            out.append(found(number, _ORPHANS, check.parent[1], "true", is_parent=True))
        if check.table != table or check.violations is not None:
            continue
        if check.parent:
            out.append(found(number, _ORPHANS, check.column, f"{check.column} is not null"))
        elif len(check.unique) == 1:
            out.append(found(number, _REPEATED, check.unique[0], f"{check.unique[0]} is not null"))
        elif check.unique:
            out.append(found(number, _REPEATED, f"to_json(struct({', '.join(check.unique)}))", "true"))
        elif check.per_value:
            out.append(found(number, _VALUES, check.column, check.row_violation))
        else:
            out.append(found(number, _ROWS, "null", check.row_violation))
    return f"array_compact(array({', '.join(out)}))"


def run_checks(tables: Tables, checks: list[Check], stored: Tables | None = None) -> DataFrame:
    """One ``(table_name, check_name, column_name, failures, severity, status)`` row per check.

    Every table is read once. Its rows give evidence for all checks that look at
    it: a failing row, a key that must be unique, a key that needs a parent, or a
    parent. Evidence is summed up by check and key, partly before the shuffle, so
    neither a key nor a value that very many rows hold is a problem. ``stored``
    holds the failing rows of checks that have been stored already, by name.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for table in {c.table for c in checks if c.violations is None} | {c.parent[0] for c in checks if c.parent}:
        parts.append(tables[table].selectExpr(f"inline({_evidence(table, checks)})"))
    numbers = [(i, c.table, c.name, c.column, c.severity, c.error_above) for i, c in enumerate(checks)]
    declared = spark.createDataFrame(numbers, "number int, table_name string, check_name string, column_name string, severity string, error_above long")

    failures = []
    if parts:
        own = F.count_if(~F.col("is_parent"))
        keys = reduce(DataFrame.unionAll, parts).groupBy("number", "kind", "key").agg(own.alias("rows"), F.bool_or("is_parent").alias("has_parent"))
        failing = (F.when(F.col("kind") == _ROWS, F.col("rows")).when(F.col("kind") == _VALUES, 1)
                   .when(F.col("kind") == _REPEATED, (F.col("rows") > 1).cast("long")).otherwise(F.when(F.col("has_parent"), 0).otherwise(F.col("rows"))))
        failures.append(keys.groupBy("number").agg(F.sum(failing).alias("failures")))
    for number, check in enumerate(checks):
        if check.violations is not None:
            rows = stored[check.store_as] if stored and check.store_as in stored else check.violations(tables)
            failures.append(rows.agg(F.lit(number).alias("number"), F.count("*").alias("failures")))

    counted = declared.join(reduce(DataFrame.unionAll, failures), "number", "left").withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
    failed = F.when(F.col("error_above").isNull(), F.col("severity")).when(F.col("failures") > F.col("error_above"), "error").otherwise("warn")
    return counted.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(failed)).select(*RESULT_COLUMNS)


def store_failures(violations: DataFrame, path: str) -> DataFrame:
    """Save a check's failing rows, even when there are none."""
    violations.write.mode("overwrite").parquet(path)
    return violations.sparkSession.read.schema(violations.schema).parquet(path)


def store_flagged_failures(tables: Tables, checks: list[Check], root: str) -> Tables:
    """Store the failing rows of every check that asks for it, at the same time; returns them by name."""
    flagged = [c for c in checks if c.store_as]
    with ThreadPoolExecutor(max_workers=4) as pool:
        stored = list(pool.map(lambda c: store_failures(c.violations(tables), f"{root.rstrip('/')}/{c.store_as}"), flagged))
    return {c.store_as: rows for c, rows in zip(flagged, stored, strict=True)}


class Publisher:
    """Publishes versions of one table: a version is visible once its pointer is written.

    Each publication writes the data to a new folder, then records a pointer
    through a Spark job commit; readers follow the newest pointer. A failed
    or stopped publication leaves the previous version in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointers(self) -> DataFrame | None:
        """The published versions; None when there is no folder of them yet."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_pointers")
        if not folder.getFileSystem(context._jsc.hadoopConfiguration()).exists(folder):
            return None
        return self.spark.read.schema("seq long, path string").json(f"{self.root}/_pointers")

    def current_path(self) -> str | None:
        pointers = self._pointers()
        if pointers is None:
            return None
        row = pointers.orderBy(F.col("seq").desc()).select("path").limit(1).collect()
        return row[0]["path"] if row else None

    def current(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def publish(self, df: DataFrame) -> str:
        path = f"{self.root}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        pointers = self._pointers()
        seq = pointers.count() if pointers is not None else 0
        self.spark.createDataFrame([(seq, path)], "seq long, path string").coalesce(1).write.mode(
            "errorifexists"
        ).json(f"{self.root}/_pointers/seq={seq:06d}")
        return path


def publish_if_clean(gates: dict[str, DataFrame], df: DataFrame, publisher: Publisher) -> DataFrame:
    """Count each gate check's failing rows; publish ``df`` only when all pass.

    Returns one ``(check_name, failures, status)`` row per gate; only those
    counts reach the driver.
    """
    spark = df.sparkSession
    parts = [v.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures") for name, v in gates.items()]
    results = reduce(lambda a, b: a.unionByName(b), parts).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("error"))
    )
    rows = results.collect()
    if all(r["status"] == "pass" for r in rows):
        publisher.publish(df)
    return spark.createDataFrame(rows, "check_name string, failures bigint, status string")

"""Which fields and value types JSON payloads hold, to any depth, month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import parse_json
from tidemark.session import new_workspace
from tidemark.sources.tables import write_table

# Levels of nesting followed in one job; deeper payloads go on in the next.
LEVELS = 4
# Types of variants that are not numbers.
JSON_TYPES = {"VOID": "null", "BOOLEAN": "boolean", "STRING": "string", "OBJECT": "object", "ARRAY": "array"}


def _value_type(value: Column) -> Column:
    """JSON type of a variant. Its schema is made once, as making it reads all of the value."""
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return F.coalesce(F.try_element_at(names, F.substring_index(F.schema_of_variant(value), "<", 1)), F.lit("number"))


def _children(node: Column) -> Column:
    """The values directly inside an object or array, with their paths."""
    entries = F.map_entries(F.try_variant_get(node.value, "$", "map<string,variant>"))
    elements = F.try_variant_get(node.value, "$", "array<variant>")
    inside = F.when(node.json_type == "object", F.transform(entries, lambda e: F.struct(F.concat(node.path, F.lit("."), e.key).alias("path"), e.value.alias("value"))))
    inside = inside.when(node.json_type == "array", F.transform(elements, lambda e: F.struct(F.concat(node.path, F.lit("[]")).alias("path"), e.alias("value"))))
    return F.coalesce(inside, F.array().cast("array<struct<path:string,value:variant>>"))


def _typed(nodes: Column) -> Column:
    return F.transform(nodes, lambda n: F.struct(n.path.alias("path"), n.value.alias("value"), _value_type(n.value).alias("json_type")))


def _shape(json_type: Column, path: Column) -> Column:
    """Type and path in one text: equal texts in an array are found by hashing, equal structs by comparing all pairs."""
    return F.concat(json_type, F.lit(" "), path)


def payload_shapes(payloads: DataFrame, text: Column, month: Column) -> DataFrame:
    """Per month, every path and value type found in JSON texts, with the number of texts that hold it.

    ``$`` is the whole text: ``missing`` if null, ``invalid`` if it is not JSON or
    repeats a key. A key adds ``.`` and its name, an array's elements add ``[]``.
    ``is_new`` marks what no earlier month has.

    Payloads are followed level by level within their rows, so nothing is
    shuffled before the final count, which is summed up per task first.
    """
    spark = payloads.sparkSession
    parsed = payloads.select(month.alias("month"), text.alias("text"), parse_json(text).alias("value"))
    whole = F.when(F.col("text").isNull(), "missing").when(F.col("value").isNull(), "invalid").otherwise(_value_type(F.col("value")))
    root = F.struct(F.lit("$").alias("path"), F.col("value"), F.col("json_type"))
    level = parsed.select("month", "value", whole.alias("json_type")).select("month", F.array(root).alias("nodes"), F.array(_shape(F.col("json_type"), F.lit("$"))).alias("seen"))
    done, workspace = [], new_workspace(spark, "payload-shapes")
    while True:
        for _ in range(LEVELS):
            level = level.select("month", _typed(F.flatten(F.transform("nodes", _children))).alias("nodes"), "seen")
            found = F.array_distinct(F.transform("nodes", lambda n: _shape(n.json_type, n.path)))
            level = level.select("month", F.filter("nodes", lambda n: n.json_type.isin("object", "array")).alias("nodes"), F.concat("seen", found).alias("seen"))
        level = write_table(level.withColumn("seen", F.array_distinct("seen")), f"{workspace}/{len(done)}")
        done.append(level.where(F.size("nodes") == 0).select("month", "seen"))
        level = level.where(F.size("nodes") > 0)
        if level.isEmpty():
            break
    shapes = reduce(DataFrame.unionAll, done).select("month", F.explode("seen").alias("shape")).groupBy("month", "shape").agg(F.count("*").alias("rows_seen"))
    json_type = F.substring_index("shape", " ", 1)
    counts = shapes.select("month", F.expr("substring(shape, length(substring_index(shape, ' ', 1)) + 2)").alias("path"), json_type.alias("json_type"), "rows_seen")
    in_month = F.sum(F.when(F.col("path") == "$", F.col("rows_seen"))).over(Window.partitionBy("month"))
    share = F.round(F.col("rows_seen").cast("decimal(20,0)") * 100 / in_month.cast("decimal(20,0)"), 2).cast("decimal(5,2)")
    first = F.min("month").over(Window.partitionBy("path", "json_type"))
    return counts.select(F.col("month").alias("ingestion_month"), "path", "json_type", "rows_seen", share.alias("pct_of_month"), (F.col("month") == first).alias("is_new"))

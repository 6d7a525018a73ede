"""How filters interact: what each one removes in every order they could run in.

Orders are numbered by their Lehmer rank, which is their place in dictionary
order. All orders that begin with the same filters are neighbours, so the rows
that fail a given set of filters are removed at one step in whole intervals of
ranks. Their count is added where an interval begins and taken off where it
ends; a running sum over the ranks then gives every order's removals, without
applying any order to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """``(failed, step, start, stop)``: rows that fail the filters in the bit mask ``failed`` go at ``step`` in the orders ranked ``start`` to ``stop - 1``."""
    def walk(failed: int, left: list[int], start: int) -> Iterator[tuple[int, int, int, int]]:
        width = factorial(len(left) - 1)
        for place, own in enumerate(left):
            first = start + place * width
            if failed >> own & 1:
                yield failed, filters - len(left) + 1, first, first + width
            else:
                yield from walk(failed, left[:place] + left[place + 1:], first)

    for failed in range(1, 1 << filters):
        yield from walk(failed, list(range(filters)), 0)


def audit_filters(rows: DataFrame, part: Column, fails: Mapping[str, Column], tallies: Mapping[str, Column]) -> DataFrame:
    """Count what every filter does at every step of every order.

    ``fails`` maps one-letter filter names, in alphabetical order, to conditions
    that are true where a row fails; ``tallies`` maps column names to conditions
    whose removed rows are counted too. Null conditions count as false. Up to
    seven filters are sensible, as there is a row for each of their orders.

    Returns, for each value of ``part`` (null: empty string), each
    ``filter_order`` and each ``step`` from 1: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed earlier),
    ``unique_fails`` (failing its filter alone), the tallies of what it removed,
    and ``shapley`` (removals by its filter in all orders together). No rows give
    no parts.
    """
    spark, names, n = rows.sparkSession, list(fails), len(fails)
    orders = spark.createDataFrame([(rank, "".join(order)) for rank, order in enumerate(permutations(names))], "rank int, filter_order string")
    intervals = spark.createDataFrame(list(removal_intervals(n)), "failed int, step int, start int, stop int")

    failed = sum((F.coalesce(fail, F.lit(False)).cast("int") * (1 << i) for i, fail in enumerate(fails.values())), F.lit(0))
    counts = stored(rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
                                *[F.coalesce(held, F.lit(False)).cast("long").alias(name) for name, held in tallies.items()])
                    .groupBy("part", "failed").agg(F.count("*").alias("rows"), *[F.sum(name).alias(name) for name in tallies]), "failed-filters")

    summed = ["rows", *tallies]
    ends = counts.join(intervals, "failed").select("part", "step", F.inline(F.array(
        F.struct(F.col("start").alias("rank"), *summed), F.struct(F.col("stop").alias("rank"), *[(-F.col(c)).alias(c) for c in summed]))))
    changes = ends.groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in summed])

    def of_filter(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    per_part = counts.groupBy("part").agg(F.sum("rows").alias("all_rows"), F.array(*[F.struct(
        F.lit(name).alias("filter"), of_filter(F.col("failed").bitwiseAND(1 << i) > 0).alias("failing"), of_filter(F.col("failed") == 1 << i).alias("unique_fails"))
        for i, name in enumerate(names)]).alias("filters"))
    steps = (per_part.select("part", "all_rows", "filters", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"))
             .join(orders, "rank").withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
             .withColumn("filter", F.expr("filter(filters, f -> f.filter = substring(filter_order, step, 1))[0]")))

    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    removed = steps.join(changes, ["part", "step", "rank"], "left").withColumns(
        {c: F.coalesce(F.sum(c).over(by_rank), F.lit(0)) for c in summed})
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return removed.select(
        "part", "filter_order", "step",
        (F.col("all_rows") - F.sum("rows").over(so_far)).alias("kept"), F.col("rows").alias("removed"),
        (F.col("filter.failing") - F.col("rows")).alias("redundant"), F.col("filter.unique_fails").alias("unique_fails"), *tallies,
        F.sum("rows").over(Window.partitionBy("part", "filter.filter")).alias("shapley"))


def audit_text_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters on ``documents`` (``doc_id``, ``text``, ``source``) per source.

    A: under 50 words. B: under 65 in 100 words are distinct. C: over 5 in 100
    characters are capitals A-Z. D: holds one of ``#$%&*|``. E: an exact copy of
    a document with a smaller id. Words are separated by ASCII white space; a
    null text counts as empty. ``labels`` (``doc_id``, ``quality``, ``toxic``)
    tell which removed documents were good or toxic; documents without labels
    are neither, and of repeated labels the highest counts.

    Copies are found through a digest, and each document is compared with the
    first of its copies under both digest and id, so that a text that very many
    documents share is never gathered in one task.
    """
    words = F.array_remove(F.split("text", WHITE_SPACE), "")
    texts = documents.select("doc_id", "source", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    measured = texts.select("doc_id", "source", "text", F.sha2("text", 256).alias("digest"), words.alias("words")).select(
        "doc_id", "source", "digest", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"), F.length("text").alias("n_chars"),
        F.col("text").rlike("[#$%&*|]").alias("has_marks"))
    described = stored(measured, "measured-texts")
    first = described.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return audit_filters(
        described.join(first, ["doc_id", "digest"], "left").join(marked, "doc_id", "left"), F.col("source"),
        {"A": F.col("n_words") < 50, "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
         "C": 100 * F.col("n_capitals").cast("long") > 5 * F.col("n_chars").cast("long"), "D": F.col("has_marks"), "E": F.col("is_first").isNull()},
        {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})

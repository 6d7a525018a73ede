"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored

# Up to so many links (16 MB) one task joins them at once, which saves rounds of small jobs.
LINKS_OF_ONE_TASK = 1_000_000
# Nodes that a task holds while it reduces its part of the links.
NODES_OF_A_PART = 1_000_000


def _forest(most_nodes: int | None = None):
    """Link every node that arrives with the smallest one it is connected with.

    With ``most_nodes``, the links so far are handed on whenever they reach that
    many nodes, which bounds memory but leaves trees that belong together apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root: dict[int, int] = {}

        def find(x: int) -> int:
            top = x
            while (up := root.setdefault(top, top)) != top:
                top = up
            while root[x] != top:
                root[x], x = top, root[x]
            return top

        def rows() -> pa.RecordBatch:
            nodes = [x for x in root if find(x) != x]
            return pa.record_batch([pa.array(nodes, pa.int64()), pa.array([find(x) for x in nodes], pa.int64())], names=["a", "b"])

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                a, b = find(a), find(b)
                root[max(a, b)] = min(a, b)
            if most_nodes is not None and len(root) >= most_nodes:
                yield rows()
                root.clear()
        yield rows()

    return run


def connected_components(links: DataFrame, one_task: int = LINKS_OF_ONE_TASK, most_nodes: int = NODES_OF_A_PART) -> DataFrame:
    """Label every linked node with the smallest node it is connected with.

    ``links`` has two long columns ``a`` and ``b``, in any direction and with
    repetitions. Returns ``id`` and ``component``.

    Each partition first reduces its links to forests of about ``most_nodes``
    nodes. Up to ``one_task`` links are then joined by one task, which holds them
    all, since a group may have links anywhere among them. A larger graph is
    joined in rounds: every node's larger neighbours are linked to its smallest
    neighbour, then every node's smaller neighbours likewise, until only stars
    around the smallest nodes are left. The number of rounds grows with the
    logarithm of the longest chain.
    """
    stars, before = stored(links.select("a", "b").mapInArrow(_forest(most_nodes), "a long, b long"), "links"), None
    if stars.count() <= one_task:
        stars = stored(stars.coalesce(1).mapInArrow(_forest(), "a long, b long"), "stars")
    else:
        while (now := stars.agg(F.count("*"), F.sum("b"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
            before = now
            both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
            smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
            large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
            roots = large.groupBy("a").agg(F.min("b").alias("root"))
            small = large.join(roots, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
            stars = stored(small.where("a <> b").distinct(), "stars")
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

"""Exact top-k search by inner product, reading sorted lists without random access.

In each block of vectors there is a sorted list for every component. The lists
are read in step from their best end for each query. What has been read bounds
every vector's score from below and above; reading stops when no vector outside
the leading ones can still qualify, and the candidates' scores are then resolved.

All queries of a block read to the same depth, so their bounds are products of
matrices: at a given depth the unread part of a list is as good as its last
value read at best, and as its far end at worst.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512
DEPTHS = (1 / 8, 1 / 2, 1)  # shares of the lists read before bounds are compared
VECTOR_PARTS, QUERY_PARTS = 96, 16  # at most so many partitions of blocks; each pair of partitions is one task


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, exact: in floating point where every sum fits its 53 bits, else in integers."""
    bound = np.abs(queries).max(initial=0) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def search_block(queries: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its place, the vectors that may be among its ``k`` best, and their scores."""
    n, kind = len(vectors), np.float64
    up, down = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    x, lists = vectors.astype(kind), np.sort(vectors, axis=0).astype(kind)
    waiting, k = np.arange(len(queries)), min(k, n)
    for depth in DEPTHS:
        read = max(1, int(n * depth))
        high, low = lists[-read], lists[read - 1]  # last values read from either end
        best = up[waiting] @ np.maximum(x, high).T + down[waiting] @ np.minimum(x, low).T
        worst = up[waiting] @ np.where(x >= high, x, lists[0]).T + down[waiting] @ np.where(x <= low, x, lists[-1]).T
        margin = 1e-9 * np.abs(best).max(initial=0)
        needed = np.partition(worst, n - k, axis=1)[:, n - k]  # the k-th best lower bound
        candidates = best >= needed[:, None] - margin
        few = (candidates.sum(axis=1) <= 4 * k + n // 64) | (depth == 1)
        for place, own in zip(waiting[few].tolist(), candidates[few], strict=True):
            at = np.flatnonzero(own)
            yield place, at, _scores(queries[place:place + 1], vectors[at])[0]
        waiting = waiting[~few]
        if not len(waiting):
            return


def _search(k: int):
    names = ["query", "id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, ids = (batch.column(c)[row].values.to_numpy() for c in ("query_ids", "ids"))
                queries, vectors = (batch.column(c)[row].values.flatten().to_numpy().reshape(len(i), -1) for c, i in (("queries", query_ids), ("vectors", ids)))
                out: list[list[np.ndarray]] = [[], [], []]
                for place, at, scores in search_block(queries, vectors, k + 1):  # one more, as a query may find itself
                    other = ids[at] != query_ids[place]
                    at, scores = at[other], scores[other]
                    top = np.lexsort((ids[at], -scores))[:k]
                    for values, more in zip(out, (np.full(len(top), query_ids[place]), ids[at[top]], scores[top]), strict=True):
                        values.append(more)
                yield pa.record_batch([pa.array(np.concatenate(v) if v else [], pa.int64()) for v in out], names=names)

    return run


def _blocks(vectors: DataFrame, size: int, parts: int, names: tuple[str, str]) -> DataFrame:
    """Pack vectors into blocks of about ``size`` rows, all of a block in one row, in at most ``parts`` partitions."""
    count = max(1, -(-vectors.count() // size))
    ids, packed = names
    rows = vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    return rows.select(F.col("rows.id").alias(ids), F.col("rows.vector").alias(packed)).coalesce(min(count, parts))


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all other vectors.

    ``vectors`` has distinct long ``id`` and ``vector`` (array of long, without
    nulls); vectors of another length than a query's are not compared with it.
    Returns ``query``, ``rank`` (from 1), ``id`` and ``score``; ties go to the
    smaller id, and queries with fewer than ``k`` others return those they have.
    Null vectors take no part.

    Every block of queries meets every block of vectors. Tasks read the blocks
    of both sides from one shuffle, so neither side is copied for the other's
    blocks, and none passes through the driver.
    """
    usable = vectors.where("vector is not null").select("id", "vector", F.size("vector").alias("width"))
    found = None
    for (width,) in usable.select("width").distinct().collect():  # lengths of vectors, usually one
        own = usable.where(F.col("width") == width)
        candidates = _blocks(own, BLOCK_VECTORS, VECTOR_PARTS, ("ids", "vectors"))
        queries = _blocks(own.where(is_query), BLOCK_QUERIES, QUERY_PARTS, ("query_ids", "queries"))
        pairs = queries.hint("shuffle_replicate_nl").crossJoin(candidates)
        part = pairs.mapInArrow(_search(k), "query long, id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query long, rank int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")

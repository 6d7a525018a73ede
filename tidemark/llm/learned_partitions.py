"""Approximate nearest neighbours by cosine, through partitions that a classifier has learned.

A sample of the vectors is linked to its nearest neighbours, and this graph is
cut into partitions of equal size that part as few neighbours as possible. A
small classifier learns to tell a vector's partition. It then places every vector
in its most probable partition and sends each query to several, where all vectors
are compared exactly. How many is measured: enough to find the wanted share of
true neighbours within the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored

# Vectors and queries of a partition that are compared at once; larger partitions are split.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; powers of two first, so that no square overflows."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1))[:, None]


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's ``k`` nearest other rows, nearest first."""
    out = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), 1000):
        near = vectors[start:start + 1000] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        out[start:start + 1000] = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1)
    return out


def partition_graph(vectors: np.ndarray, graph: np.ndarray, partitions: int, random: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """Cut a neighbour graph into partitions of about equal size with few links between them.

    Every vertex moves to the partition that holds most of its neighbours, less
    that partition's price; prices rise where a partition is too full.
    """
    n, k = graph.shape
    part = np.argmax(vectors @ vectors[random.choice(n, partitions, replace=False)].T, axis=1)
    ends, price = (np.repeat(np.arange(n), k), graph.ravel()), np.zeros(partitions)
    for _ in range(rounds):
        held = (np.bincount(ends[0] * partitions + part[ends[1]], minlength=n * partitions)
                + np.bincount(ends[1] * partitions + part[ends[0]], minlength=n * partitions)).reshape(n, partitions)
        for _ in range(10):
            wanted = np.argmax(held - price, axis=1)
            price += 0.6 * np.clip(np.bincount(wanted, minlength=partitions) * partitions / n - 1, -1, 1)
        part = np.where(random.random(n) < 0.7, wanted, part)  # not all at once, or neighbours would swap for ever
    return part


@dataclass(frozen=True)
class Router:
    """A linear classifier of partitions, and the number of partitions to search for each query."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def most_probable(self, vectors: np.ndarray, count: int) -> np.ndarray:
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")[:, :count]


def fit_router(vectors: np.ndarray, partitions: int, recall: float, neighbours: int = 16, k: int = 5) -> Router:
    """Partition the neighbour graph of ``vectors`` (rows of length 1) and learn to tell the partitions."""
    n, width = vectors.shape
    partitions = max(1, min(partitions, n // (2 * neighbours)))
    if partitions == 1:
        return Router(np.zeros((width, 1)), np.zeros(1), 1)
    random = np.random.default_rng(0)
    graph = neighbour_graph(vectors, neighbours)
    part = partition_graph(vectors, graph, partitions, random)

    # The classifier learns where a vector and its neighbours are, as a query looks for neighbours.
    own = np.eye(partitions)[part]
    target = 0.3 * own + 0.7 * own[graph].mean(axis=1)
    model = np.zeros((width + 1, partitions))
    inputs = np.hstack([vectors, np.ones((n, 1))])
    slope, square = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, 201):
        logits = inputs @ model
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        change = inputs.T @ (chance / chance.sum(axis=1, keepdims=True) - target) / n
        slope, square = 0.9 * slope + 0.1 * change, 0.99 * square + 0.01 * change**2
        model -= 0.3 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    router = Router(model[:-1], model[-1], partitions)
    order = router.most_probable(vectors, partitions)
    place = np.argsort(order, axis=1)  # at which probe a partition is reached
    reached = np.take_along_axis(place, order[:, 0][graph[:, :k]], axis=1)
    found = np.cumsum(np.bincount(reached.ravel(), minlength=partitions)) / reached.size
    return Router(model[:-1], model[-1], int(np.searchsorted(found, recall)) + 1)


def _route(router, probes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            parts = router.value.most_probable(unit(vectors), probes)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * parts.shape[1])
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(parts.ravel(), pa.int64()))], names=["id", "vector", "parts"])

    return run


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and cosines of its ``k`` nearest other vectors, ties to smaller ids.

    Products of matrices choose the candidates; each candidate's cosine is then
    summed up by itself, so equal vectors score the same wherever they stand.
    """
    own, others = unit(queries), unit(vectors)
    near = own @ others.T
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(queries), -2.0)
    for row, bound in enumerate(np.maximum(least, -2.0) - 1e-12):
        at = np.flatnonzero(near[row] >= bound)
        scores = (own[row] * others[at]).sum(axis=1)
        top = np.lexsort((ids[at], -scores))[:k]
        yield ids[at[top]], scores[top]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, ids = (batch.column(c)[row].values.to_numpy() for c in ("query_ids", "ids"))
                queries, vectors = (batch.column(c)[row].values.flatten().to_numpy().reshape(len(i), -1) for c, i in (("queries", query_ids), ("vectors", ids)))
                found = list(nearest_in_block(queries, query_ids, vectors, ids, k))
                yield pa.record_batch([
                    pa.array(np.repeat(query_ids, [len(x[0]) for x in found]), pa.int64()), pa.array(np.concatenate([x[0] for x in found]), pa.int64()),
                    pa.array(np.concatenate([x[1] for x in found]), pa.float64())], names=["query", "id", "score"])

    return run


def _blocks(placed: DataFrame, size: int, names: tuple[str, str]) -> DataFrame:
    """Pack each partition's vectors into rows of about ``size``; a partition of many vectors gets many rows."""
    counts = placed.groupBy("part").agg(F.ceil(F.count("*") / size).alias("blocks"))
    ids, packed = names
    return (placed.join(F.broadcast(counts), "part")  # one small row for each partition
            .groupBy("part", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
            .select("part", F.col("rows.id").alias(ids), F.col("rows.vector").alias(packed)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, *, recall: float = 0.95, sample: int = 10_000, partition_vectors: int = 500) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine in double precision.

    ``vectors`` has distinct long ``id`` and ``vector`` (array of numbers).
    Vectors that are null or zero, or hold null or non-finite components, take no
    part; vectors of different lengths are not compared.

    The classifier is fitted on at most ``sample`` vectors of each length, with
    partitions of about ``partition_vectors`` vectors as far as the sample
    allows (100 of its vectors each); every vector is indexed. Each query
    searches as many partitions as it takes to find the share ``recall`` of true
    neighbours in the sample; vectors without any structure need over half of all.

    Returns ``query``, ``rank`` (from 1), ``id`` and ``score``; ties go to the
    smaller id, and queries that reach fewer than ``k`` others return those.
    """
    session = vectors.sparkSession
    numbers = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = stored(numbers.where(F.col("vector").isNotNull() & ~broken & F.exists("vector", lambda x: x != 0)).withColumn("width", F.size("vector")), "usable-vectors")
    found = session.createDataFrame([], "query long, id long, score double")
    for width, count in usable.groupBy("width").count().collect():  # lengths of vectors, usually one
        own = usable.where(F.col("width") == width)
        chosen = own.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
        router = session.sparkContext.broadcast(fit_router(unit(chosen.flatten().to_numpy().reshape(-1, width)), min(sample // 100, -(-count // partition_vectors)), recall, k=k))
        kind = "id long, vector array<double>, parts array<long>"
        placed = stored(own.select("id", "vector").mapInArrow(_route(router, 1), kind).select("id", "vector", F.col("parts")[0].alias("part")), "placed-vectors")
        asked = stored(own.where("is_query").select("id", "vector").mapInArrow(_route(router, router.value.probes), kind)
                       .select("id", "vector", F.explode("parts").alias("part")), "routed-queries")
        pairs = _blocks(asked, BLOCK_QUERIES, ("query_ids", "queries")).join(_blocks(placed, BLOCK_VECTORS, ("ids", "vectors")), "part")
        found = found.unionByName(pairs.select("query_ids", "queries", "ids", "vectors").mapInArrow(_search(k), "query long, id long, score double"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")

"""Near-duplicate documents by an exact similarity join on word n-grams.

The Jaccard distance is a metric, so distances to a pivot bound all others: two
documents within ``r`` of each other differ by at most ``r`` in their distance
to any pivot. Most documents share nothing and lie at distance 1 from every
pivot, so pivots alone cannot part them. The join therefore has three steps:

1. Regions. The space of n-gram hashes is cut into more slices than two similar
   sets can differ in, so they agree on a whole slice. Documents that agree on
   any slice and whose sketches are near enough, directly or through others, form
   a region; no link leaves it.
2. Pivots. Every document of a region is measured against its most central one.
   Those within ``r`` are linked. If the nearest of the others lies at ``o``,
   only documents beyond ``o - r`` can still have links that matter.
3. The documents of that window are joined in cells of bounded size, where each
   open document in turn is the pivot and the bounds learned so far rule out
   most comparisons.

Exact copies are joined once, through one representative.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.hash_filter import hash_filter, may_hold
from tidemark.llm.scratch import stored
from tidemark.llm.words import WordHashes, grams, mix

# Documents of one side of a cell, which bounds a task's memory and work.
CELL_DOCUMENTS = 1_000
# Groups of more documents are regions as they are, without a look at sketches.
GROUP_DOCUMENTS = 20_000
# Digests that a task keeps to recognise copies; copies beyond that are told apart later.
REMEMBERED_TEXTS = 500_000


def ngram_set(text: bytes | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; with fewer words, of the whole sequence."""
    words = (text or b"").lower().split()
    return np.unique(grams(hashes.of(words), max(1, min(n, len(words)))))


@cache
def _size_classes(share: int) -> list[int]:
    """Largest set size of each class. Sizes in a class differ by at most half, so few slices are wasted on small sets."""
    ends = [2 * share // (100 - share) // 2]
    while ends[-1] < 2**40:
        ends.append(ends[-1] * 3 // 2 + 1)
    return ends


@cache
def _slicing(level: int, share: int) -> tuple[int, int, np.ndarray]:
    """Number of slices for a size class, how many of them may be empty, and the hashes where they meet."""
    ends = _size_classes(share)
    differ, smallest, spare = 2 * ends[level] * (100 - share) // (100 + share), ends[level - 1] * share // 100, 0
    for _ in range(12):  # a few more slices make a few more empty ones
        empty = (differ + 1 + spare) * np.exp(-smallest / (differ + 1 + spare))
        spare = min(differ + 1, int(1.2 * empty + 1.5 * empty**0.5))
    slices = differ + 1 + spare
    return slices, spare, (np.arange(1, slices) * (2.0**64 / slices)).astype(np.uint64)


def slice_hashes(grams_: np.ndarray, share: int) -> np.ndarray:
    """A hash for each slice of a set, in its own size class and in those of larger sets that may be similar.

    Sets of ``a`` and ``b`` n-grams that share ``share`` percent of their union
    differ in at most ``(100 - share) * (a + b) / (100 + share)`` n-grams. With
    ``spare`` slices more than that plus one, they agree on ``spare + 1`` slices.
    An empty slice says little and gets no hash. Sets with more than ``spare``
    empty slices are cut again by other hashes; the last cut counts empty slices.
    """
    size, out = len(grams_), []
    first, last = np.searchsorted(_size_classes(share), [size, size * 100 // share]).tolist()
    for level in range(max(1, first), last + 1):  # sets of class 0 are similar only if equal
        slices, spare, edges = _slicing(level, share)
        values = grams_
        for attempt in range(8):
            cut = np.concatenate([[0], np.searchsorted(values, edges), [size]])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
            places = mix(np.arange(slices, dtype=np.uint64) + np.uint64((level * 8 + attempt) << 40))
            full = cut[1:] > cut[:-1]
            enough = slices - full.sum() <= spare
            out.append(mix((sums[cut[1:]] - sums[cut[:-1]]) + places)[full | (attempt == 7)])
            if enough:
                break
            values = np.sort(mix(values + np.uint64(attempt + 1)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _describe(n: int, share: int):
    names = ["id", "n_shingles", "digest", "slices", "sketch"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            sizes, digests, slices, sketches = [], [], [], []
            for text in batch.column(1):
                own = ngram_set(text.as_py(), n, hashes)
                sizes.append(len(own))
                sketches.append(np.minimum(np.bincount((own >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes())
                digests.append(np.array([mix(own + np.uint64(1)).sum(), mix(own + np.uint64(2)).sum()]).tobytes() if len(own) else None)
                # Copies have the same slices, so a task sends them once.
                slices.append(np.empty(0, np.int64) if digests[-1] in seen else slice_hashes(own, share).view(np.int64))
                if len(seen) < REMEMBERED_TEXTS:
                    seen.add(digests[-1])
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in slices])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(slices) if slices else np.empty(0, np.int64)))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists, pa.array(sketches, pa.binary())], names=names)

    return run


def _fitting(share: int):
    """Connects the documents of each group whose sketches leave room for enough similarity.

    A sketch counts n-grams by the first byte of their hash. Two sets differ in
    at least as many n-grams as their counts do.
    """
    def links(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
        waiting, reached = np.arange(len(ids)), []
        while len(waiting):
            at = reached.pop() if reached else waiting[0]
            waiting = waiting[waiting != at]
            apart = np.abs(sketches[waiting] - sketches[at]).sum(axis=1)
            near = apart * (100 + share) <= (100 - share) * (sizes[waiting] + sizes[at])
            yield from ((int(ids[i]), int(ids[at])) for i in waiting[near])
            reached += waiting[near].tolist()
            waiting = waiting[~near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ("group",)):
            found = list(links(np.array([r["id"] for r in rows]), np.array([r["n_shingles"] for r in rows]),
                               np.frombuffer(b"".join(r["sketch"] for r in rows), np.uint8).reshape(len(rows), -1).astype(np.int16)))
            if found:
                yield pa.record_batch([pa.array(side, pa.int64()) for side in zip(*found, strict=True)], names=["a", "b"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[list[dict]]:
    """Rows of equal keys, from batches sorted by them; holds one group at a time."""
    last, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if (key := tuple(row[k] for k in keys)) != last and rows:
                yield rows
                rows = []
            last = key
            rows.append(row)
    if rows:
        yield rows


def _sets(n: int, wanted):
    """N-gram sets of the documents whose hash (first column) the bitmap ``wanted`` may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column(0).to_numpy())))
            yield pa.record_batch([batch.column(1), pa.array([ngram_set(text.as_py(), n, hashes).tobytes() for text in batch.column(2)], pa.binary())], names=["id", "grams"])

    return run


def _shared_slices(wanted):
    """Each document's slices that the bitmap ``wanted`` may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = batch.column(1).flatten()
            owners = np.repeat(batch.column(0).to_numpy(), np.diff(batch.column(1).offsets.to_numpy()))
            held = may_hold(wanted.value, slices.to_numpy())
            yield pa.record_batch([pa.array(owners[held]), slices.filter(pa.array(held))], names=["id", "slice"])

    return run


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum()) if len(a) else 0


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared and united n-grams of each document and its region's pivot."""
    for batch in batches:
        rows = batch.to_pydict()
        shared, united = [], []
        for own, pivot in zip(rows["grams"], rows["pivot_grams"], strict=True):
            a, b = np.frombuffer(own, np.uint64), np.frombuffer(pivot, np.uint64)
            shared.append(_shared(a, b))
            united.append(len(a) + len(b) - shared[-1])
        yield pa.record_batch([batch.column("region"), batch.column("id"), batch.column("pivot"), pa.array(shared, pa.int64()), pa.array(united, pa.int64())],
                              names=["region", "id", "pivot", "shared", "united"])


def join_cell(ids: list[int], sets: list[np.ndarray], distance: np.ndarray, open_: np.ndarray, share: int) -> list[tuple[int, int]]:
    """Links that connect everything connected in a cell through an open document.

    ``distance`` holds each document's distance to the region's pivot. Each open
    document becomes a pivot in turn and is compared with the documents that no
    earlier pivot rules out and that it is not yet connected with.
    """
    radius, found = 1 - share / 100 + 1e-9, []
    group, sizes = np.arange(len(ids)), np.fromiter(map(len, sets), np.int64, len(sets))
    known = [distance]
    for i in np.flatnonzero(open_).tolist():
        near = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= share * np.maximum(sizes, sizes[i]))
        for measured in known:
            near &= ~(np.abs(measured - measured[i]) > radius)  # not measured: NaN, which rules out nothing
        own = np.full(len(ids), np.nan)
        own[i] = 0
        for j in np.flatnonzero(near).tolist():
            shared = _shared(sets[i], sets[j])
            united = int(sizes[i] + sizes[j]) - shared
            own[j] = 1 - shared / united
            if 100 * shared >= share * united and group[i] != group[j]:
                group[group == group[j]] = group[i]
                found.append((ids[i], ids[j]))
        if near.sum() > 16 and len(known) < 32:
            known.append(own)
    return found


def _join_cells(share: int):
    """Joins cells that arrive in order of their key, each wholly within a partition; holds one cell at a time."""
    def links(rows: list[dict]) -> pa.RecordBatch:
        own = {row["id"]: row for row in rows}  # in a cell of one block with itself, rows may come twice
        order = sorted(own)
        pairs = join_cell(order, [np.frombuffer(own[i]["grams"], np.uint64) for i in order], np.array([own[i]["distance"] for i in order]),
                          np.array([own[i]["open"] for i in order]), share)
        return pa.record_batch([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(links, _groups(batches, ("region", "probe", "target")))

    return run


def _links(regions: DataFrame, documents: DataFrame, n: int, share: int) -> DataFrame:
    """Links between the documents of each region, enough to connect all that are connected."""
    # Few documents are in a region, so the others are left out before anything is shuffled.
    wanted = documents.sparkSession.sparkContext.broadcast(hash_filter(regions.select(F.xxhash64("id").alias("hash"))))
    sets = documents.select(F.xxhash64("id"), "id", "text").mapInArrow(_sets(n, wanted), "id long, grams binary")
    members = stored(regions.join(sets, "id").select("region", "id", "weight", "grams"), "region-members")
    pivots = members.groupBy("region").agg(F.max(F.struct("weight", "id")).alias("top"), F.count("*").alias("members")).select(
        "region", F.col("top.id").alias("pivot"), "members")
    pivot_sets = pivots.join(members.select("region", F.col("id").alias("pivot"), F.col("grams").alias("pivot_grams")), ["region", "pivot"])
    measured = stored(members.join(pivot_sets, "region").select("region", "id", "grams", "pivot", "pivot_grams")
                      .mapInArrow(_measure, "region long, id long, pivot long, shared long, united long"), "pivot-distances")

    linked, distance = 100 * F.col("shared") >= share * F.col("united"), 1 - F.col("shared") / F.col("united")
    outside = measured.where(~linked).groupBy("region").agg(F.min(distance).alias("nearest"), F.count("*").alias("outsiders"))
    left = (measured.join(outside, "region").where(~linked | (distance >= F.col("nearest") - (1 - share / 100) - 1e-9))
            .where((F.col("outsiders") > 1) | (F.col("id") != F.col("pivot")))
            .select("region", "id", distance.alias("distance"), (~linked).alias("open")))
    blocks = left.groupBy("region").agg(F.ceil(F.count("*") / CELL_DOCUMENTS).alias("blocks"))
    placed = left.join(blocks, "region").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    # Each open document meets every block of its region; the others only meet the open ones.
    rows = F.expr("transform(sequence(0L, blocks - 1), b -> struct(block as probe, b as target, true as open))")
    cells = (placed.where("open").select("region", "id", "distance", F.inline(rows))
             .unionByName(placed.select("region", "id", "distance", F.inline(F.expr(
                 "transform(sequence(0L, blocks - 1), b -> struct(b as probe, block as target, open and b = block as open))")))))
    joined = (cells.join(members.select("region", "id", "grams"), ["region", "id"])
              .repartition("region", "probe", "target").sortWithinPartitions("region", "probe", "target")
              .mapInArrow(_join_cells(share), "a long, b long"))
    return measured.where(linked & (F.col("id") != F.col("pivot"))).select(F.col("id").alias("a"), F.col("pivot").alias("b")).unionByName(joined)


def slice_groups(described: DataFrame) -> DataFrame:
    """Groups of documents (``id``, ``slices``) that share a slice, as ``id``, ``group``, ``members`` and ``least`` (the smallest id).

    Documents that agree on many slices meet in many groups; groups of the same
    documents are one. What documents share a slice is summed up before it is
    shuffled, and the sums are stored, so that the join can split a slice that
    very many documents share. Most slices are one document's own and are left
    out before the join.
    """
    sliced = described.select("id", F.explode("slices").alias("slice"))
    shared = stored(sliced.groupBy("slice").agg(F.min("id").alias("least"), F.count("*").alias("members"), F.expr("bit_xor(xxhash64(id))").alias("all"))
                    .where("members > 1"), "shared-slices")
    wanted = described.sparkSession.sparkContext.broadcast(hash_filter(shared.select("slice")))
    sliced = described.select("id", "slices").mapInArrow(_shared_slices(wanted), "id long, slice long")
    return (sliced.join(shared, "slice").groupBy("id", F.xxhash64("least", "members", "all").alias("group"), "members").agg(F.min("least").alias("least")))


def near_duplicate_groups(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", n: int = 3, share: int = 90) -> DataFrame:
    """Group documents whose word n-gram sets share at least ``share`` percent of their union.

    Words are separated by ASCII white space, with A-Z lower-cased. A text of
    fewer than ``n`` words counts as one n-gram; a null text or one without words
    has none and is linked with nothing. ``id_column`` holds distinct integers.

    Returns one row per document: the id column, ``n_shingles`` (its number of
    distinct n-grams) and ``component_id``, the smallest id it is linked with,
    directly or through others. Other columns are ignored, whatever their names.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    described = stored(source.mapInArrow(_describe(n, share), "id long, n_shingles long, digest binary, slices array<long>, sketch binary"), "ngram-slices")
    copies = stored(described.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")), "copies")

    first_of = described.where("digest is not null").select("id", "digest").join(copies, "digest").select("id", "first")
    met = slice_groups(described)
    met = stored(met.join(described.select("id", "n_shingles", "sketch"), "id"), "groups")
    fitting = (met.where(F.col("members") <= GROUP_DOCUMENTS).repartition("group").sortWithinPartitions("group")
               .select("group", "id", "n_shingles", "sketch").mapInArrow(_fitting(share), "a long, b long"))
    agreeing = fitting.unionByName(met.where(F.col("members") > GROUP_DOCUMENTS).select(F.col("id").alias("a"), F.col("least").alias("b")))
    agreeing = stored(agreeing.join(first_of.select(F.col("id").alias("a"), F.col("first").alias("id")), "a")
                      .join(first_of.select(F.col("id").alias("b"), "first"), "b").groupBy("id", "first").agg(F.count("*").alias("weight")), "agreeing")
    regions = connected_components(agreeing.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    weights = (agreeing.select("id", "weight").unionByName(agreeing.select(F.col("first").alias("id"), "weight"))
               .groupBy("id").agg(F.sum("weight").alias("weight")))
    regions = regions.join(weights, "id").select("id", F.col("component").alias("region"), "weight")
    groups = connected_components(_links(regions, source, n, share))

    return (described.select("id", "n_shingles", "digest").join(copies, "digest", "left")
            .join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "first", "id").alias("component_id")))

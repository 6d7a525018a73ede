"""Ranked lexical search over an inverted index with range-maximum tables.

Documents are packed into blocks. In a block each term has a posting list in
order of documents, and a sparse table over all lists tells the posting of
highest impact in any range of a list. For a query, the sum of its terms' highest
impacts in an interval of documents bounds every score inside it. The search
takes the intervals of highest bound first, scores the document of highest
impact in each, and goes on with what lies to its left and right. It ends when no
interval can hold a better document than those found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.hash_filter import hash_filter, may_hold
from tidemark.llm.scratch import stored
from tidemark.llm.words import LETTERS_AND_DIGITS, WordHashes

# A block ends with the document that brings it to so many documents or postings, which bounds a task's memory.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 16_384, 1_000_000
# Queries packed together; each such group meets each block once.
GROUP_QUERIES = 256
# Intervals looked at in one step of the search.
STEP_INTERVALS = 256

INDEX = "docs array<long>, lengths array<int>, terms array<long>, starts array<int>, places array<int>, counts array<int>"


def _terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS_AND_DIGITS).split()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        found = [hashes.of(list(set(_terms(text.as_py())))).view(np.int64) for text in batch.column(1)]
        at = np.repeat(np.arange(batch.num_rows), [len(x) for x in found])
        yield pa.record_batch([batch.column(0).take(pa.array(at)), pa.array(np.concatenate(found) if found else [], pa.int64())], names=["item", "term"])


def _index(bitmap):
    """Packs documents into blocks of posting lists of the terms that the bitmap holds."""
    def pack(docs: list[int], lengths: list[int], terms: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        places = np.repeat(np.arange(len(docs), dtype=np.int32), [len(t) for t in terms])
        all_terms, all_counts = np.concatenate(terms), np.concatenate(counts)
        order = np.argsort(all_terms, kind="stable")
        own, starts = np.unique(all_terms[order], return_index=True)
        columns = (docs, lengths, own, starts, places[order], all_counts[order])
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
        return pa.record_batch([pa.array([np.asarray(c)], pa.list_(kind)) for c, kind in zip(columns, kinds, strict=True)],
                               names=["docs", "lengths", "terms", "starts", "places", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, hashes = bitmap.value, WordHashes()
        docs, lengths, terms, counts, postings = [], [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = Counter(words := _terms(text.as_py()))
                if not words:
                    continue
                own = hashes.of(list(found))
                held = may_hold(bits, own)
                docs.append(doc)
                lengths.append(len(words))
                terms.append(own[held].view(np.int64))
                counts.append(np.fromiter(found.values(), np.int32, len(found))[held])
                postings += len(terms[-1])
                if len(docs) >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                    yield pack(docs, lengths, terms, counts)
                    docs, lengths, terms, counts, postings = [], [], [], [], 0
        if docs:
            yield pack(docs, lengths, terms, counts)

    return run


class PostingLists:
    """The posting lists of one block, with a sparse table that finds the highest impact in any range of a list."""

    def __init__(self, terms: np.ndarray, starts: np.ndarray, places: np.ndarray, impacts: np.ndarray, documents: int):
        self.terms, self.ends, self.impacts, self.documents = terms, np.append(starts, len(places)).astype(np.int64), impacts, documents
        # Lists follow one another, so a posting's list and document together are in order.
        self.keys = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(self.ends)) * documents + places
        self.best = [np.arange(len(places), dtype=np.int32)]
        while 1 << len(self.best) <= np.diff(self.ends).max(initial=0):
            last, half = self.best[-1], 1 << (len(self.best) - 1)
            left, right = last[:-half], last[half:]
            self.best.append(np.where(impacts[right] > impacts[left], right, left))
        self.table = np.zeros((len(self.best), len(places)), np.int32)
        for level, row in enumerate(self.best):
            self.table[level, :len(row)] = row
        self.best = []

    def highest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The posting of highest impact in each range from ``low`` to ``high - 1``; ranges must not be empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        a, b = self.table[level, low], self.table[level, high - (1 << level)]
        return np.where(self.impacts[b] > self.impacts[a], b, a)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that may be among the ``k`` best of those that score ``least`` or more.

        Equal scores are all kept, so the caller can break ties.
        """
        at = np.searchsorted(self.terms, terms)
        held = (at < len(self.terms)) & (weights > 0)
        held[held] = self.terms[at[held]] == terms[held]
        lists, weights = at[held], weights[held]
        found: list[tuple[np.ndarray, np.ndarray]] = []
        if not len(lists):
            return np.empty(0, np.int64), np.empty(0, np.int64)

        def bounds(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """For each interval, the highest possible score and the document whose posting adds most to it."""
            some = high > low
            value, top = np.zeros(low.shape, np.int64), np.zeros(low.shape, np.int64)
            top[some] = self.highest(low[some], high[some])
            value[some] = (self.impacts[top] * weights)[some]
            lead = np.argmax(value, axis=1)
            rows = np.arange(len(low))
            return value.sum(axis=1), self.keys[top[rows, lead]] - lists[lead] * self.documents

        # An interval is a range in each of the query's lists.
        low, high = self.ends[lists][None, :], self.ends[lists + 1][None, :]
        bound, split = bounds(low, high)
        best = np.empty(0, np.int64)
        while len(bound):
            take = np.argpartition(-bound, STEP_INTERVALS - 1)[:STEP_INTERVALS] if len(bound) > STEP_INTERVALS else np.arange(len(bound))
            middle = np.searchsorted(self.keys, lists * self.documents + split[take][:, None])
            own = (middle < high[take]) & (self.keys[np.minimum(middle, len(self.keys) - 1)] == lists * self.documents + split[take][:, None])
            scores = np.where(own, self.impacts[np.minimum(middle, len(self.keys) - 1)] * weights, 0).sum(axis=1)
            found.append((split[take], scores))
            best = np.append(best, scores)
            if len(best) >= k:
                best = -np.partition(-best, k - 1)[:k]
                least = max(least, int(best[k - 1]))
            new_low, new_high = np.concatenate([low[take], middle + own]), np.concatenate([middle, high[take]])
            new_bound, new_split = bounds(new_low, new_high)
            low, high = np.concatenate([np.delete(low, take, 0), new_low]), np.concatenate([np.delete(high, take, 0), new_high])
            bound, split = np.concatenate([np.delete(bound, take), new_bound]), np.concatenate([np.delete(split, take), new_split])
            open_ = bound >= least
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
        places, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        kept = scores >= least
        return places[kept], scores[kept]


def _search(k: int, documents: int, all_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, np.ndarray] = {}  # per query, its best scores so far in this task
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths, terms, starts, places, counts = (batch.column(c)[row].values.to_numpy() for c in ("docs", "lengths", "terms", "starts", "places", "counts"))
                mean = 50 + 50 * lengths.astype(np.int64) * documents // all_terms
                often = counts.astype(np.int64)
                lists = PostingLists(terms, starts, places, 1_000_000_000 * often // (1000 * often + 20 * mean[places]), len(docs))
                out: list[list[np.ndarray]] = [[], [], []]
                for query in batch.column("queries")[row].as_py():
                    best = reached.get(query["query"], np.empty(0, np.int64))
                    at, scores = lists.search(np.array(query["terms"]), np.array(query["weights"]), k, int(best.min()) if len(best) == k else 1)
                    top = np.lexsort((docs[at], -scores))[:k]
                    reached[query["query"]] = -np.sort(-np.append(best, scores[top]))[:k]
                    for values, more in zip(out, (np.full(len(top), query["query"]), docs[at[top]], scores[top]), strict=True):
                        values.append(more)
                yield pa.record_batch([pa.array(np.concatenate(v) if v else [], pa.int64()) for v in out], names=["query", "doc", "score"])

    return run


def rank_documents(documents: DataFrame, items: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for the terms of each item.

    Terms are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII
    characters. A term weighs more the fewer documents hold it, and counts more
    the more often it stands in a document for its length. All scores are whole
    numbers. Terms are told apart by 64-bit hashes.

    Returns the item column, ``rank`` (from 1), the id column (long) and
    ``score``; equal scores are ranked by id, and only scores above 0 count. Null
    and empty texts have no terms, so they are neither found nor find anything.
    Rows of one item count as one query of all their terms. Other columns are
    ignored, whatever their names.
    """
    spark = documents.sparkSession
    kind = items.schema[item_column].dataType.simpleString()
    asked = stored(items.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("binary").alias("text"))
                   .mapInArrow(_query_terms, f"item {kind}, term long").distinct(), "query-terms")
    index = stored(documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("binary").alias("text"))
                   .mapInArrow(_index(spark.sparkContext.broadcast(hash_filter(asked.select("term").distinct()))), INDEX)
                   .withColumn("block", F.monotonically_increasing_id()), "posting-lists")

    total = index.agg(F.sum(F.size("docs")).alias("documents"), F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("terms")).first()
    held = F.expr("transform(terms, (t, i) -> struct(t as term, if(i + 1 < size(starts), starts[i + 1], size(places)) - starts[i] as documents))")
    spread = index.select(F.inline(held)).groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(total.documents) + 2).cast("double") / (2 * F.col("df") + 1).cast("double")))
    packed = asked.join(spread, "term").groupBy("item").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
    queries = stored(packed.withColumn("query", F.monotonically_increasing_id()), "weighted-queries")
    groups = max(1, -(-queries.count() // GROUP_QUERIES))
    grouped = (queries.groupBy(F.pmod(F.xxhash64("query"), F.lit(groups)).alias("group"))
               .agg(F.collect_list(F.struct("query", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights"))).alias("queries")))

    # The queries go to the blocks: they are the smaller side, and a block is never sent twice.
    sent = index.select("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group")).join(grouped, "group")
    found = (index.join(sent, "block").select("docs", "lengths", "terms", "starts", "places", "counts", "queries")
             .mapInArrow(_search(k, total.documents or 0, total.terms or 1), "query long, doc long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(queries.select("query", "item"), "query").select(F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")

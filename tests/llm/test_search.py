"""Ranked lexical search and approximate neighbours against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.small import documents
from tidemark.llm import lexical_search, vector_search
from tidemark.llm.learned_partitions import fit_router, nearest_neighbours, unit
from tidemark.llm.lexical_search import PostingLists, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    counts = {i: Counter(terms(text)) for i, text in docs if terms(text)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counts.items():
            m = 50 + 50 * sum(own.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in set(terms(text)) if t in own)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def searched(spark, docs, items, k):
    queries = spark.createDataFrame([(i, text, 0, "x") for i, text in items], "item_id string, text string, doc_id int, score string")
    return sorted((tuple(r) for r in rank_documents(documents(spark, docs), queries, k=k).collect()), key=str)


@pytest.mark.parametrize("block", [7, 10_000])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "STEP_INTERVALS", 5)
    rng = random.Random(block)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]  # copies, whose scores tie
    docs += [(2000, None), (2001, ""), (2002, "?! --"), (2003, "w1 " * 50_000), (2004, "É W5é w5")]
    items = [("a", docs[7][1]), ("b", "W1, w2; w2"), ("c", None), ("d", "nowhere"), ("e", " ".join(words[:300])), ("f", "w5é É w77")]
    assert searched(spark, docs, items, 9) == ranked(docs, items, 9)


def test_search_without_documents_or_items(spark):
    assert searched(spark, [], [("a", "b")], 5) == [] == searched(spark, [(1, "b")], [], 5)


def test_repeated_and_null_items_are_one_query(spark):
    found = searched(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "c")], [("q", "a"), ("q", "a"), (None, "b")], 5)
    assert [r[:3] for r in found] == [("q", 1, 1), (None, 1, 2)]


def test_range_maximum():
    rng = np.random.default_rng(1)
    impacts = rng.integers(1, 50, 90)
    lists = PostingLists(np.array([5, 8]), np.array([0, 30]), np.concatenate([np.arange(30), np.arange(60)]), impacts, 60)
    for low in range(90):
        high = np.arange(low + 1, 30 if low < 30 else 90) + 0
        if len(high):
            best = lists.highest(np.full(len(high), low), high)
            assert all(low <= b < h and impacts[b] == impacts[low:h].max() for b, h in zip(best, high, strict=True))


def neighbours(spark, rows, k=3, **options):
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").withColumn("query", F.lit("x"))
    return [tuple(r) for r in nearest_neighbours(vectors, F.col("id") % 5 == 0, k, **options).orderBy("query", "rank").collect()]


def test_neighbours_of_few_vectors_are_exact_and_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0]), (3, [3.0, 0.0]), (4, [-1e300, 0.0]), (5, [0.0, 1e-300]),
            (6, None), (7, [0.0, 0.0]), (8, [1.0, None]), (9, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (11, []), (15, [1.0, 2.0, 3.0])]
    found = neighbours(spark, rows)
    assert [r[:3] for r in found] == [(0, 1, 1), (0, 2, 3), (0, 3, 2), (5, 1, 2), (5, 2, 0), (5, 3, 1)]
    assert [r[3] for r in found] == pytest.approx([1, 1, 0.5**0.5, 0.5**0.5, 0, 0])
    assert neighbours(spark, []) == []


def test_recall_against_brute_force_with_one_crowded_spot(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16))
    x[:1000] = x[0]  # a third of all vectors are equal
    found = neighbours(spark, [(i, v.tolist()) for i, v in enumerate(x)], k=5, sample=1500, partition_vectors=200)
    own = unit(x)
    near = own[::5] @ own.T
    near[np.arange(600), np.arange(0, 3000, 5)] = -2
    fifth = -np.sort(-near, axis=1)[:, 4]
    assert len(found) == 600 * 5
    assert np.mean([score >= fifth[query // 5] - 1e-9 for query, _, _, score in found]) >= 0.9
    assert [r[2] for r in found if r[0] == 500] == [0, 1, 2, 3, 4]


def test_router_needs_few_partitions_where_vectors_are_clustered():
    rng = np.random.default_rng(4)
    clustered = unit(np.repeat(rng.normal(size=(20, 32)), 100, axis=0) + 0.2 * rng.normal(size=(2000, 32)))
    assert fit_router(clustered, 20, 0.95).probes <= 5


def test_pairs_of_vector_blocks_never_pass_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 8)
    vectors = np.random.default_rng(3).integers(-99, 99, (400, 6))
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "id long, vector array<long>")
    found = vector_search.top_products(rows, F.col("id") % 10 == 0, 5)
    got = sorted(tuple(r) for r in found.collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "BroadcastExchange" not in plan
    scores = vectors @ vectors.T
    nearest = {q: sorted((-int(scores[q, i]), i) for i in range(400) if i != q)[:5] for q in range(0, 400, 10)}
    assert got == [(q, rank, i, -score) for q, best in nearest.items() for rank, (score, i) in enumerate(best, 1)]

"""Decontamination and the near-duplicate join against brute force."""

import re

import pytest

from tests.conftest import data_dir
from tests.llm.small import documents
from tidemark.llm.components import connected_components
from tidemark.llm.decontamination import find_contamination
from tidemark.llm.near_duplicates import near_duplicate_groups, slice_groups

BASE = [f"w{i}" for i in range(60)]


def edited(*places):
    return " ".join("X%d" % i if i in places else w for i, w in enumerate(BASE))


def brute_groups(rows, n, share):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        k = min(n, len(words))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()
    group = {i: i for i in sets}
    holders = {}
    for i in sorted(sets):
        for gram in sets[i]:
            holders.setdefault(gram, []).append(i)
    size = {i: len(s) for i, s in sets.items()}
    pairs = {(i, j) for ids in holders.values() for i in ids for j in ids if i < j and 100 * min(size[i], size[j]) >= share * max(size[i], size[j])}
    for i, j in pairs:
        if 100 * len(sets[i] & sets[j]) >= share * len(sets[i] | sets[j]):
            a, b = sorted((group[i], group[j]))
            if a != b:
                for x in group:
                    if group[x] == b:
                        group[x] = a
    return {i: (len(sets[i]), group[i]) for i in sets}


def groups(df, **options):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df, **options).collect()}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(50, 60)] + [(55, 5), (55, 55), (99, 98), (98, 99)]
    for one_task in (0, 1000):
        got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), one_task).collect()}
        assert got == {**{i: 10 for i in range(10, 41)}, **{i: 5 for i in [5, *range(50, 60)]}, 98: 98, 99: 98}


def test_components_of_more_nodes_than_a_part_holds(spark):
    # Links of one group lie far apart, in different batches; parts hand on their links after every batch.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        links = spark.range(0, 300, 1, 1).selectExpr("1000 + id as a", "id % 100 as b")
        for one_task in (0, 1000):
            got = [(r.id, r.component) for r in connected_components(links, one_task, most_nodes=10).collect()]
            assert sorted(got) == sorted([(i, i) for i in range(100)] + [(1000 + i, i % 100) for i in range(300)])
            chain = connected_components(spark.range(0, 200, 1, 1).selectExpr("(id * 77) % 200 as a", "(id * 77) % 200 + 1 as b"), one_task, most_nodes=10)
            assert sorted((r.id, r.component) for r in chain.collect()) == [(i, 0) for i in range(201)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_documents_that_share_a_slice_need_no_common_task(spark):
    rows = [(i, [7, 8] if i % 3 else [7, 100 + i]) for i in range(30)]
    met = slice_groups(spark.createDataFrame(rows, "id long, slices array<long>"))
    got = sorted((r.id, r.members, r.least) for r in met.collect())
    assert got == sorted([(i, 30, 0) for i in range(30)] + [(i, 20, 1) for i in range(30) if i % 3])
    assert "Window" not in met._jdf.queryExecution().toString()


def test_near_duplicates_of_odd_and_chained_texts(spark):
    rows = [(7, edited()), (3, edited(5)), (9, edited(5, 30)), (4, edited(5, 30, 50)), (20, edited(*range(0, 60, 7))),
            (1, None), (2, ""), (5, " \t\n"), (11, "one"), (10, "ONE"), (12, "one two"), (13, edited().upper()), (14, "a b c " * 5000), (15, "a b c")]
    df = documents(spark, rows)
    assert groups(df, n=3, share=90) == brute_groups(rows, 3, 90)
    assert groups(df.limit(0)) == {}


def test_near_duplicates_equal_brute_force_on_a_corpus(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    assert groups(df, n=3, share=90) == brute_groups(rows, 3, 90)
    assert groups(df, n=2, share=70) == brute_groups(rows, 2, 70)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute_contamination(rows, items, window=10):
    out = {}
    for doc_id, text in rows:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            parts = words_of(item)
            k = min(window, len(parts))
            wanted = {tuple(parts[i:i + k]) for i in range(len(parts) - k + 1)} if k else set()
            for i in range(len(words) - k + 1):
                if k and tuple(words[i:i + k]) in wanted:
                    hit.update(range(i, i + k))
                    found.add(str(item_id))
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def contamination(df, items):
    return {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(df, items).collect()}


def test_contamination_equals_brute_force(spark):
    passage = " ".join(BASE[10:25])
    items = [(1, passage), (2, "short, ITEM here"), (10, "short item here"), (3, ""), (4, None), (5, "é"), (6, passage), (7, " ".join(BASE[:10]) + " other")]
    rows = [(1, edited()), (2, edited(12)), (3, edited(17)), (4, None), (5, ""), (6, "a Short--item\nHERE b É é"), (7, passage * 2), (8, "short item"),
            (9, "é " * 3000), (12, edited(10, 24))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert contamination(documents(spark, rows), bench) == brute_contamination(rows, items)
    assert contamination(documents(spark, rows).limit(0), bench) == {}
    assert all(r[1:] == (0, []) for r in contamination(documents(spark, rows), bench.limit(0)).values())


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_contamination_equals_brute_force_on_a_corpus(spark, scale):
    df, bench = (spark.read.parquet(f"{data_dir(scale)}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    assert contamination(df, bench) == brute_contamination(rows, [tuple(r) for r in bench.select("item_id", "text").collect()])

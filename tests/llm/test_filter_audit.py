"""The filter audit against applying every order of the filters to the rows."""

import re
from itertools import permutations

from tests.llm.small import documents as small_documents
from tidemark.llm.filter_audit import audit_text_filters, removal_intervals

LABELS = "doc_id long, quality int, toxic int"


def brute_force(rows, labels):
    """``rows`` are (doc_id, text, source)."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    failed = []
    for doc, text, source in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 5 * len(text or ""), "D": bool(re.search("[#$%&*|]", text or "")),
            "E": any((other or "") == (text or "") and i < doc for i, other, _ in rows),
        }
        failed.append((source or "", doc, {f for f, fail in fails.items() if fail}))
    out, by_filter = {}, {}
    for part in {source for source, _, _ in failed}:
        for order in permutations("ABCDE"):
            left = [(doc, fails) for source, doc, fails in failed if source == part]
            for step, own in enumerate(order, 1):
                failing = sum(own in fails for source, _, fails in failed if source == part)
                gone = [doc for doc, fails in left if own in fails]
                left = [(doc, fails) for doc, fails in left if own not in fails]
                only = sum(fails == {own} for source, _, fails in failed if source == part)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), only, len(good & set(gone)), len(toxic & set(gone))]
                by_filter[part, own] = by_filter.get((part, own), 0) + len(gone)
    return {key: (*values, by_filter[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def audited(spark, rows, labels):
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, source string, step int, failed string")
    result = audit_text_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in result}
    assert len(found) == len(result)
    return found


def test_equals_applying_every_order(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [plain, plain, plain + " $", "one two", "one two", None, "", " \t\n", "a " * 70, "A B C " * 30, plain.upper(), "é ü " * 60, "x\x85y & z", plain, "#" + "b " * 99_999]
    rows = [(i, text, ["src", "", None, "other"][i % 4]) for i, text in enumerate(texts)]
    rows += [(3, "one two", "other"), (99, plain, "src")]  # a repeated row, and one more copy
    labels = [(0, 1, 0), (1, 1, 0), (2, None, 1), (4, 0, 1), (9, 1, 1), (77, 1, 1)]
    assert audited(spark, rows, labels) == brute_force(rows, labels)


def test_no_documents_have_no_parts(spark):
    assert audited(spark, [], []) == {}


def test_every_order_removes_a_failing_row_once():
    ranks = {}
    for failed, _, start, stop in removal_intervals(4):
        ranks.setdefault(failed, []).extend(range(start, stop))
    assert len(ranks) == 15 and all(sorted(own) == list(range(24)) for own in ranks.values())


def test_small_documents_have_clashing_columns(spark):
    docs = small_documents(spark, [(1, "a b"), (2, "a b")]).withColumnRenamed("id", "source")
    result = audit_text_filters(docs, spark.createDataFrame([], LABELS)).where("filter_order = 'EABCD' and step = 1").first()
    assert (result["part"], result["removed"], result["kept"]) == ("x", 1, 1)

"""Reports on baskets, payload shapes, countries and stores against brute force."""

import datetime as dt
import json
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from tidemark.plans.payloads import _value_type, payload_shapes


def shapes_of(text):
    def no_repeats(pairs):
        assert len({k for k, _ in pairs}) == len(pairs)
        return dict(pairs)

    def walk(value, path):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        yield path, kind
        for key, inside in value.items() if kind == "object" else ():
            yield from walk(inside, f"{path}.{key}")
        for inside in value if kind == "array" else ():
            yield from walk(inside, f"{path}[]")

    if text is None:
        return {("$", "missing")}
    try:
        return set(walk(json.loads(text, object_pairs_hook=no_repeats), "$"))
    except (ValueError, AssertionError):
        return {("$", "invalid")}


def test_payload_shapes_equal_a_recursive_walk(spark):
    # Made-up payloads, some broken, one nested deeper than one job follows.
    texts = ['{"a": 1, "items": [{"q": 2}, {"q": "x"}, {"q": null, "r": {}}]}', ' {"items":[{"q":2.5}],"a":-1e3} ', "null", "[]", "{", '{"a": 1, "a": 2}',
             None, '{"a": {"b": [1]}, "a.b": [true]}', '"text"', "{} {}", "[" * 11 + "7" + "]" * 11, '{"É ": {"": false}}', ""]
    rows = [(dt.date(2024, 1 + i // 7, 1), text) for i, text in enumerate(texts)]
    found = payload_shapes(spark.createDataFrame(rows, "m date, payload string"), F.col("payload"), F.col("m")).collect()
    counts = Counter((month, *shape) for month, text in rows for shape in shapes_of(text))
    size = Counter(month for month, _ in rows)
    first = {}
    for month, *shape in sorted(counts, key=str):
        first.setdefault(tuple(shape), month)
    assert {tuple(r) for r in found} == {
        (month, path, kind, n, (Decimal(100 * n) / size[month]).quantize(Decimal("0.01"), ROUND_HALF_UP), first[path, kind] == month)
        for (month, path, kind), n in counts.items()}
    assert len(found) == len(counts)


def test_the_type_of_a_value_is_found_by_reading_it_once(spark):
    values = spark.createDataFrame([("[1, {}]",)], "text string").select(F.parse_json("text").alias("v"))
    assert values.select(_value_type(F.col("v")).alias("t"))._jdf.queryExecution().analyzed().toString().count("schema_of_variant") == 1

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions import (
    clean_email, clean_name, conform_country, conform_enum, is_valid_email, lenient_date,
    json_whole_number, lenient_timestamp, money, parse_json, surrogate_key, truthy, whole_number,
)


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whole_number_rounds_half_up_and_rejects_non_numbers(spark):
    got = one_column(spark, ["123", " 123 ", "123.0", "12.5", "-12.5", "", "n/a", None, "1e3", "99999999999999999999"], whole_number)
    assert got == [123, 123, 123, 13, -13, None, None, None, None, None]


def test_money_parses_plain_decimals_only(spark):
    got = one_column(spark, ["19.995", "-4.00", " 5.5 ", "$5.00", "1,200.00", "abc", None, "123456789.00"], money)
    assert got == [Decimal("20.00"), Decimal("-4.00"), Decimal("5.50"), None, None, None, None, None]


def test_lenient_date_accepts_two_layouts(spark):
    got = one_column(spark, ["2023-01-15", "2023-01-15 10:11:12", "bad", "03/15/2023", "2023", "2023-02-30", None], lenient_date)
    assert got == [dt.date(2023, 1, 15), dt.date(2023, 1, 15), None, None, None, None, None]


def test_lenient_timestamp_accepts_space_or_t_and_fractions(spark):
    got = one_column(spark, ["2023-01-15 10:11:12", "2023-01-15T10:11:12.125", "2023-01-15", "bad", None], lenient_timestamp)
    assert got == [dt.datetime(2023, 1, 15, 10, 11, 12), dt.datetime(2023, 1, 15, 10, 11, 12, 125000), None, None, None]


def test_parse_json_rejects_invalid_repeated_keys_and_trailing_text(spark):
    values = ['{"a": 1}', '{"a": 1, "a": 2}', '{"a": 1', '{"a": 1} junk', "null", None, "[1, 2]"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_json("v").isNull()).collect()]
    assert got == [False, True, True, True, False, True, False]


def test_clean_name_capitalises_words_not_after_apostrophes(spark):
    values = ["  mara-lin ", "o'velk", "ÉLODIE de la", "ßtraße", "JEAN.PAUL", "", None]
    assert one_column(spark, values, clean_name) == ["Mara-Lin", "O'velk", "Élodie De La", "ßtraße", "Jean.Paul", "", None]


def test_email_validity_and_repair(spark):
    # Made-up addresses for the test.
    values = ["  Ann.Lee@Example.COM ", "no-at-sign.example.com", "a@b", "ann@example.com\n", "ånn@example.com", "", None]
    assert one_column(spark, values, is_valid_email) == [True, False, False, False, False, False, False]
    assert one_column(spark, values, clean_email) == ["ann.lee@example.com", None, None, None, None, None, None]


def test_conform_country_maps_spellings_and_defaults_to_xx(spark):
    values = [" usa ", "U.S.A.", "Korea, Republic of", "deutschland", "ESPAÑA", "Atlantis", "", None]
    assert one_column(spark, values, conform_country) == ["US", "US", "KR", "DE", "XX", "XX", "XX", "XX"]


def test_channel_and_flag_repair(spark):
    assert one_column(spark, [" WEB ", "App", "kiosk", None], conform_enum) == ["web", "app", "other", "other"]
    assert one_column(spark, ["true", "YES", "y", "1", "false", "no", None], truthy) == [True, True, True, True, False, False, False]


def test_surrogate_key_separates_nulls_from_values(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (1, 1), (1, 1)], "a long, b long")
    keys = [r[0] for r in df.select(surrogate_key(df, ["a", "b"])).collect()]
    assert len(set(keys[:3])) == 3 and keys[2] == keys[3]


def test_parse_json_rejects_text_after_a_scalar(spark):
    values = ["7", "7 junk", '"a\\"b"', '"a" x', "true", "nul", "-1.5e3"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_json("v").isNull()).collect()]
    assert got == [False, True, False, True, False, True, False]


def test_json_must_be_one_whole_document(spark):
    # Made-up payloads: valid ones first, then documents with something after them.
    good = ['{"a":1}', '{"a":1}\n', '\t{"a":1}', "null", "7", '"x"', "[1, 2]"]
    bad = ['{"a":1}}', '{"a":1} junk}', '{"a":1} {"b":2}', '{"a":1}]', '{"a":1}] junk', '{"a":1},2', "", " ", '{"a":1,"a":2}', '{"a"', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    got = {r.i: r.ok for r in rows.select("i", parse_json("t").isNotNull().alias("ok")).collect()}
    assert [got[i] for i in range(len(got))] == [True] * len(good) + [False] * len(bad)


def test_numbers_with_exponents_and_trailing_newlines(spark):
    rows = spark.createDataFrame([(0, '{"q":1e7}', "123\n"), (1, '{"q":"1e7"}', "2024-01-02\n"), (2, '{"q":"12.5"}', "12.5"), (3, '{"q":2.5}', "x")], "i int, j string, t string")
    got = rows.select(json_whole_number(parse_json("j"), "$.q"), whole_number("t"), lenient_date("t")).collect()
    assert [tuple(r) for r in got] == [(10_000_000, None, None), (None, None, None), (13, 13, None), (3, None, None)]

"""Name, email and country repair against plain-Python implementations
on generated strings (made up for the test, including odd characters)."""

import random
import re
import unicodedata

from pyspark.sql import functions as F

from tidemark.functions import clean_email, clean_name, conform_country, is_valid_email
from tidemark.functions.text import COUNTRY_SPELLINGS

ALPHABET = list("abcxyzABCXYZ") + list("éÉåÅñÑłŁöÖëß") + list(" \t-'.,/&_()") + list("0123")


def generated(n, seed, length=12):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randrange(0, length))) for _ in range(n)]


def is_break(c):
    return c in " \t\n\x0b\f\r" or (unicodedata.category(c)[0] in "PS" and c != "'")


def python_clean_name(s):
    t = s.strip(" ").lower()
    out = []
    for i, ch in enumerate(t):
        if i == 0 or is_break(t[i - 1]):
            up = ch.upper()
            out.append(up if len(up) == 1 else ch)
        else:
            out.append(ch)
    return "".join(out)


def evaluate(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_name_matches_python(spark):
    values = generated(400, 1)
    assert evaluate(spark, values, clean_name) == [python_clean_name(v) for v in values]


def test_clean_name_ignores_case_and_surrounding_spaces(spark):
    values = [v.replace("ß", "s") for v in generated(200, 2)]
    variants = [v.upper() for v in values] + ["  " + v + " " for v in values]
    base = evaluate(spark, values, clean_name)
    assert evaluate(spark, variants, clean_name) == base + base


def test_clean_name_keeps_greek_and_turkish_letters(spark):
    values = ["ΝΙΚΟΣ", "νικοσ", "νικος", "ΣΑΣ-ΝΙΚΟΣ Σ", "İPEK", "ipek", "yıldız"]
    assert evaluate(spark, values, clean_name) == ["Νικος"] * 3 + ["Σας-Νικος Σ", "Ipek", "Ipek", "Yıldız"]


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}")


def test_email_repair_matches_python(spark):
    rnd = random.Random(3)
    parts = ["ann", "B.o", "x_y", "é", "", " ", "%", "+1", "co", "c", "io", "-", "ab.cd"]
    values = [rnd.choice(["", " "]) + rnd.choice(parts) + rnd.choice(["@", "", "@@"]) + rnd.choice(parts)
              + rnd.choice([".", ""]) + rnd.choice(parts) + rnd.choice(["", " ", "\n"]) for _ in range(400)]
    valid = [bool(EMAIL.fullmatch(v.strip(" "))) for v in values]
    assert evaluate(spark, values, is_valid_email) == valid
    assert evaluate(spark, values, clean_email) == [v.strip(" ").lower() if ok else None for v, ok in zip(values, valid)]


def test_country_matches_python(spark):
    spellings = [s for group in COUNTRY_SPELLINGS.values() for s in group]
    rnd = random.Random(4)
    values = [rnd.choice(["", " ", "  "]) + rnd.choice([s, s.lower(), s.title()]) + rnd.choice(["", " "])
              for s in spellings for _ in range(3)] + ["ESPAÑA", "Atlantis", "", "U S A"]
    lookup = {s: code for code, group in COUNTRY_SPELLINGS.items() for s in group}
    assert evaluate(spark, values, conform_country) == [lookup.get(v.strip(" ").upper(), "XX") for v in values]

"""Soft casts from landing text to typed columns.

A value that does not parse becomes null and its row stays; gates decide
later what a null means. All are built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. No
# exponent, currency sign, thousands separator or letters.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?\z"
# Follows the text when it is parsed as the first element of an array; see parse_json.
END_MARK = "end of text"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c) -> Column:
    """Trimmed text read as a decimal and rounded half up to a bigint.

    ``'123.0'`` gives 123, ``'12.5'`` gives 13; blank, ``'n/a'`` and anything
    that is not a plain number, or does not fit 64 bits, give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("decimal(38,0)").try_cast("bigint"))


def money(c, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed plain decimal text rounded half up to ``decimal(precision, scale)``.

    Currency signs, thousands separators, letters and overflow give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(f"decimal({precision},{scale})"))


def lenient_date(c) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` (its date); anything else null."""
    s = _col(c)
    return (
        F.when(s.rlike(DATE_TEXT), s.try_cast("date"))
        .when(s.rlike(DATE_TIME_TEXT), s.try_cast("timestamp_ntz").cast("date"))
    )


def lenient_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction."""
    s = _col(c)
    return F.when(
        s.rlike(TIMESTAMP_TEXT), F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz")
    )


def parse_json(c) -> Column:
    """JSON text to a variant; invalid text, repeated keys and trailing text give null.

    JSON ``null`` stays a (non-SQL-null) variant null. The parser itself accepts
    text after a complete document, so the text is parsed as the first of two
    array elements: whatever follows a document shifts or hides the second one.
    """
    def document(pair: Column) -> Column:
        whole = (F.try_variant_get(pair, "$[1]", "string") == END_MARK) & F.try_variant_get(pair, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))

    # As the element of an array the pair is parsed once, however often it is looked at.
    return F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit(f',"{END_MARK}"]')))), document)[0]


def json_field(variant, path: str, type_: str = "string") -> Column:
    """A typed field of a variant by JSON path; a missing or mistyped field is null."""
    return F.try_variant_get(_col(variant), path, type_)


def json_whole_number(variant, path: str) -> Column:
    """A JSON number or numeric text as a whole number, fractions rounded half up.

    JSON numbers may have an exponent; text may not.
    """
    text, field = json_field(variant, path, "string"), json_field(variant, path, "variant")
    exponent = text.contains("E") & (F.schema_of_variant(field) == "DOUBLE")
    return F.when(exponent, text.try_cast("decimal(38,6)").try_cast("decimal(38,0)").try_cast("bigint")).otherwise(whole_number(text))

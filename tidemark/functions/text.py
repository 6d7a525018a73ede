"""Conforming and repair of free-text values."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address shape: local part, '@', domain, a dot and a top-level domain of two
# or more ASCII letters. \z anchors at the true end, so a final newline fails.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}\z"

# Country spellings (upper-cased, trimmed) and the ISO code each maps to.
COUNTRY_SPELLINGS = {
    "US": ["US", "USA", "U.S.", "U.S.A.", "UNITED STATES", "UNITED STATES OF AMERICA"],
    "CA": ["CA", "CAN", "CANADA"],
    "BR": ["BR", "BRA", "BRAZIL", "BRASIL"],
    "KR": ["KR", "SOUTH KOREA", "KOREA, REPUBLIC OF", "REPUBLIC OF KOREA"],
    "IT": ["IT", "ITA", "ITALY", "ITALIA"],
    "FR": ["FR", "FRA", "FRANCE"],
    "DE": ["DE", "DEU", "GERMANY", "DEUTSCHLAND"],
    "ES": ["ES", "ESP", "SPAIN", "ESPANA"],
    "PL": ["PL", "POL", "POLAND", "POLSKA"],
    "GH": ["GH", "GHA", "GHANA"],
    "NG": ["NG", "NGA", "NIGERIA"],
}
UNKNOWN_COUNTRY = "XX"

# Sales channels kept as they are; everything else is 'other'.
KNOWN_CHANNELS = ("web", "app", "store")
OTHER_CHANNEL = "other"

# Text spellings of a true promo flag (compared lower-cased and trimmed).
TRUE_FLAG_TEXT = ("true", "t", "yes", "y", "1")

# A word starts after whitespace or punctuation/symbols, but not after an apostrophe.
WORD_BREAK = r"(?<=[\s\p{P}\p{S}&&[^']])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_email(c) -> Column:
    """True when the space-trimmed value has a well-formed address shape; never null."""
    return F.coalesce(F.trim(_col(c)).rlike(EMAIL_PATTERN), F.lit(False))


def clean_email(c) -> Column:
    """Trimmed and lower-cased when valid, else null."""
    return F.when(is_valid_email(c), F.lower(F.trim(_col(c))))


def _capitalise_first(piece: Column) -> Column:
    first = F.substring(piece, 1, 1)
    upper = F.upper(first)
    # Letters whose capital is more than one letter (such as sharp s) stay as they are.
    head = F.when(F.length(upper) == 1, upper).otherwise(first)
    return F.concat(head, F.substring(piece, 2, 1 << 30))


def clean_name(c) -> Column:
    """Trim spaces, lower-case, then capitalise the first letter of every word.

    Words break at whitespace, hyphens and other punctuation but not at
    apostrophes: ``mara-lin`` gives ``Mara-Lin`` and ``o'velk`` gives ``O'velk``.
    The case of the input makes no difference, and every letter stays one letter.
    """
    # A dotted capital I would become two characters, and Greek has two small sigmas, one of them for the ends of words.
    lowered = F.translate(F.lower(F.translate(F.trim(_col(c)), "İ", "i")), "ς", "σ")
    pieces = F.split(F.regexp_replace(lowered, r"(?<=\p{L})σ(?![\p{L}\p{M}])", "ς"), WORD_BREAK)
    return F.when(_col(c).isNotNull(), F.array_join(F.transform(pieces, _capitalise_first), ""))


def country_map() -> Column:
    pairs = chain.from_iterable(
        (F.lit(spelling), F.lit(code))
        for code, spellings in COUNTRY_SPELLINGS.items()
        for spelling in spellings
    )
    return F.create_map(*pairs)


def conform_country(c, default: str = UNKNOWN_COUNTRY) -> Column:
    """Upper-case and trim, then map a spelling to its ISO code; anything else is the default."""
    key = F.upper(F.trim(_col(c)))
    return F.coalesce(F.try_element_at(country_map(), key), F.lit(default))


def fill_blank(c, default=None) -> Column:
    """Trimmed value; blank or null becomes ``default`` (null when not given)."""
    trimmed = F.nullif(F.trim(_col(c)), F.lit(""))
    return trimmed if default is None else F.coalesce(trimmed, F.lit(default))


def conform_enum(c, allowed=KNOWN_CHANNELS, other: str = OTHER_CHANNEL) -> Column:
    """Trim and lower-case; keep allowed values, map everything else (null too) to ``other``."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v.isin(*allowed), v).otherwise(F.lit(other))


def truthy(c) -> Column:
    """JSON true or a text spelling of true; never null."""
    v = F.lower(F.trim(_col(c)))
    return F.coalesce(v.isin(*TRUE_FLAG_TEXT), F.lit(False))

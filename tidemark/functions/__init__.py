"""Column expressions: soft casts, text repair and deterministic keys."""

from tidemark.functions.keys import surrogate_key
from tidemark.functions.parsing import (
    json_field,
    json_whole_number,
    lenient_date,
    lenient_timestamp,
    money,
    parse_json,
    whole_number,
)
from tidemark.functions.text import (
    clean_email,
    clean_name,
    conform_country,
    conform_enum,
    fill_blank,
    is_valid_email,
    truthy,
)

__all__ = [
    "clean_email",
    "clean_name",
    "conform_country",
    "conform_enum",
    "fill_blank",
    "is_valid_email",
    "json_field",
    "json_whole_number",
    "lenient_date",
    "lenient_timestamp",
    "money",
    "parse_json",
    "surrogate_key",
    "truthy",
    "whole_number",
]

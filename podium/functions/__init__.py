"""Column expressions: typed JSON paths, cleansing rules, keys and dates."""

from podium.functions.cleanse import (
    blank_to_null,
    lenient_flag,
    lenient_integer,
    sentinel_to_null,
    strict_flag,
    strict_integer,
    trim_spaces,
    upper_code,
)
from podium.functions.dates import date_names, date_parts, date_spine, year_start
from podium.functions.keys import NULL_KEY_TOKEN, business_key, surrogate_key
from podium.functions.json import (
    array_length,
    json_array,
    json_has,
    json_text,
    json_value,
    parse_payload,
)

__all__ = [
    "NULL_KEY_TOKEN",
    "array_length",
    "blank_to_null",
    "business_key",
    "date_names",
    "date_parts",
    "date_spine",
    "json_array",
    "json_has",
    "json_text",
    "json_value",
    "lenient_flag",
    "lenient_integer",
    "parse_payload",
    "sentinel_to_null",
    "strict_flag",
    "strict_integer",
    "surrogate_key",
    "trim_spaces",
    "upper_code",
    "year_start",
]

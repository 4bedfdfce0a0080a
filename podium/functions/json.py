"""Schema-on-read access to page payloads.

Payloads arrive as JSON text.  They are parsed once into Spark's VARIANT type,
which keeps the difference between a key that is absent (SQL NULL) and a key
whose value is JSON null (a variant null).  Paths are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(text: Column | str) -> Column:
    """Parse JSON text into a variant; anything but one valid JSON value gives NULL.

    The parser itself stops at the end of the first value. Read as the first of two
    elements, a text with more after its value is malformed or shifts the marker."""
    marked = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"end-of-page"]')))
    alone = F.transform(F.array(marked), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == "end-of-page") & F.variant_get(v, "$[2]", "variant").isNull(),
        F.variant_get(v, "$[0]", "variant")))
    return F.get(alone, F.lit(0))


def json_value(v: Column | str, path: str) -> Column:
    """The variant at `path`: SQL NULL if the path is absent, a variant null for JSON null."""
    return F.variant_get(_col(v), path, "variant")


def json_has(v: Column | str, path: str) -> Column:
    """True when the key at `path` is present, even if its value is JSON null."""
    return json_value(v, path).isNotNull()


def json_text(v: Column | str, path: str) -> Column:
    """The value at `path` as text: strings unquoted, numbers as decimal text, JSON null as NULL."""
    return F.variant_get(_col(v), path, "string")


def json_array(v: Column | str, path: str) -> Column:
    """The array at `path` as array<variant>; NULL when absent, JSON null or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def array_length(arr: Column | str) -> Column:
    """Length of an array, NULL for a NULL array whatever the session's ANSI setting
    (with ANSI off, Spark's size() of NULL is -1)."""
    a = _col(arr)
    return F.when(a.isNotNull(), F.size(a))

"""Cleansing rules applied to payload text.

Two number readings exist.  The lenient one turns anything it cannot read into
NULL; the strict one fails the job, so that a broken promise about the data is
noticed instead of silently hidden.  Both read decimal and exponent forms and
round half away from zero, by way of DECIMAL(38,0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a boolean, compared case-insensitively.
TRUE_TOKENS = ("true", "t", "yes", "y", "on", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "off", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces only; tabs and newlines stay, '' stays ''."""
    return F.btrim(_col(c), F.lit(" "))


def upper_code(c: Column | str) -> Column:
    """Trimmed and upper-cased, as used for gender codes."""
    return F.upper(trim_spaces(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def sentinel_to_null(c: Column | str, token: str = "None") -> Column:
    """NULL when the text equals `token` exactly (no trimming, case-sensitive)."""
    return F.nullif(_col(c), F.lit(token))


def lenient_integer(text: Column | str) -> Column:
    """Integer reading of text: spaces trimmed, decimal or exponent form, rounded
    half away from zero; anything else (including out-of-range values) is NULL."""
    t = trim_spaces(text)
    return t.try_cast("decimal(38,0)").try_cast("bigint")


def strict_integer(text: Column | str, name: str = "value") -> Column:
    """As lenient_integer, but text that cannot be read raises an error."""
    t = _col(text)
    v = lenient_integer(t)
    return F.when(t.isNotNull() & v.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot read {name} as an integer: "), t))
                  ).otherwise(v).cast("bigint")


def lenient_flag(text: Column | str) -> Column:
    """Boolean reading of text: true/t/yes/y/on/1 or false/f/no/n/off/0 in any
    case (spaces trimmed); anything else is NULL."""
    t = F.lower(trim_spaces(text))
    return (F.when(t.isin(*TRUE_TOKENS), F.lit(True))
            .when(t.isin(*FALSE_TOKENS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def strict_flag(text: Column | str, name: str = "flag") -> Column:
    """As lenient_flag, but text that cannot be read raises an error."""
    t = _col(text)
    v = lenient_flag(t)
    return F.when(t.isNotNull() & v.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot read {name} as a boolean: "), t))
                  ).otherwise(v).cast("boolean")

"""Business and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part when hashing surrogate keys; it must match the
# keys already stored in bronze tables.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_key(*parts: Column | str, sep: str = "|") -> Column:
    """Parts as text joined by `sep`; NULL when any part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case MD5 hex of the parts as text joined by '-', a NULL part written
    as NULL_KEY_TOKEN, so a NULL business key still gets a hash."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_KEY_TOKEN)) for p in parts]
    joined = texts[0] if len(texts) == 1 else F.concat_ws("-", *texts)
    return F.md5(joined)

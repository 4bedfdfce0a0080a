"""Sort specifications shared by deduplication and reports.

A spec is a list of (column, direction) with direction 'asc' or 'desc'.  NULLs
sort last in both directions, so 'latest' and 'lowest' always prefer a known
value over a missing one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OrderSpec = Sequence[tuple[str | Column, str]]


def order_columns(spec: OrderSpec) -> list[Column]:
    cols = []
    for c, direction in spec:
        col = F.col(c) if isinstance(c, str) else c
        if direction == "desc":
            cols.append(col.desc_nulls_last())
        elif direction == "asc":
            cols.append(col.asc_nulls_last())
        else:
            raise ValueError(f"unknown direction {direction!r}")
    return cols

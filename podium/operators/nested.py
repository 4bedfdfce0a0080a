"""Lateral expansion of JSON arrays held in variant columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.json import json_array


def explode_array(df: DataFrame, source: str | Column, path: str, element: str,
                  position: str) -> DataFrame:
    """One row per element of the JSON array at `path`, keeping every parent column.

    An absent, JSON-null or non-array value gives no row; JSON null elements
    are kept as variant nulls.  `position` is the 0-based index."""
    src = F.col(source) if isinstance(source, str) else source
    return df.select("*", F.posexplode(json_array(src, path)).alias(position, element))

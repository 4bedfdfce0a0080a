"""Latest row per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.ordering import OrderSpec, order_columns


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: OrderSpec) -> DataFrame:
    """Keep the first row of each key group under `order`; NULL keys group together.

    Written as row_number() = 1 so that Spark plans a partial group limit before
    the shuffle: each map task forwards at most one row per key, which keeps a
    hot key from flooding one reducer."""
    w = Window.partitionBy(*keys).orderBy(*order_columns(order))
    rn = "__latest_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)

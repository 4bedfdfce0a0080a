"""How strong the field of each competition slice is, from athletes who took part in several."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def division_strength(history: DataFrame) -> DataFrame:
    """Per slice: how much worse the same athletes place there than in the slices it is linked with.

    `history` is the result of athlete_history: one row per athlete and slice. Each
    relative position is explained as an athlete's effect plus a slice's effect, by
    least squares; `strength` is the slice's effect. Slices are comparable if
    athletes link them, also through other slices: `slice_group` names the least
    slice so linked, and the strengths of a group average 0.

    Athletes are summed up by the set of slices they took part in. What remains is
    one row per pair of slices with a common athlete. That table grows with the
    number of slices, not of athletes, so one task solves the equations."""
    rows = history.where(F.col("competition_key").isNotNull() & F.col("percentile").isNotNull())
    athletes = rows.groupBy("athlete_key").agg(
        F.sort_array(F.collect_list("competition_key")).alias("slices"), F.avg("percentile").alias("mean"),
        F.collect_list(F.struct("competition_key", "percentile")).alias("results"))
    results = athletes.select("slices", "mean", F.inline("results"))
    together = results.groupBy("slices", "competition_key").agg(
        F.count(F.lit(1)).alias("athletes"), F.sum(F.col("percentile") - F.col("mean")).alias("excess"))
    pairs = together.select("*", F.size("slices").alias("n"), F.explode("slices").alias("other"))
    pairs = pairs.groupBy("competition_key", "other").agg(
        F.sum(F.col("athletes") / F.col("n")).alias("weight"), F.sum("athletes").alias("athletes"),
        F.sum(F.when(F.col("n") > 1, F.col("athletes")).otherwise(0)).alias("shared_athletes"), F.sum("excess").alias("excess"))
    return pairs.groupBy().applyInPandas(
        _solve, "competition_key string, slice_group string, athletes long, shared_athletes long, strength double")


def _solve(pairs: pd.DataFrame) -> pd.DataFrame:
    """Slice effects from the weights between slices; a slice's pair with itself holds its own totals."""
    slices = pairs[pairs["competition_key"] == pairs["other"]].sort_values("competition_key", ignore_index=True)
    place = pd.Index(slices["competition_key"])
    weights = np.zeros((len(slices), len(slices)))
    weights[place.get_indexer(pairs["competition_key"]), place.get_indexer(pairs["other"])] = pairs["weight"]
    group = np.arange(len(slices))
    while True:
        least = np.where(weights > 0, group, len(slices)).min(axis=1)  # a slice is linked with itself, too
        if (least == group).all():
            break
        group = least
    strength = np.zeros(len(slices))
    for first in np.unique(group):
        members = np.flatnonzero(group == first)
        if len(members) > 1:
            between = weights[np.ix_(members, members)]
            np.fill_diagonal(between, 0)
            equations = np.diag(between.sum(axis=1)) - between
            # Only differences are determined; the constant makes the effects of a group average 0.
            strength[members] = np.linalg.solve(equations + between.mean(), slices["excess"].to_numpy()[members])
    return slices.assign(slice_group=place[group], strength=strength)[
        ["competition_key", "slice_group", "athletes", "shared_athletes", "strength"]]

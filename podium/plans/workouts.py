"""What workouts say about a field: the scores reached, and their weight in the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.scores import score_unit, score_value
from podium.operators.positions import values_at

QUARTILES = {"min_value": (0, 1), "q1_value": (1, 4), "median_value": (1, 2), "q3_value": (3, 4), "max_value": (1, 1)}


def score_distribution(scores: DataFrame) -> DataFrame:
    """Per slice, workout and unit of the score (seconds or repetitions): exact quartiles.

    Scores whose text is neither a time nor a number of repetitions are counted with
    NULL unit and values, so that `scores` adds up to all scores."""
    text = F.col("workout_score_display")
    decoded = scores.select("competition_key", "workout_number", score_unit(text).alias("unit"), score_value(text).alias("value"))
    return values_at(decoded, ["competition_key", "workout_number", "unit"], "value", QUARTILES, rows="scores")


def influence(fact: DataFrame) -> DataFrame:
    """Per slice and workout: how closely the ranks in the workout follow the overall ranks.

    `rank_correlation` is Pearson's correlation of the supplied ranks: 1 if the
    workout orders the field as the leaderboard does. It is NULL for a single athlete and where all have one rank."""
    keys = ["competition_key", "workout_number"]
    rows = fact.dropna(subset=[*keys, "athlete_key", "workout_rank", "overall_rank"])
    varies = [F.min(c) < F.max(c) for c in ("workout_rank", "overall_rank")]
    # Not Spark's corr(), which fails where all have one rank.
    spread = F.sqrt(F.var_pop("workout_rank") * F.var_pop("overall_rank"))
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.covar_pop("workout_rank", "overall_rank") / spread))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("athletes"),
                                   F.when(varies[0] & varies[1], correlation).alias("rank_correlation"))

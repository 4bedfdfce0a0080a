"""The declared data tests of the published models.

Each model declares not-null and unique columns.  A not-null test fails by the
number of NULL rows; a unique test by the number of repeated non-NULL values.
NULL checks of one model share a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.quality import check_relationship, null_counts, repeated_values
from podium.plans.models import Models

# model -> (not-null columns, unique columns); 41 not-null and 24 unique tests.
DECLARED_TESTS: dict[str, tuple[list[str], list[str]]] = {
    "silver_entries": (["competition_key", "athlete_key", "competitor_id"], []),
    "silver_scores": (["athlete_workout_key", "competition_key", "athlete_key", "workout_key",
                       "workout_number"], ["athlete_workout_key"]),
    "silver_athlete": (["athlete_key"], ["athlete_key"]),
    "silver_competition": (["competition_key"], ["competition_key"]),
    "silver_division": (["division_id"], ["division_id"]),
    "silver_region": (["region_key"], ["region_key"]),
    "silver_scaled_type": (["scaled_type_key"], ["scaled_type_key"]),
    "silver_workout": (["workout_key", "competition_key", "workout_number"], ["workout_key"]),
    "dim_athlete": (["athlete_sk", "athlete_key"], ["athlete_sk", "athlete_key"]),
    "dim_competition": (["competition_sk", "competition_key"], ["competition_sk", "competition_key"]),
    "dim_division": (["division_sk", "division_id"], ["division_sk", "division_id"]),
    "dim_region": (["region_sk", "region_key", "region_id"], ["region_sk", "region_key"]),
    "dim_scaled_type": (["scaled_type_sk", "scaled_type_key", "scaled_id"],
                        ["scaled_type_sk", "scaled_type_key", "scaled_id"]),
    "dim_workout": (["workout_sk", "workout_key", "competition_key", "workout_number"],
                    ["workout_sk", "workout_key"]),
    "dim_date": (["date_sk", "calendar_date"], ["date_sk", "calendar_date"]),
    "fact_workout_scores": (["athlete_workout_sk", "athlete_sk", "competition_sk", "workout_sk"],
                            ["athlete_workout_sk"]),
    "agg_leaderboard": (["leaderboard_sk", "athlete_sk", "competition_sk"], ["leaderboard_sk"]),
}


def quality_report(models: Models) -> DataFrame:
    """(model, column_name, rule, failures, passed) for every declared test."""
    parts = []
    for model, (not_null, unique) in DECLARED_TESTS.items():
        df = models.model(model)
        if not_null:
            parts.append(null_counts(df, model, not_null).select(
                "model", "column_name", F.lit("not_null").alias("rule"), "failures"))
        for col in unique:
            parts.append(repeated_values(df, model, col)
                         .groupBy().agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                                 F.lit("unique").alias("rule"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("*", (F.col("failures") == 0).alias("passed"))


def not_null_violations(models: Models) -> DataFrame:
    """NULL counts of the declared key columns of the entry and score models."""
    entries = null_counts(models.silver_entries, "silver_entries",
                          ["competition_key", "athlete_key", "competitor_id"])
    scores = null_counts(models.silver_scores, "silver_scores",
                         ["competition_key", "athlete_key", "workout_key", "workout_number",
                          "athlete_workout_key"])
    return entries.unionByName(scores)


def unique_violations(models: Models) -> DataFrame:
    """Repeated values of the score, workout, athlete and leaderboard keys."""
    checks = [("silver_scores", "athlete_workout_key"), ("silver_workout", "workout_key"),
              ("silver_athlete", "athlete_key"), ("agg_leaderboard", "leaderboard_sk")]
    parts = [repeated_values(models.model(m), m, c) for m, c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns of the fact that refer to a dimension, and that dimension.
FACT_REFERENCES = {"athlete_sk": "athlete", "competition_sk": "competition", "workout_sk": "workout", "region_key": "region"}


def fact_orphan_keys(models: Models) -> DataFrame:
    """Fact key values without a dimension row, with the fact rows carrying them."""
    fact = models.fact_workout_scores
    parts = [check_relationship(fact, key, models.model(f"dim_{name}"), key).select(
        F.lit(name).alias("relationship"), F.col(key).cast("string").alias("key_value"),
        F.col("rows").cast("bigint").alias("rows")) for key, name in FACT_REFERENCES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leaderboard_conflicts(leaderboard: DataFrame) -> DataFrame:
    """Athletes listed more than once in one slice's leaderboard."""
    return (leaderboard.groupBy("athlete_sk", "competition_sk")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("overall_rank").alias("min_rank"), F.max("overall_rank").alias("max_rank"),
                 F.min("overall_score").alias("min_score"), F.max("overall_score").alias("max_score"))
            .where(F.col("versions") >= 2))

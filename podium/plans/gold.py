"""Gold: dimensions with hash surrogate keys, the workout-score fact and the
leaderboard aggregate.

Facts and dimensions are built independently from silver: the fact carries
hash keys computed from its own business keys, so building it needs no lookup
join.  Dimensions are joined only by readers that need their attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.dates import date_names, date_parts, date_spine
from podium.functions.keys import surrogate_key
from podium.operators.stamps import build_stamps
from podium.plans.silver import CONTEXT, SCORE_COLUMNS, SRC


def with_hash_key(df: DataFrame, sk: str, key: str, run_ts: dt.datetime,
                  columns: list[str] | None = None) -> DataFrame:
    """`sk` (hash of `key`) first, then `columns` (default: all), then build stamps."""
    cols = columns if columns is not None else df.columns
    return df.select(surrogate_key(key).alias(sk), *cols, *build_stamps(run_ts))


def dim_athlete(athlete: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return with_hash_key(athlete, "athlete_sk", "athlete_key", run_ts)


def dim_competition(competition: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return with_hash_key(competition, "competition_sk", "competition_key", run_ts)


def dim_division(division: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return with_hash_key(division, "division_sk", "division_id", run_ts)


def dim_region(region: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return with_hash_key(region, "region_sk", "region_key", run_ts)


def dim_scaled_type(scaled_type: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return with_hash_key(scaled_type, "scaled_type_sk", "scaled_type_key", run_ts)


def dim_workout(workout: DataFrame, run_ts: dt.datetime) -> DataFrame:
    cols = ["workout_key", "competition_key", *CONTEXT, "workout_number", *SRC]
    return with_hash_key(workout, "workout_sk", "workout_key", run_ts, cols)


def dim_date(spark: SparkSession, run_ts: dt.datetime, start: dt.date = dt.date(2023, 1, 1),
             days: int = 2000) -> DataFrame:
    """Gap-free calendar of `days` days from `start`, keyed by the hash of the
    date as yyyy-MM-dd."""
    spine = date_spine(spark, start, days)
    d = F.col("calendar_date")
    return spine.select(surrogate_key(F.date_format(d, "yyyy-MM-dd")).alias("date_sk"), d,
                        *date_parts(d), *date_names(d), *build_stamps(run_ts))


FACT_KEYS = ["athlete_sk", "competition_sk", "workout_sk", "athlete_workout_sk"]
FACT_COLUMNS = FACT_KEYS + ["athlete_key", "competition_key"] + [
    c for c in SCORE_COLUMNS if c not in ("athlete_key", "competition_key")]


def fact_workout_scores(scores: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row per silver score with four hash keys; no dimension lookup."""
    rest = [c for c in SCORE_COLUMNS if c not in ("athlete_key", "competition_key", "crt_ts", "upd_ts")]
    return scores.select(
        surrogate_key("athlete_key").alias("athlete_sk"),
        surrogate_key("competition_key").alias("competition_sk"),
        surrogate_key("workout_key").alias("workout_sk"),
        surrogate_key("athlete_workout_key").alias("athlete_workout_sk"),
        "athlete_key", "competition_key", *rest, *build_stamps(run_ts))


LEADERBOARD_COLUMNS = ["leaderboard_sk", "athlete_sk", "competition_sk", "overall_rank",
                       "overall_score", "crt_ts", "upd_ts", *SRC]


def agg_leaderboard(fact: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row per (athlete, slice, overall rank, overall score) in the fact.

    An athlete whose surviving scores disagree on rank or score gets several
    rows sharing one leaderboard_sk; the quality checks report that."""
    grain = ["athlete_sk", "competition_sk", "overall_rank", "overall_score"]
    grouped = fact.groupBy(*grain).agg(
        F.min("src_crt_ts").alias("src_crt_ts"),
        F.max("src_upd_ts").alias("src_upd_ts"),
        F.max("src_sys").alias("src_sys"))
    return grouped.select(surrogate_key("athlete_sk", "competition_sk").alias("leaderboard_sk"),
                          *grain, *build_stamps(run_ts), *SRC)

"""Analyses over the gold and silver models.

Ranks are taken as supplied by the leaderboard and never recomputed.  Every
aggregate is a groupBy with partial (map-side) aggregation; joins to small
sides (dimensions of slices, labels) happen after aggregation, so they join
few rows and the optimizer can broadcast them by size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.cleanse import lenient_integer
from podium.functions.labels import attach_label
from podium.plans.silver import CONTEXT

# Fixed instant for turning "latest first" into an ascending sort key.
_EPOCH = dt.datetime(1970, 1, 1)


def athlete_consistency(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """How many athletes finished in the top `top_n` of a workout how many times."""
    per_athlete = (fact.where(F.col("athlete_key").isNotNull() & (F.col("workout_rank") <= top_n))
                   .groupBy("athlete_key").agg(F.count(F.lit(1)).alias("top_finishes")))
    return per_athlete.groupBy("top_finishes").agg(F.count(F.lit(1)).alias("athletes"))


def workout_rank_spread(fact: DataFrame) -> DataFrame:
    """Per slice and workout: least and greatest supplied rank, their spread and
    the number of ranked scores."""
    ranked = fact.where(F.col("workout_rank").isNotNull() & F.col("workout_number").isNotNull())
    return (ranked.groupBy(*CONTEXT, "workout_number")
            .agg(F.min("workout_rank").alias("min_rank"), F.max("workout_rank").alias("max_rank"),
                 F.count(F.lit(1)).alias("athletes"))
            .select(*CONTEXT, "workout_number", "min_rank", "max_rank",
                    (F.col("max_rank") - F.col("min_rank")).alias("rank_spread"), "athletes"))


def division_winners(leaderboard: DataFrame, dim_competition: DataFrame, dim_athlete: DataFrame,
                     labels: DataFrame) -> DataFrame:
    """Leaderboard rows with overall rank 1 (ties kept), with slice context,
    athlete and division label."""
    winners = leaderboard.where(F.col("overall_rank") == 1).select(
        "athlete_sk", "competition_sk", "overall_score")
    comp = dim_competition.select("competition_sk", *CONTEXT)
    ath = dim_athlete.select("athlete_sk", "athlete_key", "competitor_name")
    joined = winners.join(comp, "competition_sk", "left").join(ath, "athlete_sk", "left")
    labelled = attach_label(joined, labels, "division", "competition_division", "division_name")
    return labelled.select(*CONTEXT, "division_name", "athlete_key", "competitor_name",
                           "overall_score")


def division_competitiveness(leaderboard: DataFrame, dim_competition: DataFrame,
                             labels: DataFrame) -> DataFrame:
    """Per slice: mean supplied overall rank and the number of leaderboard rows."""
    per_sk = (leaderboard.where(F.col("overall_rank").isNotNull())
              .groupBy("competition_sk")
              .agg(F.sum("overall_rank").alias("rank_sum"), F.count(F.lit(1)).alias("rows")))
    comp = dim_competition.select("competition_sk", *CONTEXT)
    per_slice = (per_sk.join(comp, "competition_sk", "left").groupBy(*CONTEXT)
                 .agg((F.sum("rank_sum").cast("double") / F.sum("rows")).alias("avg_rank"),
                      F.sum("rows").cast("bigint").alias("athletes")))
    labelled = attach_label(per_slice, labels, "division", "competition_division", "division_name")
    return labelled.select(*CONTEXT, "division_name", "avg_rank", "athletes")


def label_codes(dim_competition: DataFrame, labels: DataFrame) -> DataFrame:
    """Each slice's division, scaled and region codes with their labels."""
    df = dim_competition.select("competition_key", "competition_division", "competition_scaled",
                                "competition_region")
    df = attach_label(df, labels, "division", "competition_division", "division_label")
    df = attach_label(df, labels, "scaled", "competition_scaled", "scaled_label")
    df = attach_label(df, labels, "region", "competition_region", "region_label")
    return df.select("competition_key", "competition_division", "competition_scaled",
                     "competition_region", "division_label", "scaled_label", "region_label")


def fact_star_view(fact: DataFrame, dim_athlete: DataFrame, dim_region: DataFrame,
                   dim_date: DataFrame, labels: DataFrame) -> DataFrame:
    """Fact rows with athlete, region, label and calendar attributes attached.

    Every lookup is a left join on a unique dimension key, so no fact row is
    dropped or repeated; NULL keys never match."""
    f = fact.select("athlete_workout_sk", "competition_key", "athlete_key", "workout_number",
                    "workout_rank", "athlete_sk", "region_key", *CONTEXT)
    ath = dim_athlete.select("athlete_sk", F.col("competitor_name").alias("athlete_name"),
                             F.col("country_name").alias("athlete_country"))
    reg = dim_region.where(F.col("region_key").isNotNull()).select(
        F.col("region_key").alias("__region_key"), "region_name")
    cal = dim_date.select(F.col("calendar_date").alias("__date"), "calendar_date")
    df = (f.join(ath, "athlete_sk", "left")
          .join(reg, f["region_key"] == reg["__region_key"], "left"))
    df = attach_label(df, labels, "division", "competition_division", "division_name")
    df = attach_label(df, labels, "scaled", "competition_scaled", "scaled_name")
    df = attach_label(df, labels, "region", "competition_region", "region_label")
    jan1 = F.make_date(F.col("competition_year").cast("int"), F.lit(1), F.lit(1))
    df = df.join(cal, jan1 == cal["__date"], "left")
    return df.select("athlete_workout_sk", "competition_key", "athlete_key", "workout_number",
                     "workout_rank", "athlete_name", "athlete_country", "region_name",
                     "division_name", "scaled_name", "region_label", "calendar_date")


def top_n_per_slice(entries: DataFrame, n: int = 10) -> DataFrame:
    """Entries ranked within the top `n` of their slice; ties at rank n all kept."""
    return entries.where(F.col("athlete_key").isNotNull() & (F.col("overall_rank") <= n)).select(
        "competition_key", *CONTEXT, "athlete_key", "competitor_name", "country_code",
        "overall_rank", "overall_score")


def field_sizes(entries: DataFrame) -> DataFrame:
    """Entries per competition_key (NULL keys together); one row per slice."""
    return entries.groupBy("competition_key").agg(F.count(F.lit(1)).alias("field_size"))


def athlete_history(entries: DataFrame) -> DataFrame:
    """Each athlete's entries with their field size and relative position."""
    sizes = field_sizes(entries).withColumnRenamed("competition_key", "__ck")
    rows = entries.where(F.col("athlete_key").isNotNull())
    joined = rows.join(sizes, rows["competition_key"].eqNullSafe(sizes["__ck"]), "left")
    return joined.select(
        "athlete_key", "competition_key", *CONTEXT, "overall_rank", "overall_score", "field_size",
        (F.col("overall_rank") / F.col("field_size")).alias("percentile"))


def athlete_rank_change_yoy(history: DataFrame) -> DataFrame:
    """Athletes in the same division, scaled level and region in consecutive years."""
    rows = history.where(F.col("percentile").isNotNull())
    for c in CONTEXT:
        rows = rows.where(F.col(c).isNotNull())
    w = Window.partitionBy("athlete_key", "competition_division", "competition_scaled",
                           "competition_region").orderBy("competition_year")
    prev = rows.select(
        "*",
        F.lag("competition_year").over(w).alias("prev_year"),
        F.lag("overall_rank").over(w).alias("prev_rank"),
        F.lag("percentile").over(w).alias("prev_percentile"))
    return prev.where(F.col("prev_year") == F.col("competition_year") - 1).select(
        "athlete_key", "competition_division", "competition_scaled", "competition_region",
        "competition_year", "prev_rank", "overall_rank", "prev_percentile", "percentile",
        (F.col("percentile") - F.col("prev_percentile")).alias("percentile_change"))


def country_participation(entries: DataFrame) -> DataFrame:
    rows = entries.where(F.col("athlete_key").isNotNull())
    return rows.groupBy("competition_year", "country_code").agg(
        F.count_distinct("athlete_key").alias("athletes"),
        F.count(F.lit(1)).alias("entries"),
        F.min("overall_rank").alias("best_rank"))


def affiliate_summary(entries: DataFrame) -> DataFrame:
    rows = entries.where(F.col("athlete_key").isNotNull() & F.col("affiliate_id").isNotNull())
    return rows.groupBy("competition_year", "affiliate_id").agg(
        F.count_distinct("athlete_key").alias("athletes"),
        F.count(F.lit(1)).alias("entries"),
        F.min("overall_rank").alias("best_rank"),
        F.count_if(F.col("overall_rank") <= 10).alias("top10_entries"))


def approx_distinct_athletes(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct athletes per year and country; the
    sketch merges map-side, so no athlete id is shuffled."""
    rows = entries.where(F.col("athlete_key").isNotNull())
    return rows.groupBy("competition_year", "country_code").agg(
        F.approx_count_distinct("athlete_key", rsd).cast("double").alias("approx_athletes"))


def approx_workout_time_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of valid positive times per slice
    and workout, from a mergeable quantile sketch."""
    rows = scores.where((F.col("is_valid") == F.lit(True)) & (F.col("time_seconds") > 0)
                        & F.col("competition_key").isNotNull() & F.col("workout_number").isNotNull())
    q = F.percentile_approx("time_seconds", [0.5, 0.9], accuracy)
    return (rows.groupBy("competition_key", "workout_number")
            .agg(F.count(F.lit(1)).alias("scores"), q.alias("q"))
            .select("competition_key", "workout_number", "scores",
                    F.col("q")[0].cast("bigint").alias("p50_time"),
                    F.col("q")[1].cast("bigint").alias("p90_time")))


def approx_rank_histogram(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate distribution of supplied workout ranks per slice and workout.

    A mergeable quantile sketch of the ranks gives ten decile boundaries per
    workout (the 10%, 20%, ..., 100% points).  Each row is one decile:
    `upper_rank` is its boundary, `upper_share` that boundary relative to the
    field (the number of ranked scores), and `scores` the ranked scores that
    fall in it (rank above the previous boundary, up to this one).  Boundaries
    near the field size mean the ranks spread over the whole field; small
    boundaries mean the stored scores sit at the top of the leaderboard."""
    keys = ["competition_key", "workout_number"]
    ranked = scores.where(F.col("workout_rank").isNotNull() & F.col("competition_key").isNotNull()
                          & F.col("workout_number").isNotNull())
    probs = [i / 10 for i in range(1, 11)]
    bounds = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("field"),
        F.percentile_approx("workout_rank", probs, accuracy).alias("bounds"))
    joined = ranked.select(*keys, "workout_rank").join(bounds, keys, "inner")
    # First decile whose boundary is at least the rank (the last one catches all).
    below = F.aggregate(F.slice(F.col("bounds"), 1, 9), F.lit(0),
                        lambda acc, b: acc + F.when(F.col("workout_rank") > b, 1).otherwise(0))
    counted = (joined.select(*keys, (below + 1).alias("rank_decile"))
               .groupBy(*keys, "rank_decile").agg(F.count(F.lit(1)).alias("scores")))
    deciles = bounds.select(*keys, "field", F.posexplode("bounds").alias("pos", "upper_rank"))
    out = (deciles.withColumn("rank_decile", F.col("pos") + 1)
           .join(counted, [*keys, "rank_decile"], "left"))
    return out.select(*keys, "rank_decile", "field", F.col("upper_rank").cast("bigint").alias("upper_rank"),
                      (F.col("upper_rank") / F.col("field")).alias("upper_share"),
                      F.coalesce("scores", F.lit(0)).cast("bigint").alias("scores"))


def judge_activity(scores: DataFrame) -> DataFrame:
    rows = scores.where(F.col("judge_name").isNotNull())
    return rows.groupBy("judge_name").agg(
        F.count(F.lit(1)).alias("scores"),
        F.count_distinct("athlete_key").alias("athletes"),
        F.count_if(F.col("has_video") == F.lit(True)).alias("with_video"),
        F.count_if(F.col("is_valid") == F.lit(False)).alias("invalid"),
        F.count_if(F.col("is_valid").isNull()).alias("unknown_validity"))


def invalid_score_share(scores: DataFrame) -> DataFrame:
    return (scores.groupBy("competition_key", "workout_number")
            .agg(F.count(F.lit(1)).alias("scores"),
                 F.count_if(F.col("is_valid") == F.lit(False)).alias("invalid"),
                 F.count_if(F.col("is_valid").isNull()).alias("unknown"))
            .select("*", (F.col("invalid") / F.col("scores")).alias("invalid_share")))


def age_group_distribution(entries: DataFrame) -> DataFrame:
    rows = entries.where(F.col("athlete_key").isNotNull())
    band = (F.floor(F.col("age") / 5) * 5).cast("bigint")
    return rows.groupBy("competition_key", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("athletes"))


def slice_field_size(competition: DataFrame, entries: DataFrame, scores: DataFrame,
                     bronze: DataFrame) -> DataFrame:
    """Per slice of silver_competition: entries, scored athletes, stored pages
    and the greatest supplied overall rank.  Each measure is aggregated per
    slice before it is joined, so only one row per slice is joined."""
    e = entries.groupBy("competition_key").agg(
        F.count(F.lit(1)).alias("entries"), F.max("overall_rank").alias("max_rank"))
    s = (scores.where(F.col("athlete_key").isNotNull()).groupBy("competition_key")
         .agg(F.count_distinct("athlete_key").alias("scored_athletes")))
    p = bronze.groupBy("year", "division", "scaled", "region").agg(
        F.count_distinct("page").alias("stored_pages"))
    c = competition.select("competition_key", *CONTEXT)
    out = (c.join(e.withColumnRenamed("competition_key", "__e"),
                  c["competition_key"].eqNullSafe(F.col("__e")), "left")
           .join(s.withColumnRenamed("competition_key", "__s"),
                 c["competition_key"].eqNullSafe(F.col("__s")), "left"))
    cond = (out["competition_year"].eqNullSafe(p["year"])
            & out["competition_division"].eqNullSafe(p["division"])
            & out["competition_scaled"].eqNullSafe(p["scaled"])
            & out["competition_region"].eqNullSafe(p["region"]))
    out = out.join(p, cond, "left")
    return out.select(
        "competition_key",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("scored_athletes", F.lit(0)).cast("bigint").alias("scored_athletes"),
        F.coalesce("stored_pages", F.lit(0)).cast("bigint").alias("stored_pages"),
        "max_rank")


def leaderboard_movement(old_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Athletes whose overall rank differs between two builds of the entries,
    NULL treated as a value (appearing, disappearing, gaining or losing a rank)."""
    keys = ["competition_key", "athlete_key"]
    old = (old_entries.where(F.col("competition_key").isNotNull() & F.col("athlete_key").isNotNull())
           .select(*keys, F.col("overall_rank").alias("old_rank")))
    new = (new_entries.where(F.col("competition_key").isNotNull() & F.col("athlete_key").isNotNull())
           .select(*keys, F.col("overall_rank").alias("new_rank")))
    both = old.join(new, keys, "full_outer")
    return both.where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))).select(
        *keys, "old_rank", "new_rank", (F.col("new_rank") - F.col("old_rank")).alias("rank_change"))


def multi_slice_athletes(entries: DataFrame) -> DataFrame:
    rows = entries.where(F.col("athlete_key").isNotNull() & F.col("competition_key").isNotNull())
    return (rows.groupBy("athlete_key", "competition_year")
            .agg(F.count_distinct("competition_key").alias("slices"),
                 F.min("overall_rank").alias("best_rank"))
            .where(F.col("slices") >= 2))


def division_switchers(entries: DataFrame) -> DataFrame:
    ed = lenient_integer(F.col("entrant_division_id"))
    rows = entries.select("competition_key", "athlete_key", "competition_division",
                          ed.alias("entrant_division"))
    return rows.where(F.col("athlete_key").isNotNull() & F.col("entrant_division").isNotNull()
                      & ~F.col("entrant_division").eqNullSafe(F.col("competition_division")))


def country_champions(entries: DataFrame) -> DataFrame:
    rows = entries.where((F.col("is_country_champion") == F.lit(True)) & F.col("athlete_key").isNotNull())
    return rows.select("competition_key", "country_code", "athlete_key", "competitor_name",
                       "overall_rank")


def athlete_workout_ranks_wide(scores: DataFrame, workouts: int = 4) -> DataFrame:
    """One row per athlete and slice with workout ranks 1..`workouts` side by side,
    as a single conditional aggregation (one shuffle, no pivot discovery pass)."""
    rows = scores.where(F.col("competition_key").isNotNull() & F.col("athlete_key").isNotNull()
                        & F.col("workout_number").isNotNull())
    wn = F.col("workout_number")
    in_range = (wn >= 1) & (wn <= workouts)
    aggs = [F.max(F.when(wn == i, F.col("workout_rank"))).alias(f"rank_w{i}")
            for i in range(1, workouts + 1)]
    return rows.groupBy("competition_key", "athlete_key").agg(
        *aggs,
        F.count_if(in_range & F.col("workout_rank").isNotNull()).alias("workouts"),
        F.min("overall_rank").alias("overall_rank"))


def workout_leaders(scores: DataFrame, top: int = 3) -> DataFrame:
    rows = scores.where(F.col("competition_key").isNotNull() & F.col("athlete_key").isNotNull()
                        & F.col("workout_number").isNotNull() & (F.col("workout_rank") <= top))
    return rows.select("competition_key", "workout_number", "athlete_key", "competitor_name",
                       "workout_rank", "workout_score_display", "is_valid")


def next_stage_entries(entries: DataFrame) -> DataFrame:
    rows = entries.where(F.col("next_stage").isNotNull() & F.col("athlete_key").isNotNull())
    return rows.select("competition_key", "athlete_key", "competitor_name", "overall_rank",
                       "next_stage")


def affiliate_changes(entries: DataFrame) -> DataFrame:
    """Athletes with two or more distinct affiliate names across their entries,
    with the name of the earliest and of the latest loaded entry."""
    rows = entries.where(F.col("athlete_key").isNotNull() & F.col("affiliate_name").isNotNull())
    earliest = F.struct(F.col("src_upd_ts"), F.col("competition_key"))
    age = F.timestamp_diff("MICROSECOND", F.col("src_upd_ts"), F.lit(_EPOCH).cast("timestamp_ntz"))
    latest = F.struct(age.alias("t"), F.col("competition_key"))
    return (rows.groupBy("athlete_key")
            .agg(F.count_distinct("affiliate_name").alias("names"),
                 F.min_by("affiliate_name", earliest).alias("first_name_seen"),
                 F.min_by("affiliate_name", latest).alias("last_name_seen"))
            .where(F.col("names") >= 2))


def workout_completion_rates(entries: DataFrame, scores: DataFrame) -> DataFrame:
    """Per slice and workout: how many of the slice's athletes have a ranked score.

    A falling rate across a slice's workouts shows where the field drops out.
    Both sides are aggregated per slice first; the per-slice entry counts are
    few and are joined to the per-workout counts."""
    field = (entries.where(F.col("athlete_key").isNotNull()).groupBy("competition_key")
             .agg(F.count(F.lit(1)).alias("entries")))
    scored = (scores.where(F.col("athlete_key").isNotNull() & F.col("workout_number").isNotNull()
                           & F.col("workout_rank").isNotNull())
              .groupBy("competition_key", "workout_number")
              .agg(F.count(F.lit(1)).alias("scored")))
    f = field.withColumnRenamed("competition_key", "__ck")
    joined = scored.join(f, scored["competition_key"].eqNullSafe(f["__ck"]), "left")
    entries_col = F.coalesce(F.col("entries"), F.lit(0)).cast("bigint")
    return joined.select(
        "competition_key", "workout_number", entries_col.alias("entries"), "scored",
        F.when(entries_col > 0, F.col("scored") / entries_col).alias("completion_rate"))

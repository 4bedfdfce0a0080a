"""Approximate queries within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from podium import jobs
from podium.plans.models import Models
from podium.sources import tables


def test_approx_distinct_within_five_percent(spark, sf01):
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_athletes(spark, sf01).collect()}
    e = Models(spark, tables.bronze_pages(spark, sf01)).silver_entries.where("athlete_key is not null")
    exact = {(r[0], r[1]): r[2] for r in e.groupBy("competition_year", "country_code")
             .agg(F.count_distinct("athlete_key")).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, k


def test_time_quantiles_within_one_percent_of_rank(spark, sf01):
    got = {(r["competition_key"], r["workout_number"]): r for r in
           jobs.approx_workout_time_quantiles(spark, sf01).collect()}
    s = Models(spark, tables.bronze_pages(spark, sf01)).silver_scores
    rows = (s.where(F.col("is_valid") & (F.col("time_seconds") > 0)
                    & F.col("competition_key").isNotNull() & F.col("workout_number").isNotNull())
            .groupBy("competition_key", "workout_number")
            .agg(F.sort_array(F.collect_list("time_seconds")).alias("t")).collect())
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r["competition_key"], r["workout_number"])]
        n = len(r["t"])
        assert g["scores"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50_time"), (0.9, "p90_time")):
            target = math.ceil(q * n)
            allowed = set(r["t"][max(0, target - 1 - tol):min(n, target + tol)])
            assert g[col] in allowed, (r["competition_key"], col)


def test_rank_histogram_counts_every_ranked_score(spark, sf01):
    hist = jobs.approx_rank_histogram(spark, sf01)
    s = Models(spark, tables.bronze_pages(spark, sf01)).silver_scores.where(
        "workout_rank is not null and competition_key is not null and workout_number is not null")
    assert hist.agg(F.sum("scores")).first()[0] == s.count()
    assert hist.where("rank_decile < 1 or rank_decile > 10").count() == 0
    # Ten deciles per workout, boundaries never decreasing, the last one the greatest rank.
    per = hist.groupBy("competition_key", "workout_number").agg(
        F.count(F.lit(1)).alias("n"), F.max("upper_rank").alias("top"),
        F.sort_array(F.collect_list(F.struct("rank_decile", "upper_rank"))).alias("b"))
    exact = s.groupBy("competition_key", "workout_number").agg(F.max("workout_rank").alias("mx"))
    for r in per.join(exact, ["competition_key", "workout_number"]).collect():
        ranks = [x["upper_rank"] for x in r["b"]]
        assert r["n"] == 10 and ranks == sorted(ranks) and r["top"] == r["mx"]

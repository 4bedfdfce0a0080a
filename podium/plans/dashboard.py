"""The datasets behind the dashboard's four charts, from published tables alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.labels import attach_label
from podium.plans import analytics
from podium.plans.models import Models
from podium.plans.silver import CONTEXT
from podium.sources.store import TableStore


def chart_data(models: Models, labels: DataFrame) -> dict[str, DataFrame]:
    """Each chart's rows by dataset name: slice, what is shown (item) and how much (value)."""
    fact, board = models.fact_workout_scores, models.agg_leaderboard
    charts = {
        "athlete_consistency": (analytics.athlete_consistency(fact), "top_finishes", "athletes"),
        "workout_rank_spread": (analytics.workout_rank_spread(fact), "workout_number", "rank_spread"),
        "division_winners": (analytics.division_winners(board, models.dim_competition, models.dim_athlete, labels), "competitor_name", "overall_score"),
        "division_competitiveness": (analytics.division_competitiveness(board, models.dim_competition, labels), None, "avg_rank"),
    }
    out = {}
    for name, (rows, item, value) in charts.items():
        context = [F.col(c) if c in rows.columns else F.lit(None).cast("bigint").alias(c) for c in CONTEXT]
        shown = (F.col(item) if item else F.lit(None)).cast("string")
        rows = rows.select(F.lit(name).alias("dataset"), *context, shown.alias("item"), F.col(value).cast("double").alias("value"))
        out[name] = attach_label(rows, labels, "division", "competition_division", "division_name").select(
            "dataset", *CONTEXT, "division_name", "item", "value")
    return out


def refresh_dashboard(store: TableStore, labels: DataFrame) -> DataFrame:
    """Compute every chart's dataset from the store's published tables, publish it as table
    `chart_<dataset>`, and return all of them together."""
    charts = chart_data(Models.from_store(store.spark, store), labels)
    return reduce(DataFrame.unionByName, [store.publish(rows, f"chart_{name}") for name, rows in charts.items()])

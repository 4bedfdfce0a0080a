"""Athletes over the years: profile versions, returning athletes and relative positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.plans import bronze, silver

PROFILE = ["competitor_name", "affiliate_id", "affiliate_name", "region_id", "country_code"]


def profile_history(stored: DataFrame, landing: DataFrame) -> DataFrame:
    """Each athlete's profiles with the time each was valid, over stored and landed pages.

    A version lasts from the first page that shows it to the first that shows
    another one; a profile that comes back later is a new version. Pages loaded at
    one moment may disagree: then the latest year counts, and within it the least
    profile, so that the result doesn't depend on row order. Pages without a load
    time and entries without an athlete id are left out."""
    landed = bronze.shape_pages(landing, dt.datetime.min.replace(year=1970))
    pages = stored.select(landed.columns).unionByName(landed).where(F.col("src_upd_ts").isNotNull())
    listed = silver.athlete_entries(silver.entries(pages)).where(F.col("athlete_key").isNotNull())
    # The least struct wins: latest year first, then the columns in order, each with NULL last.
    parts = [(F.col("competition_year").isNull(), -F.col("competition_year"))] + [(F.col(c).isNull(), F.col(c)) for c in PROFILE]
    ordered = F.struct(*[x for pair in parts for x in pair])
    seen = (listed.groupBy("athlete_key", F.col("src_upd_ts").alias("valid_from")).agg(F.min(ordered).alias("p"))
            .select("athlete_key", "valid_from", F.struct(*[F.col(f"p.{c}").alias(c) for c in PROFILE]).alias("profile")))
    by_time = Window.partitionBy("athlete_key").orderBy("valid_from")
    changed = ~F.col("profile").eqNullSafe(F.lag("profile").over(by_time))
    versions = seen.withColumn("changed", changed).where("changed")
    end = F.lead("valid_from").over(by_time)
    return versions.select("athlete_key", "valid_from", end.alias("valid_to"), end.isNull().alias("is_current"), "profile.*")


def retention(entries: DataFrame) -> DataFrame:
    """For each first year, how many of its athletes take part in each later year.

    Every first year is paired with every year of the data from it on, also where
    nobody came back. Athletes are counted in one pass; what follows works on one
    row with a count for each pair of years."""
    rows = entries.where(F.col("athlete_key").isNotNull() & F.col("competition_year").isNotNull())
    athletes = rows.groupBy("athlete_key").agg(F.collect_set("competition_year").alias("years"))
    pairs = athletes.select(F.array_min("years").alias("first_year"), F.explode("years").alias("competition_year"))
    counts = pairs.groupBy("first_year", "competition_year").agg(F.count(F.lit(1)).alias("athletes"))
    table = counts.agg(F.collect_list(F.struct("first_year", "competition_year", "athletes")).alias("counts"))
    cohort = F.explode(F.filter("counts", lambda c: c["first_year"] == c["competition_year"])).alias("cohort")
    grid = table.select("counts", cohort).select("counts", "cohort", F.explode(F.array_distinct(F.transform(
        "counts", lambda c: c["competition_year"]))).alias("competition_year")).where("competition_year >= cohort.first_year")
    found = F.filter("counts", lambda c: (c["first_year"] == F.col("cohort.first_year")) & (c["competition_year"] == F.col("competition_year")))
    came = F.coalesce(F.get(found, F.lit(0))["athletes"], F.lit(0))
    return grid.select("cohort.first_year", "competition_year", F.col("cohort.athletes").alias("cohort_size"),
                       came.alias("athletes"), (came / F.col("cohort.athletes")).alias("retention"))


def percentile_trend(history: DataFrame) -> DataFrame:
    """Each athlete's mean relative position per year, and the change since the last year they took part.

    `history` is the result of athlete_history. A negative change is an improvement."""
    rows = history.where(F.col("competition_key").isNotNull() & F.col("percentile").isNotNull())
    years = rows.groupBy("athlete_key", "competition_year").agg(F.count(F.lit(1)).alias("entries"), F.avg("percentile").alias("percentile"))
    by_year = Window.partitionBy("athlete_key").orderBy("competition_year")
    before = F.lag("percentile").over(by_year)
    return years.select("athlete_key", "competition_year", "entries", "percentile", F.lag("competition_year").over(by_year).alias("previous_year"),
                        before.alias("previous_percentile"), (F.col("percentile") - before).alias("percentile_change"))

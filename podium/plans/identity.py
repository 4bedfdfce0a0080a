"""Which athlete each leaderboard entry belongs to, also where the entry states no id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.cleanse import blank_to_null
from podium.plans.silver import CONTEXT, entry_fields

PROFILE = ["competitor_name", "gender", "country_code", "region_id"]
ENTRY_PLACE = ["raw_page_sk", "run_id", "year", "division", "scaled", "region", "page", "src_upd_ts", "entry_position"]


def entry_identities(flat: DataFrame) -> DataFrame:
    """Where each entry stands, the athlete id it states (NULL if none or blank) and its cleansed profile."""
    place = [F.col(old).alias(new) for new, old in zip(
        ENTRY_PLACE, ["raw_page_sk", "run_id", *CONTEXT, "source_page", "src_upd_ts", "entry_position"])]
    return entry_fields(flat, strict=False).select(*place, blank_to_null("competitor_id").alias("stated_id"), *PROFILE)


def resolve_athletes(identities: DataFrame) -> DataFrame:
    """Each entry's athlete: the id it states, or the only one that entries of the same profile state.

    `resolution` is stated, recovered, ambiguous (several ids have the profile; see `candidates`) or unknown.
    Entries without name are never recovered. `identities` is read three times and so better stored."""
    profile = F.struct(*PROFILE)  # within a struct, NULLs are equal
    named = F.coalesce(F.col("competitor_name") != "", F.lit(False))
    known = (identities.where(F.col("stated_id").isNotNull() & named).select(profile.alias("profile"), "stated_id").distinct()
             .groupBy("profile").agg(F.count("*").alias("ids"), F.min("stated_id").alias("one_id"))
             .repartition("profile"))  # a shuffle on both sides lets Spark split a very common profile
    stated = identities.where(F.col("stated_id").isNotNull()).select(
        *ENTRY_PLACE, F.col("stated_id").alias("athlete_id"), F.lit("stated").alias("resolution"), F.lit(None).cast("bigint").alias("candidates"))
    others = identities.where(F.col("stated_id").isNull())
    ids = F.coalesce("ids", F.lit(0))
    found = others.where(named).withColumn("profile", profile).join(known, "profile", "left").select(
        *ENTRY_PLACE, F.when(ids == 1, F.col("one_id")).alias("athlete_id"),
        F.when(ids == 1, "recovered").when(ids > 1, "ambiguous").otherwise("unknown").alias("resolution"), ids.alias("candidates"))
    nameless = others.where(~named).select(
        *ENTRY_PLACE, F.lit(None).cast("string").alias("athlete_id"), F.lit("unknown").alias("resolution"), F.lit(0).cast("bigint").alias("candidates"))
    return stated.unionByName(found).unionByName(nameless)

"""Bringing stored pages back to one row per page with the right key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.merge import distinct_values, with_values
from podium.operators.ordering import order_columns
from podium.plans.bronze import page_key
from podium.plans.loads import MERGED, STORED_SCHEMA
from podium.sources.schemas import BRONZE_SCHEMA
from podium.sources.store import TableStore

# The copy that stays: latest load, then greatest content, then latest written.
COPY_ORDER = [(c, "desc") for c in ("src_upd_ts", "src_crt_ts", "run_id", "payload", "src_sys", "crt_ts", "upd_ts")]


def split_copies(store: TableStore, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, surplus): one row per page, and the other copies.

    Pages are told apart by year, division, scaled, region and page, NULLs equal.
    `raw_page_sk` is computed anew from them, whatever was stored, so pages that share a
    stored key all stay. Only pages with several copies are shuffled with their payloads: their
    keys are stored first, so that Spark knows how few they are."""
    keyed = pages.withColumn("raw_page_sk", page_key())
    repeated = keyed.groupBy("raw_page_sk").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("raw_page_sk")
    repeated = store.publish(repeated, "_repeated_pages")
    place = F.row_number().over(Window.partitionBy("raw_page_sk").orderBy(*order_columns(COPY_ORDER)))
    copies = keyed.join(repeated, "raw_page_sk", "left_semi").withColumn("place", place)
    kept = keyed.join(repeated, "raw_page_sk", "left_anti").unionByName(copies.where("place = 1").drop("place"))
    return kept, copies.where("place > 1").drop("place")


def years_to_repair(pages: DataFrame) -> list[int | None]:
    """Years with a page that has several copies or a wrong key."""
    keys = pages.select("year", page_key().alias("key"), F.col("raw_page_sk").eqNullSafe(page_key()).alias("right"))
    found = keys.groupBy("year", "key").agg(F.count(F.lit(1)).alias("copies"), F.min("right").alias("right"))
    return distinct_values(found.where("copies > 1 or not right"), "year")


def repair_bronze(store: TableStore, begins: DataFrame | None = None) -> DataFrame:
    """Repair the store's bronze table and return it; with `begins`, the table is written anew from these pages.

    Surplus copies go to the table `bronze_surplus` first, so that a stop between the two
    writes loses none. Only years that need it are rewritten, so a repair of a repaired table writes nothing."""
    pages = store.read("bronze", STORED_SCHEMA) if begins is None else begins.withColumn(MERGED, F.lit(None).cast("boolean"))
    years = years_to_repair(pages) if begins is None else None
    if years != []:
        kept, surplus = split_copies(store, pages if years is None else with_values(pages, "year", years))
        store.add(surplus, "bronze_surplus")
        store.publish(kept.select(pages.columns), "bronze", partition_by=["year"], replace=years)
    return store.read("bronze", BRONZE_SCHEMA)

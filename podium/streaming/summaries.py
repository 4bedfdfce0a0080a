"""Running summaries of landed pages, kept by Structured Streaming state.

Distinct counts cannot be kept as one streaming aggregate, and a set of ids
per group would grow without bound in one task.  Instead the stream keeps
state per fine key (a page of a run, an athlete of a slice) with update
output; each micro-batch upserts the updated keys into a table partitioned by
the coarse key, and the summary is a plain rollup of that table.  A
micro-batch delivered twice writes the same full aggregates again, so the
result does not depend on batch boundaries or restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.merge import distinct_values, with_values
from podium.functions.json import array_length, json_array, json_text, json_value, parse_payload
from podium.operators.nested import explode_array
from podium.sources.store import TableStore

RUN_PAGE_KEY = ["run_id", "year", "division", "scaled", "region", "page"]
SLICE_ATHLETE_KEY = ["year", "division", "scaled", "region", "competitor_id"]


def page_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per (run, page key): copies, valid payloads, entries
    and landing times."""
    doc = parse_payload("payload")
    rows = json_array(doc, "$.leaderboardRows")
    return stream.select(*RUN_PAGE_KEY, "load_ts",
                         doc.isNotNull().cast("bigint").alias("valid"),
                         F.when(doc.isNotNull(), F.coalesce(array_length(rows), F.lit(0))).otherwise(0)
                         .cast("bigint").alias("entries")).groupBy(*RUN_PAGE_KEY).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("valid").alias("valid_payloads"),
        F.sum("entries").alias("entries"), F.min("load_ts").alias("first_load_ts"),
        F.max("load_ts").alias("last_load_ts"))


def run_summary(pages: DataFrame) -> DataFrame:
    """Per run: landed rows, distinct pages, valid payloads, entries and landing times."""
    return pages.groupBy("run_id").agg(
        F.sum("pages").cast("bigint").alias("pages"),
        F.count(F.lit(1)).alias("distinct_pages"),
        F.sum("valid_payloads").cast("bigint").alias("valid_payloads"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.min("first_load_ts").alias("first_load_ts"),
        F.max("last_load_ts").alias("last_load_ts"))


def athlete_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per (slice, athlete id): listings, counted with repeats."""
    pages = stream.select("year", "division", "scaled", "region",
                          parse_payload("payload").alias("doc"))
    flat = explode_array(pages, "doc", "$.leaderboardRows", "entry", "pos")
    cid = json_value("entry", "$.entrant.competitorId")
    ids = (flat.where(cid.isNotNull() & ~F.is_variant_null(cid))
           .select("year", "division", "scaled", "region",
                   json_text("entry", "$.entrant.competitorId").alias("competitor_id")))
    return ids.groupBy(*SLICE_ATHLETE_KEY).agg(F.count(F.lit(1)).alias("listings"))


def slice_summary(athletes: DataFrame) -> DataFrame:
    """Per slice: distinct athletes and listings."""
    return athletes.groupBy("year", "division", "scaled", "region").agg(
        F.count(F.lit(1)).alias("athletes"), F.sum("listings").cast("bigint").alias("listings"))


def upsert_state(store: TableStore, name: str, updates: DataFrame, key: Sequence[str],
                 partition: str) -> DataFrame:
    """Replace the rows of `updates`' keys in table `name` (NULL key parts equal),
    rewriting only the partitions the updates touch."""
    if not store.exists(name):
        return store.publish(updates, name, partition_by=[partition])
    current = store.read(name, updates.schema)
    values = distinct_values(updates, partition)
    scope = with_values(current, partition, values)
    upd_keys = updates.select(*[F.col(k).alias(f"__k_{k}") for k in key])
    cond = None
    for k in key:
        e = scope[k].eqNullSafe(upd_keys[f"__k_{k}"])
        cond = e if cond is None else cond & e
    kept = scope.join(upd_keys, cond, "left_anti")
    return store.publish(kept.unionByName(updates), name, partition_by=[partition], replace=values)

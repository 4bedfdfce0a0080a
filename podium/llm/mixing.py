"""Mixing sources to target weights by balanced sampling with the cube method.

A source's target over its size says how often each of its documents is taken:
some whole times and one more time with the remaining probability. The cube
method settles these probabilities to 0 or 1 in a random walk that keeps both
the tokens and the number of documents of the source as they were: each step
moves three probabilities along the null space of the two constraints until one
of them is settled. What is left of a group goes on to the next, smaller round,
and two documents per source at most are settled by rounding.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.arrow_text import row_blocks, sorted_groups, utf8, words
from podium.llm.scratch import saved

#: Documents that one walk settles; larger sources are walked in so many groups.
GROUP_ROWS = 2_000

#: No source is repeated more often than this.
MOST_REPEATS = 3

_SETTLED = 1e-9


def _fingerprint() -> Column:
    return F.xxhash64("source", "text").alias("fingerprint")


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (number of words) and fingerprint of every row; NULL text has no words.

    The fingerprint of source and text tells rows apart whose doc_id is NULL or repeated."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            sizes = [np.diff(words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])[2])
                     for a, b in row_blocks(offsets)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]), pa.int64()),
                 batch.column(3)],
                names=["doc_id", "source", "size", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"), _fingerprint()).mapInArrow(
        count, "doc_id long, source string, size long, fingerprint long")


def source_targets(sizes: DataFrame, weight: Column) -> DataFrame:
    """source, source_size, source_rows and target for every source.

    `weight` is an expression over source and place (0 for the first source by
    code point; NULL is last). Targets share the total size by weight. A target
    stops at MOST_REPEATS times its source's size, and the excess is shared by
    weight among the others, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("place", F.row_number().over(order) - 1).withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("most", F.col("source_size") * F.lit(float(MOST_REPEATS)))

    # In order of most / weight, the sources that stop come first. Each row's rate is what a unit
    # of weight gets if all before it stop; the first that doesn't stop has the rate of the result.
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rate = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumn("rate", rate)
    going = F.when(F.col("most") >= F.col("rate") * F.col("weight"), F.col("rate"))
    shared = F.coalesce(F.max(going).over(every), F.lit(float("inf")))
    return sources.withColumn("shared", shared).select(
        "source", "source_size", "source_rows", F.least("most", F.col("shared") * F.col("weight")).alias("target"))


def _walk(sizes: list[int], chances: list[float], seed: int) -> None:
    """Settle chances in place; two at most are left between 0 and 1.

    Sizes come in falling order, so what is left tends to be short documents.
    """
    chance = random.Random(seed).random
    active: list[int] = []
    for new in range(len(sizes)):
        if _SETTLED < chances[new] < 1 - _SETTLED:
            active.append(new)
        if len(active) < 3:
            continue
        a, b, c = (sizes[i] for i in active)
        step = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        up = min((1 - chances[i] if s > 0 else chances[i]) / abs(s) for i, s in zip(active, step) if s)
        down = min((chances[i] if s > 0 else 1 - chances[i]) / abs(s) for i, s in zip(active, step) if s)
        move = up if chance() * (up + down) < down else -down
        for i, s in zip(active, step):
            chances[i] += move * s
        active = [i for i in active if _SETTLED < chances[i] < 1 - _SETTLED]


def _land(sizes: list[int], chances: list[float]) -> None:
    """Round the last chances to the choice that misses the fewest tokens."""
    left = [i for i, p in enumerate(chances) if _SETTLED < p < 1 - _SETTLED]
    wanted = sum(sizes[i] * chances[i] for i in left)
    best = min(range(1 << len(left)), key=lambda choice: (
        abs(sum(sizes[i] for k, i in enumerate(left) if choice >> k & 1) - wanted), choice))
    for k, i in enumerate(left):
        chances[i] = float(best >> k & 1)


def _round(last: bool):
    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["place", "part"]):
            sizes, chances = group.column("size").to_pylist(), group.column("chance").to_pylist()
            _walk(sizes, chances, seed=group.column("part")[0].as_py())
            if last:
                _land(sizes, chances)
            at = group.schema.get_field_index("chance")
            yield from group.set_column(at, "chance", pa.array(chances, pa.float64())).combine_chunks().to_batches()

    return settle


def mix_sources(docs: DataFrame, weight: Column) -> DataFrame:
    """How often the mix takes each document, so that sources come near their targets.

    `docs` has doc_id, source and text; other columns are ignored and every row
    counts, repeated ones too. See `source_targets` for `weight`. Returns
    doc_id, fingerprint, size (words), source_size, target and copies (0 to MOST_REPEATS).
    Runs over the same rows agree. Sources without words have target 0.
    """
    sizes = saved(count_words(docs), "sizes")
    targets = source_targets(sizes, weight)
    targets = saved(targets.withColumn("place", F.row_number().over(Window.orderBy("source")).cast("long")), "targets")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
            .select("doc_id", "fingerprint", "size", "source_size", "target", "place", "source_rows", times.alias("times"))
            .withColumn("whole", F.floor("times")).withColumn("chance", F.col("times") - F.col("whole")))
    rows = rows.select("doc_id", "fingerprint", "size", "source_size", "target", "whole", "chance", "place",
                       F.xxhash64("doc_id", "fingerprint").alias("order"),
                       F.ceil(F.col("source_rows") / GROUP_ROWS).alias("parts"))

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = targets.agg(F.max(F.ceil(F.col("source_rows") / GROUP_ROWS))).first()[0] or 1
    settled = None
    while True:
        rows = rows.withColumn("part", F.pmod("order", "parts"))
        walked = saved(rows.repartition(partitions, "place", "part")
                       .sortWithinPartitions("place", "part", F.desc("size"), "order", "doc_id")
                       .mapInArrow(_round(last=parts == 1), rows.schema), "mix")
        if parts == 1:
            return (walked if settled is None else settled.unionByName(walked)).select(
                "doc_id", "fingerprint", "size", "source_size", "target", (F.col("whole") + F.round("chance")).cast("long").alias("copies"))
        # Each group leaves two documents at most, so the next round has far fewer groups.
        open_ = F.col("chance").between(_SETTLED, 1 - _SETTLED)
        settled = walked.where(~open_) if settled is None else settled.unionByName(walked.where(~open_))
        parts = -(-2 * parts // GROUP_ROWS)
        rows = walked.where(open_).withColumn("parts", F.lit(parts).cast("long"))


#: Weights of the sources in order, repeating.
REPEATING_WEIGHTS = (5, 2, 1)


def repeating_weight(weights: tuple[float, ...] = REPEATING_WEIGHTS) -> Column:
    """The first source gets the first weight, and so on, over and over."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))


def mixed_words(docs: DataFrame) -> DataFrame:
    """`mix_sources` with repeating weights: doc_id, size, source_size, target and taken (words)."""
    return mix_sources(docs, repeating_weight()).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weight: Column) -> DataFrame:
    """docs as the mix takes them: each document as often as `mix_sources` says.

    Copies of a document are equal rows. Rows that share doc_id, source and text are each
    taken as often as the one of them that is taken most.
    """
    keys = ["doc_id", "fingerprint"]
    taken = mix_sources(docs, weight).where("copies > 0").groupBy(*keys).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("long"), _fingerprint()).alias("key"))  # so that no name in docs can clash
    found = rows.join(taken.select(F.struct(*keys).alias("key"), "copies"), "key")
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")

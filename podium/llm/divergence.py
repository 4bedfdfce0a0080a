"""How sources differ in their choice of words, exactly and for every pair of sources.

Shares of terms are compared term by term, for every two sources of a language.
That is a cube of work: sources x sources x terms. It is cut into cells of a
block of sources, another block of sources and a block of terms; each cell gets
copies of the two slices it needs, and the cells' partial sums are added up along
the terms. No task holds more than one cell, however many sources or terms there are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.scratch import saved

#: Terms are runs of letters: of anything but the ASCII characters that aren't letters. This maps every byte of
#: UTF-8 text to what it is in a term, or to a space between terms. Only A-Z become lower case.
LETTERS = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)).lower()

#: Different terms that a task counts before it passes them on.
TERMS_IN_MEMORY = 200_000

#: Shares are whole numbers, in parts of this.
PARTS = 1_000_000_000


@dataclass(frozen=True)
class Audit:
    """min_docs: documents of a language that a term must occur in to be kept.
    smoothing: added to every count. top_terms: terms reported for each source.
    source_block and term_block: edges of a cell, about; they change no result."""

    min_docs: int = 30
    smoothing: int = 5
    top_terms: int = 50
    source_block: int = 64
    term_block: int = 1024


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, count and docs (documents with the term)."""

    def rows(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in found.items():
            terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, pa.array(counts.values(), pa.int64()),
                 pa.array([docs[term] for term in counts], pa.int64())], names=["lang", "source", "term", "count", "docs"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                counts, docs = found[lang, source]
                terms = text.as_py().translate(LETTERS).split()
                counts.update(terms)
                docs.update(set(terms))
            if sum(len(counts) for counts, _ in found.values()) > TERMS_IN_MEMORY:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    counts = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def kept_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """lang, source, term and count of the terms that enough documents of their language have.

    lang_count is the term's count in all sources; `first` marks one row per term."""
    term = Window.partitionBy("lang", "term")
    return (counts.withColumn("lang_docs", F.sum("docs").over(term)).withColumn("lang_count", F.sum("count").over(term))
            .withColumn("first", F.row_number().over(term.orderBy("source")) == 1)
            .where(F.col("lang_docs") >= min_docs).select("lang", "source", "term", "count", "lang_count", "first"))


def share(count: Column, total: str, terms: str, smoothing: int) -> Column:
    """A term's share in PARTS, smoothed and rounded down, plus 1. Exact for counts of up to 28 digits."""
    def exact(number: Column) -> Column:
        return number.cast("decimal(28,0)")
    return 1 + F.call_function("div", exact(count + smoothing) * F.lit(PARTS).cast("decimal(10,0)"),
                               exact(F.col(total) + smoothing * F.col(terms)))


def partial_distances(cell: pd.DataFrame) -> pd.DataFrame:
    """Distances between the sources of a cell's two blocks, over the terms of its block.

    Rows without term stand for a source as such: `share` is then that of terms it
    doesn't have, and `terms` how many terms the block has."""
    lang, left, right = cell.lang.iloc[0], cell.left.iloc[0], cell.right.iloc[0]
    sources = cell[cell.term.isna()].sort_values(["block", "source"])
    rest = sources.share.to_numpy()
    found = cell[cell.term.notna()]
    column, terms = pd.factorize(found.term)
    shares = np.repeat(rest[:, None], len(terms), axis=1)
    shares[pd.Index(sources.source).get_indexer(found.source), column] = found.share.to_numpy()
    unseen = int(sources.terms.iloc[0]) - len(terms)
    names, blocks, out = sources.source.to_numpy(), sources.block.to_numpy(), []
    for i in np.flatnonzero(blocks == left):
        others = np.arange(i + 1, len(names)) if left == right else np.flatnonzero(blocks == right)
        distance = np.abs(shares[others] - shares[i]).sum(axis=1) + unseen * np.abs(rest[others] - rest[i])
        out.append(pd.DataFrame({"lang": lang, "source": names[i], "item": names[others], "value": distance}))
    return pd.concat(out) if out else pd.DataFrame(columns=["lang", "source", "item", "value"])


def pair_distances(kept: DataFrame, groups: DataFrame, audit: Audit) -> DataFrame:
    """lang, source, item (another source) and value: the sum of all differences in share, in both directions."""
    def blocks(number: str, edge: int) -> Column:
        return F.greatest(F.ceil(F.col(number) / edge), F.lit(1))

    def dealt(name: str, blocks: str) -> Column:
        return F.pmod(F.xxhash64(name), blocks)

    groups = groups.select("lang", "source", "total", "terms", blocks("sources", audit.source_block).alias("source_blocks"),
                           blocks("terms", audit.term_block).alias("term_blocks"))
    groups = groups.withColumn("block", dealt("source", "source_blocks"))
    smooth = audit.smoothing
    rows = (kept.join(groups, ["lang", "source"])
            .select("lang", "source", "block", "source_blocks", dealt("term", "term_blocks").alias("term_block"), "term",
                    share(F.col("count"), "total", "terms", smooth).alias("share"), F.lit(None).cast("long").alias("terms")))
    sizes = (kept.where("first").join(groups.select("lang", "term_blocks").distinct(), "lang")
             .groupBy("lang", dealt("term", "term_blocks").alias("term_block")).agg(F.count("*").alias("block_terms")))
    alone = groups.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    alone = (alone.join(sizes, ["lang", "term_block"], "left")
             .select("lang", "source", "block", "source_blocks", "term_block", F.lit(None).cast("string").alias("term"),
                     F.coalesce(F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms", smooth)), F.lit(1)).alias("share"),
                     F.coalesce("block_terms", F.lit(0)).alias("terms")))
    slices = rows.unionByName(alone).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
    slices = slices.select("lang", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                           "term_block", "block", "source", "term", "share", "terms")
    parts = slices.groupBy("lang", "left", "right", "term_block").applyInPandas(
        partial_distances, "lang string, source string, item string, value long")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    directions = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", F.inline(directions), "value")


def source_divergence(docs: DataFrame, audit: Audit = Audit()) -> DataFrame:
    """How each source's choice of words differs from the other sources and from the whole of its language.

    Returns lang, source, part, item, value and rank. Part `pair` has every other
    source of the language, with the sum of differences in share over all kept
    terms, largest first. Part `term` has the terms that the source uses more than
    its language does, with the difference, up to audit.top_terms of them. Equal
    values are ranked by item. All numbers are exact.

    NULL in text, lang and source reads as empty. Sources without terms take part
    in pairs; where a language keeps no terms, all distances are 0. Repeated rows count
    repeatedly. Other columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = saved(kept_terms(term_counts(docs), audit.min_docs), "kept-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_if("first").alias("terms"))
    found = docs.select("lang", "source").distinct()
    groups = (found.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .join(found.groupBy("lang").agg(F.count("*").alias("sources")), "lang").fillna(0, ["total", "lang_total", "terms"]))
    groups = saved(groups, "groups")

    more = (kept.join(groups, ["lang", "source"])
            .withColumn("value", share(F.col("count"), "total", "terms", audit.smoothing)
                        - share(F.col("lang_count"), "lang_total", "terms", audit.smoothing))
            .where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    pairs = pair_distances(kept, groups, audit).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(more).where(F.col("rank") <= audit.top_terms).unionByName(ranked(pairs))

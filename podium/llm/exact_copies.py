"""Exact deduplication by block naming.

Texts are cut into fixed-size blocks. Sorting the blocks gives every different
block its own integer name. Adjacent names are then paired and the pairs named
again, until one name stands for each whole text. Equal texts get equal names
and different texts different ones: names stand for contents, so nothing rests
on a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.rows import row_key, rows_with_keys
from podium.llm.scratch import saved

#: Bytes in a block. Most texts fit into one, so only long texts go through the pairing.
BLOCK_BYTES = 8192

#: Room for 2^40 names or rows in each of 2^23 tasks.
_TASK_SHIFT = 40


def _first_id() -> int:
    return TaskContext.get().partitionId() << _TASK_SHIFT


_BLOCKS = "row long, doc_id long, text_sha256 string, n_blocks long, idx long, owner long, block binary"


def _cut(block_bytes: int):
    """Blocks of each batch of texts. A block that the batch has had already only points to it."""
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("text_sha256", pa.string()),
                        ("n_blocks", pa.int64()), ("idx", pa.int64()), ("owner", pa.int64()), ("block", pa.binary())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = owner = _first_id()
        for batch in batches:
            rows, seen = [], {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                data = (text.as_py() or b"").lower()
                digest = hashlib.sha256(data).hexdigest()
                n_blocks = max(1, -(-len(data) // block_bytes))
                for idx in range(n_blocks):
                    block = data[idx * block_bytes:(idx + 1) * block_bytes]
                    known = seen.get(block)
                    if known is None:
                        known = seen[block] = owner
                        owner += 1
                        rows.append((row, doc_id, digest, n_blocks, idx, known, block))
                    else:
                        rows.append((row, doc_id, digest, n_blocks, idx, known, None))
                row += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)

    return cut


def _name_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the different blocks of a sorted partition."""
    name, last = _first_id() - 1, None
    for batch in batches:
        names = []
        for block in batch.column(1):
            block = block.as_py()
            if block != last:
                name, last = name + 1, block
            names.append(name)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.int64())], names=["owner", "name"])


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of docs: row, doc_id, text_sha256, n_blocks and name.

    Two texts are equal after lower-casing A-Z exactly if n_blocks and name are.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = saved(texts.mapInArrow(_cut(block_bytes), _BLOCKS), "blocks")
    names = (blocks.where(F.col("block").isNotNull()).select("owner", "block")
             .repartition(partitions, "block").sortWithinPartitions("block")
             .mapInArrow(_name_sorted, "owner long, name long"))
    rows = ["row", "doc_id", "text_sha256", "n_blocks"]
    named = saved(blocks.select(*rows, "idx", "owner").join(names, "owner").select(*rows, "idx", "name"), "names")

    whole = named.where("n_blocks = 1").drop("idx")
    level = named.where("n_blocks > 1")
    width = level.agg(F.max("n_blocks")).first()[0] or 1
    while width > 1:
        pairs = level.groupBy(*rows, F.expr("idx div 2").alias("idx")).agg(
            F.max(F.when(F.col("idx") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("idx") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        pairs = saved(pairs, "pairs")
        # One row for each different pair, so that a frequent pair is one row here too.
        names = saved(pairs.select("left", "right").distinct()
                      .withColumn("name", F.monotonically_increasing_id()), "pair-names")
        level = pairs.join(names, ["left", "right"]).select(*rows, "idx", "name")
        width = -(-width // 2)
    return whole.unionByName(level.drop("idx"))


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which documents are copies of which: one row for each row of docs.

    `docs` has doc_id (an integer) and text; other columns are ignored. Texts
    are equal if they are identical after lower-casing A-Z; NULL is the empty
    text. Of equal texts the row with the largest doc_id stays (a NULL doc_id
    loses to any other); of rows that repeat that doc_id, one stays.

    Returns doc_id, keep_id (doc_id of the row that stays), group_size, kept
    and text_sha256 (of the lower-cased text). No rows give no rows.
    """
    named = saved(name_texts(docs, block_bytes), "named-texts")
    groups = named.groupBy("n_blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size"))
    groups = saved(groups, "groups")  # a table of its own, so that Spark can split a text with very many copies
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"), "text_sha256")


def text_sha256(text: Column) -> Column:
    """The digest that `exact_copies` gives for a text."""

    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256((text.as_py() or b"").lower()).hexdigest() for text in texts.cast(pa.binary())], pa.string())

    digest.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(digest, "string")(text.cast("string"))


def without_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """docs without exact copies: of equal texts only the row that `exact_copies` keeps.

    Different texts all stay, whether their doc_id is NULL, repeated or neither.
    """
    kept = exact_copies(docs, block_bytes).where("kept").select(row_key(F.col("text_sha256")).alias("key"))
    return rows_with_keys(docs, row_key(text_sha256(F.col("text"))), kept)

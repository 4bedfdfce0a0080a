"""Choosing rows of a document table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key(digest: Column) -> Column:
    """A name for a row that tells texts apart even where doc_id is NULL or repeated.

    It is made of doc_id and a digest of the text. Keys are never NULL and have the order of doc_id, NULL last.
    """
    place = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-1 << 63))), 16, "0")  # negative numbers first
    return F.concat_ws(" ", F.coalesce(place, F.lit("none")), digest)


def rows_with_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of docs whose `key` is in the column key of `keys`, one for each key.

    Join and window use the same distribution by key, so each text moves across
    the cluster once at most.
    """
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))  # so that no name in docs can clash
    found = rows.join(keys.select("key").distinct(), "key", "left_semi")
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return found.withColumn("place", first).where("place = 1").select("row.*")


#: Slots of the table that `possible_rows` broadcasts, one bit each: always 2 MB.
SLOTS = 1 << 24


def possible_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id may be among `ids`, a table of one column.

    Every row with such an id stays, and some others: ids share the slots of a
    table of fixed size. This spares a following join most texts it would move in
    vain. With very many ids the table fills up, and all rows stay.
    """

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = np.zeros(SLOTS, bool)
        for batch in batches:
            taken[batch.column(0).to_numpy() % SLOTS] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(taken).tobytes()])], names=["taken"])

    filled = np.zeros(SLOTS // 8, np.uint8)
    for row in ids.select(F.xxhash64(*ids.columns)).coalesce(8).mapInArrow(fill, "taken binary").toLocalIterator():
        filled |= np.frombuffer(row.taken, np.uint8)
    taken = docs.sparkSession.sparkContext.broadcast(filled)

    def possible(hashes: pa.Array) -> pa.Array:
        slots = hashes.to_numpy() % SLOTS
        return pa.array((taken.value[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool))

    possible.__annotations__ = {"hashes": pa.Array, "return": pa.Array}
    return docs.where(F.arrow_udf(possible, "boolean")(F.xxhash64("doc_id")))

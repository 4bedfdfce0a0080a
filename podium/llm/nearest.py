"""Exact top-k search by inner product, with columnar branch and bound.

Vectors lie in blocks, one row for each dimension. A query adds up its scores
over a few dimensions at a time. After each step, a candidate's best possible
score is its sum so far plus the product of what is left of both vectors'
lengths; candidates that can't reach the query's k-th best score are left out of
the next step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.scratch import saved

#: Vectors in a block, queries in a block, and dimensions that are added at a time.
BLOCK_ROWS, QUERY_ROWS, STEP = 4096, 1024, 16

#: Scaled components beyond this are cut to it.
FARTHEST = float(np.finfo(np.float64).max)

#: Scores beyond this are cut to it, as a long holds no more.
LARGEST = (1 << 63) - 1

_BLOCK = "n long, ids binary, parts binary"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def _pack(rows: int, scale: int):
    """Blocks of integer vectors, each dimension's values together; short vectors end in zeros."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, rows):
                part = batch.slice(begin, rows)
                vectors = part.column(1)
                sizes = np.diff(vectors.offsets.to_numpy())
                table = np.zeros((len(vectors), max(1, int(sizes.max()))))
                table[np.arange(table.shape[1]) < sizes[:, None]] = np.clip(np.floor(
                    vectors.flatten().to_numpy(zero_copy_only=False) * scale), -FARTHEST, FARTHEST)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(ids)], pa.int64()), pa.array([ids.tobytes()], pa.binary()),
                     pa.array([np.ascontiguousarray(table.T).tobytes()], pa.binary())], names=["n", "ids", "parts"])

    return pack


def _unpack(n: int, ids: bytes, parts: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(parts, np.float64).reshape(-1, n)


def _rest(table: np.ndarray) -> np.ndarray:
    """For each step, the length of every vector over the dimensions that are still to come."""
    squares = np.add.reduceat(table * table, np.arange(0, len(table), STEP), axis=0)
    rest = np.cumsum(squares[::-1], axis=0)[::-1]
    return np.sqrt(np.vstack([rest[1:], np.zeros(table.shape[1])]))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, smaller ids first among equals."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def _search_large(k: int, block: int, ids: np.ndarray, table: np.ndarray, queries: np.ndarray, wanted: np.ndarray,
                  whole: type) -> Iterator[tuple[np.ndarray, ...]]:
    """The search for components whose products floating point can't hold exactly: in whole numbers, without bounds."""
    table, wanted = (np.vectorize(int, otypes=[whole])(x) for x in (table, wanted))
    for q, query_id in enumerate(queries.tolist()):
        alive = np.flatnonzero(ids != query_id)
        scores = np.clip(wanted[:, q] @ table[:, alive], -LARGEST, LARGEST).astype(np.int64)
        best = _best(ids[alive], scores, k)
        yield np.full(len(best), block + q), np.full(len(best), query_id), ids[alive[best]], scores[best]


def _search(k: int):
    schema = pa.schema([("query_row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[tuple[int, int], float] = {}  # the k-th best score of each query so far
        for batch in batches:
            for block, n, ids, parts, query_n, query_ids, query_parts in zip(*(c.to_pylist() for c in batch.columns)):
                ids, table = _unpack(n, ids, parts)
                queries, wanted = _unpack(query_n, query_ids, query_parts)
                size = max(len(table), len(wanted))
                table, wanted = (np.pad(x, ((0, size - len(x)), (0, 0))) for x in (table, wanted))
                bound = size * float(np.abs(table).max()) * float(np.abs(wanted).max())
                if bound >= 2.0**53:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*_search_large(
                        k, block, ids, table, queries, wanted, np.int64 if bound < 2.0**62 else object))], schema=schema)
                    continue
                rest, query_rest = _rest(table), _rest(wanted)
                found = []
                for q, query_id in enumerate(queries.tolist()):
                    floor = floors.get((block, q), -np.inf)
                    alive = np.flatnonzero(ids != query_id)
                    scores = np.zeros(len(alive))
                    for step, begin in enumerate(range(0, size, STEP)):
                        dims = table[begin:begin + STEP]
                        scores = scores + wanted[begin:begin + STEP, q] @ (dims[:, alive])
                        stays = scores + rest[step, alive] * query_rest[step, q] * (1 + 1e-9) + 1e-3 >= floor
                        if not stays.all():
                            alive, scores = alive[stays], scores[stays]
                    best = _best(ids[alive], scores, k)
                    if len(best) == k:
                        floors[block, q] = max(floor, scores[best[-1]])
                    found.append((np.full(len(best), block + q), np.full(len(best), query_id), ids[alive[best]], scores[best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column), pa.int64()) for column in zip(*found)], schema=schema)

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly.

    `vectors` has vec_id and embedding; other columns are ignored. Components
    become the integers floor(scale * x), so scores are exact, of components of any size;
    scores that a long can't hold are cut to its range. Queries are the
    rows where `is_query` holds; candidates are all rows with another vec_id.
    Vectors that are NULL or hold NULL or non-finite components, and rows without
    vec_id, take no part. Shorter vectors count as if zeros followed.

    Rows that repeat both vec_id and embedding count once, as query and as
    candidate. Different vectors under one vec_id are candidates of their own, and
    each of them that is a query has its own ranks from 1.

    Returns query_id, rank (from 1), vec_id and score; equal scores are ranked by
    vec_id. A query has fewer rows if there are fewer candidates.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    columns = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")]
    # A block of queries has the number of its first one, so that each query has a number.
    queries = saved(rows.where(is_query).select(*columns).distinct().mapInArrow(_pack(QUERY_ROWS, scale), _BLOCK)
                    .withColumn("query_block", F.monotonically_increasing_id() * QUERY_ROWS), "query-blocks")
    blocks = saved(rows.select(*columns).distinct().mapInArrow(_pack(BLOCK_ROWS, scale), _BLOCK), "vector-blocks")

    # Every block of candidates meets every block of queries. Both are stored, so that Spark knows their size: it
    # sends the queries to all tasks if they are few, and otherwise pairs parts of both sides, each read where it is needed.
    pairs = blocks.crossJoin(queries.select("query_block", F.col("n").alias("query_n"), F.col("ids").alias("query_ids"),
                                            F.col("parts").alias("query_parts")))
    found = pairs.select("query_block", "n", "ids", "parts", "query_n", "query_ids", "query_parts").mapInArrow(
        _search(k), "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_to_every_hundredth(vectors: DataFrame) -> DataFrame:
    """The 10 nearest vectors of each vector whose id is divisible by 100."""
    return nearest(vectors, F.col("vec_id") % 100 == 0)

"""Near duplicates: an exact Jaccard join over word n-grams with adaptive prefixes.

A document is the set of its n-grams (shingles), as hashes in sorted order. Two
sets of a given similarity share many members, so their first members overlap
too: with a longer prefix, more of its members must be shared. Each document's
prefix is made longer, from the estimated cost of its candidates, until it must
share more members than the prefix has expensive ones (those of many documents).
Candidates then come from the cheap members alone, however common a passage is.

Documents that might be linked form clusters. A large cluster is cut into strips
by the size of the sets, as near copies have similar sizes, and strips into
blocks: pairs that share enough of their prefixes are verified on whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.arrow_text import ASCII_LOWER, mix, range_hashes, ragged, row_blocks, sorted_groups, utf8, words
from podium.llm.graph import components
from podium.llm.rows import possible_rows, row_key, rows_with_keys
from podium.llm.scratch import saved

#: A shingle in the prefixes of so many different sets is expensive as a source of candidates.
EXPENSIVE = 4

#: Documents in a block of a cluster; a task compares two blocks at most.
BLOCK_ROWS = 4000

#: A strip of a large cluster is so many times as wide as the greatest distance in size between near copies.
STRIP_WIDTH = 4

_PLACES = np.random.default_rng(3).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class Similarity:
    """Documents are near copies if percent / 100 of the union of their sets is shared."""

    words: int = 5
    percent: int = 80

    # In each of these, n is the size of a set; they work on numbers and on columns alike.
    def spare(self, n):
        """How many members a set can have that a near copy lacks."""
        return n * (100 - self.percent) // 100

    def most_extra(self, n):
        """How many more prefix members a set may choose to require."""
        return 1 + n * self.percent * (100 - self.percent) // 20_000

    def prefix(self, n):
        """Members in the longest prefix: enough for what any near copy may choose to require."""
        return np.minimum(n, self.spare(n) + 1 + n * (100 - self.percent) // 200)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The set of word n-grams of each text, as sorted 64-bit hashes.

    Long n-grams come first: the six highest bits hold how far an n-gram is from
    63 bytes. Texts share long ones by copying, short ones also by chance, so
    prefixes of long ones have few needless candidates.

    A text with fewer words than `size` has its whole word sequence as its only
    member, and one without words has none.
    """
    data = ASCII_LOWER[data]
    starts, ends, before = words(data, offsets)
    hashes = range_hashes(data, starts, ends)
    counts = np.diff(before)
    end = np.repeat(before[1:], counts)
    place = np.arange(len(starts))
    total = np.repeat(np.where(counts < size, counts, 0), counts).astype(np.uint64)
    hashes = np.concatenate([hashes, np.zeros(size, np.uint64)])
    lengths = np.concatenate([ends - starts, np.zeros(size, np.int64)])
    length = np.zeros(len(place), np.int64)
    for k in range(size):
        inside = place + k < end
        total = total + np.where(inside, hashes[k:k + len(place)] * _PLACES[k], np.uint64(0))
        length += np.where(inside, lengths[k:k + len(place)], 0)
    total = mix(total) >> np.uint64(6) | (63 - np.minimum(length, 63)).astype(np.uint64) << np.uint64(58)
    return [np.unique(total[a:b if b - a < size else b - size + 1][:1 if b - a < size else None])
            for a, b in zip(before[:-1].tolist(), before[1:].tolist())]


def _sets(similarity: Similarity):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in row_blocks(offsets):
                found = shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], similarity.words)
                n = np.array([len(members) for members in found], np.int64)
                prefixes = [members[:size] for members, size in zip(found, similarity.prefix(n).tolist())]
                bounds = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(n), pa.array([_set_id(members) for members in found], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64)))],
                    names=["doc_id", "n", "set_id", "prefix"])

    return sets


def _set_id(members: np.ndarray) -> int | None:
    """One 64-bit number for a whole set; an empty set has none."""
    if not len(members):
        return None
    spread = mix(members ^ np.uint64(0x5851F42D4C957F2D))
    return int(mix(np.array([spread.sum(dtype=np.uint64) + np.uint64(len(members))], np.uint64)).view(np.int64)[0])


_MEMBERS = pa.schema([("key", pa.int64()), ("set_id", pa.int64()), ("tag", pa.int64())])


def _spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefix members as rows (key, set_id, tag), to be counted by key.

    The tag holds the place in the prefix and the size of the set. A member that
    is expensive within the batch alone is so everywhere. It is counted by one
    row for the batch (tag -1, set_id the count), and its other rows get a key of
    their own and a negative tag, so that they spread over all tasks.
    """
    for batch in batches:
        lists = batch.column(2)
        members = lists.flatten().to_numpy().view(np.uint64)
        sizes = np.diff(lists.offsets.to_numpy())
        sets = np.repeat(batch.column(0).to_numpy(), sizes)
        places = ragged(np.zeros(len(sizes), np.int64), sizes)
        tags = places + (np.repeat(batch.column(1).to_numpy(), sizes) << 24)
        order = np.lexsort((sets, members))
        members, sets, tags = members[order], sets[order], tags[order]
        first = np.ones(len(members), bool)  # copies of a set in the batch count once
        first[1:] = (members[1:] != members[:-1]) | (sets[1:] != sets[:-1])
        members, sets, tags = members[first], sets[first], tags[first]
        values, which, counts = np.unique(members, return_inverse=True, return_counts=True)
        hot = counts[which] >= EXPENSIVE
        keys = np.where(hot, members ^ mix(sets.view(np.uint64)), members).view(np.int64)
        many = counts >= EXPENSIVE
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in (
            (keys, values[many].view(np.int64)), (sets, counts[many]),
            (np.where(hot, -2 - tags, tags), np.full(many.sum(), -1)))], schema=_MEMBERS)


_REPEATED = pa.schema([("set_id", pa.int64()), ("n", pa.int64()), ("place", pa.int64()), ("member", pa.int64()), ("expensive", pa.bool_())])


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members that more than one set has in its prefix, from rows sorted by key and set_id."""
    kept = None  # rows of the last key, whose other rows may follow
    hot_key = None

    def rows(keys, sets, tags, expensive):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (sets, tags >> 24, tags & 0xFFFFFF, keys, expensive)], schema=_REPEATED)

    def count(keys, sets, tags, final):
        nonlocal kept, hot_key
        size = len(keys)
        if not size:
            return
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(begins, size))
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])]) & (tags >= 0)
        totals = np.add.reduceat(np.where(tags == -1, sets, new), begins)
        if hot_key is not None and keys[0] == hot_key:
            totals[0] = EXPENSIVE
        if not final:
            if totals[-1] >= EXPENSIVE:
                hot_key, kept = keys[-1], None
            else:
                kept = tuple(x[begins[-1]:] for x in (keys, sets, tags))
                totals[-1] = 0
        total = np.repeat(totals, sizes)
        stays = new & (total > 1)
        if stays.any():
            yield rows(keys[stays], sets[stays], tags[stays], total[stays] >= EXPENSIVE)

    for batch in batches:
        keys, sets, tags = (column.to_numpy() for column in batch.columns)
        known = tags < -1  # expensive already; the key gives the member back
        if known.any():
            members = (keys[known].view(np.uint64) ^ mix(sets[known].view(np.uint64))).view(np.int64)
            yield rows(members, sets[known], -2 - tags[known], np.ones(known.sum(), bool))
        keys, sets, tags = keys[~known], sets[~known], tags[~known]
        if kept is not None:
            keys, sets, tags = (np.concatenate(pair) for pair in zip(kept, (keys, sets, tags)))
            kept = None
        yield from count(keys, sets, tags, False)
    if kept is not None:
        yield from count(*kept, True)


def _candidates(sets: DataFrame, similarity: Similarity) -> tuple[DataFrame, DataFrame]:
    """For sets with candidates: how many prefix members must be shared, and edges between possible near copies."""
    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = sets.where("n > 0").select("set_id", "n", "prefix").mapInArrow(_spread, "key long, set_id long, tag long")
    repeated = (members.repartition(partitions, "key").sortWithinPartitions("key", "set_id")
                .mapInArrow(_repeated, "set_id long, n long, place long, member long, expensive boolean"))

    def whole(expression: str) -> Column:
        return F.expr(expression.format(p=similarity.percent, rest=100 - similarity.percent))

    chosen = repeated.groupBy("set_id").agg(F.max("n").alias("n"), F.array_sort(F.collect_set(
        F.struct("place", "member", "expensive"))).alias("members"))
    chosen = chosen.withColumn("spare", whole("n * {rest} div 100")).withColumn("most", whole("1 + n * {p} * {rest} div 20000"))

    def length(matches: Column) -> Column:
        """The prefix that leaves so many cheap matches: every expensive member inside makes it longer by one."""
        return F.aggregate(F.filter("members", lambda m: m["expensive"]), F.col("spare") + matches,
                           lambda size, m: F.when(m["place"] < size, size + 1).otherwise(size))

    # More matches mean fewer candidates by chance; sets with many expensive members make do with one.
    chosen = chosen.withColumn("matches", F.expr("1 + most div 2"))
    chosen = chosen.withColumn("matches", F.when(length(F.col("matches")) - F.col("spare") <= F.col("most"), F.col("matches"))
                               .otherwise(F.lit(1).cast("long")))
    chosen = chosen.withColumn("length", length(F.col("matches")))
    # Sets that are expensive all over, such as a large group of near copies, use all they have.
    chosen = chosen.withColumn("dense", F.col("length") - F.col("spare") > F.col("most"))
    chosen = saved(chosen.select(
        "set_id", "n", "matches", F.least(F.col("length") - F.col("spare"), "most").alias("required"),
        F.transform(F.filter("members", lambda m: ~m["expensive"] & (F.col("dense") | (m["place"] < F.col("length")))),
                    lambda m: m["member"]).alias("cheap"),
        F.transform(F.filter("members", lambda m: m["expensive"] & F.col("dense") & (m["place"] <= F.col("spare"))),
                    lambda m: m["member"]).alias("dense")), "prefixes")

    # A cheap member has few sets, so their pairs are few; a pair needs as many matches as the less demanding set.
    # Sets are in order of size: a set can't be a near copy of a much larger one.
    sharing = (chosen.select("n", "set_id", "matches", F.explode("cheap").alias("member")).groupBy("member")
               .agg(F.sort_array(F.collect_set(F.struct("n", "set_id", "matches"))).alias("s")).where(F.size("s") > 1))
    pairs = F.flatten(F.transform("s", lambda x, i: F.transform(
        F.filter(F.slice("s", i + 2, F.size("s")), lambda y: x["n"] * 100 >= y["n"] * similarity.percent), lambda y: F.struct(
            F.least(x["set_id"], y["set_id"]).alias("a"), F.greatest(x["set_id"], y["set_id"]).alias("b"),
            F.least(x["matches"], y["matches"]).alias("needed")))))
    pairs = (sharing.select(F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.max("p.needed").alias("needed"), F.count("*").alias("n"))
             .where("n >= needed").select("a", "b"))

    used = chosen.select("set_id", F.explode("dense").alias("member"))
    # A table of its own, so that Spark can split a member that very many sets share.
    first = saved(used.groupBy("member").agg(F.min("set_id").alias("first")), "first-sets")
    near_first = used.join(first, "member").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    return chosen.select("set_id", "required"), pairs.unionByName(near_first)


def link_sets(sets: list[np.ndarray], required: np.ndarray, copies: np.ndarray, sides: np.ndarray, guests: np.ndarray,
              similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Root and number of linked documents of each set, from all pairs of sets that differ in side.

    Sides are -1 or 1 between two blocks; within one block all are 0, and all pairs count. Pairs of two guests never do.
    """
    n = np.array([len(members) for members in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(n) - n
    lengths = np.minimum(n, similarity.spare(n) + required)
    prefix_codes = codes[ragged(starts, lengths)]
    prefix_starts = np.cumsum(lengths) - lengths
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    crossing = sides.any()
    inside = np.zeros(int(codes.max()) + 1, bool)
    for i in range(len(sets) - 1):
        mine = prefix_codes[prefix_starts[i]:prefix_starts[i] + lengths[i]]
        inside[mine] = True
        begin = prefix_starts[i + 1]
        shared = np.add.reduceat(inside[prefix_codes[begin:]], prefix_starts[i + 1:] - begin, dtype=np.int64)
        inside[mine] = False
        near = shared >= np.minimum(required[i], required[i + 1:])
        if crossing:
            near &= sides[i + 1:] != sides[i]
        if guests[i]:
            near &= ~guests[i + 1:]
        near = np.flatnonzero(near) + i + 1
        if not len(near):
            continue
        mine = codes[starts[i]:starts[i] + n[i]]
        inside[mine] = True
        common = np.add.reduceat(inside[codes[ragged(starts[near], n[near])]], np.cumsum(n[near]) - n[near], dtype=np.int64)
        inside[mine] = False
        near = near[100 * common >= similarity.percent * (n[i] + n[near] - common)]
        if len(near):
            links[i] += copies[near].sum()
            links[near] += copies[i]
            joined = np.unique(np.append(root[near], root[i]))
            root[np.isin(root, joined)] = joined[0]
    return root, links


_LINKS = pa.schema([("set_id", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])


def _link(similarity: Similarity):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["cluster", "strip", "left", "right"]):
            ids, first = np.unique(group.column("set_id").to_numpy(), return_index=True)
            sets = [np.frombuffer(group.column("members")[i].as_py(), np.uint64) for i in first.tolist()]
            root, links = link_sets(sets, *(group.column(name).to_numpy()[first] for name in ("required", "copies", "side", "guest")), similarity)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(links)], schema=_LINKS)

    return link


_PLACES_TYPE = "array<struct<strip: long, guest: boolean, blocks: long>>"


def _places(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Where each set is compared: set_id and places, an array of (strip, guest, blocks).

    `rows` has set_id, n and cluster. A cluster of one block is one strip. In a
    larger one, a set has a strip by the logarithm of its size. If near copies
    may lie in the strip below, it is a guest there, too, so that each pair that
    can be near copies meets in one strip.
    """
    farthest = math.log(100 / min(similarity.percent, 99))
    sizes = rows.groupBy("cluster").agg((F.count("*") > BLOCK_ROWS).alias("large"))
    at = F.log("n") / (STRIP_WIDTH * farthest)
    own = F.floor(at)
    strips = F.when(~F.col("large"), F.array(F.struct(F.lit(0).cast("long").alias("strip"), F.lit(False).alias("guest"))))
    strips = strips.otherwise(F.filter(F.array(F.struct(own.alias("strip"), F.lit(False).alias("guest")), F.when(
        at - own < 1 / STRIP_WIDTH + 1e-6, F.struct((own - 1).alias("strip"), F.lit(True).alias("guest")))), lambda x: x.isNotNull()))
    placed = rows.join(sizes, "cluster").select("set_id", "cluster", F.inline(strips))
    blocks = placed.groupBy("cluster", "strip").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    return placed.join(blocks, ["cluster", "strip"]).groupBy("set_id").agg(
        F.collect_list(F.struct("strip", "guest", "blocks")).cast(_PLACES_TYPE).alias("places"))


def _members(similarity: Similarity):
    """Whole sets of the texts that represent them, with what else is known of each."""
    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(5))
            wanted = batch.column(0).to_numpy()
            for a, b in row_blocks(offsets):
                found = shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], similarity.words)
                right = [i for i, one in enumerate(found) if _set_id(one) == wanted[a + i]]
                rows = pa.array([a + i for i in right], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(column.take(rows) for column in batch.columns[:5]),
                     pa.array([found[i].tobytes() for i in right], pa.binary())],
                    names=["set_id", "copies", "required", "cluster", "places", "members"])

    return members


def near_copies(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The group of near copies that each document belongs to.

    `docs` has doc_id (an integer) and text; other columns are ignored. Words are
    runs of anything but white space, compared with A-Z in lower case. Returns
    one row per row of docs: doc_id, n_shingles (size of its set), component_id
    (the smallest doc_id that can be reached by links, its own included) and
    n_links (other documents it is linked with). Documents without words (NULL
    text, too) are linked with nothing. Rows that repeat a doc_id count as
    documents of their own; a row without doc_id belongs to its group, but never
    names it.
    """
    return _grouped(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), similarity)


def _grouped(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """What `near_copies` returns, for a doc_id of any type that has an order."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sets = saved(texts.mapInArrow(_sets(similarity), f"doc_id {id_type}, n long, set_id long, prefix array<long>"), "sets")
    required, edges = _candidates(sets, similarity)
    clusters = components(edges)

    same = saved(sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.count("*").alias("copies")), "same")
    clustered = saved(clusters.join(same, F.col("node") == F.col("set_id")).join(required, "set_id").select(
        "set_id", "doc_id", "n", "copies", "required", F.col("root").alias("cluster")), "clustered")

    wanted = saved(clustered.join(_places(clustered, similarity), "set_id").withColumnRenamed("doc_id", "_id"), "wanted")
    whole = (possible_rows(texts, wanted.select("_id")).join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")))
             .select("set_id", "copies", "required", "cluster", "places", "text")
             .mapInArrow(_members(similarity), f"set_id long, copies long, required long, cluster long, places {_PLACES_TYPE}, members binary"))
    # A strip of several blocks is compared by pairs of blocks; a set goes wherever its block does.
    placed = (whole.select("*", F.inline("places")).withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("cluster", "strip", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                      F.signum(F.col("block") - F.col("other")).cast("long").alias("side"), "guest", "set_id", "copies", "required", "members"))
    keys = ["cluster", "strip", "left", "right"]
    linked = saved(placed.repartition(partitions, *keys).sortWithinPartitions(*keys)
                   .mapInArrow(_link(similarity), "set_id long, root long, links long"), "links")
    groups = components(linked.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("set_id").agg(F.sum("links").alias("links"))

    named = (same.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").join(links, "set_id", "left")
             .select("set_id", "doc_id", "copies", F.coalesce("root", "set_id").alias("root"), F.coalesce("links", F.lit(0)).alias("links")))
    named = saved(named, "named")
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "root").select("set_id", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return sets.join(named, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """docs with one document of each group of near copies: the one with the smallest doc_id.

    A row without doc_id stays for its group only if no other row has one. Rows
    without words have no near copies, so all of them stay.
    """
    text = F.col("text").cast("string")
    key = row_key(F.sha2(text, 256))
    has_words = F.coalesce(text.rlike(r"[^ \t-\r]"), F.lit(False))
    worded = docs.where(has_words)
    groups = _grouped(worded.select(key.alias("doc_id"), text.alias("text")), similarity)
    return rows_with_keys(worded, key, groups.select(F.col("component_id").alias("key"))).unionByName(docs.where(~has_words))

"""Whole Arrow columns of text as numpy arrays: bytes, words and word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Lower case of A-Z; every other byte stands for itself.
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: About so many bytes of text are worked on at once, which bounds memory.
BLOCK_BYTES = 1 << 20

#: Hashes are two polynomials, each with a root and byte values of its own, modulo this prime.
_PRIME = (1 << 31) - 1
_ROOTS = 1_526_341_483, 903_460_591
_BYTE_CODES = np.random.default_rng(20).integers(1, _PRIME, (2, 256), dtype=np.uint64)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each row starts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about `size` bytes each; one row can be longer."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the number of words before it.

    A word is a longest run of bytes that are not white space, within one row.
    """
    solid = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACE[data], out=solid[:-1])
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    rows = offsets[:-1]
    begins[rows] = solid[rows]
    ends = solid[:-1] & ~(solid[1:] & ~begins[1:])
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def _powers_of(root: int, size: int) -> np.ndarray:
    """The first powers of root modulo the prime; tables for blocks of usual size are kept."""
    table = _powers.get(root, np.ones(1, np.uint64))
    while len(table) < size:
        table = np.concatenate([table, table * np.uint64(pow(root, len(table), _PRIME)) % np.uint64(_PRIME)])
    if size <= 4 * BLOCK_BYTES:
        _powers[root] = table
    return table


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes; equal ranges get equal hashes.

    Running sums of a polynomial over all bytes give each range's hash as one
    difference, so no loop visits single ranges. Modulo a prime, no pattern of letters
    makes different texts alike, as it would modulo a power of two.
    """
    prime, found = np.uint64(_PRIME), []
    for root, codes in zip(_ROOTS, _BYTE_CODES):
        terms = codes[data] * _powers_of(root, len(data) + 1)[:len(data)]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((terms & prime) + (terms >> np.uint64(31)), out=sums[1:])  # each term has 32 bits now, and the same remainder
        inverse = _powers_of(pow(root, -1, _PRIME), len(data) + 1)
        found.append((sums[ends] - sums[starts]) % prime * inverse[starts] % prime)
    return mix((found[0] << np.uint64(32) | found[1]) + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Each run of rows with equal keys, as one table, from batches sorted by those keys."""
    kept: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for values in columns:
            change[1:] |= values[1:] != values[:-1]
        first = tuple(values[0] for values in columns)
        change[0] = last is not None and first != last
        cuts = np.flatnonzero(change)
        begin = 0
        for cut in cuts:
            if cut > begin:
                kept.append(batch.slice(begin, cut - begin))
            yield pa.Table.from_batches(kept)
            kept, begin = [], int(cut)
        kept.append(batch.slice(begin))
        last = tuple(values[-1] for values in columns)
    if kept:
        yield pa.Table.from_batches(kept)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of many ranges, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)

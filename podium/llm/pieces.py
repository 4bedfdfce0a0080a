"""SentencePiece encoding and decoding with merge-type vocabularies.

Encoding keeps an agenda of adjacent symbol pairs by score: the best pair is
merged, and the pairs this creates join the agenda, until no pair is a piece.
Merges never cross places where no piece of the vocabulary continues, so texts
are cut there, and each different part is merged once and remembered. Many parts
run their agendas side by side, as rows of one array. New parts of each Arrow
batch are checked against the sentencepiece library.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrow_text import ragged, range_hashes, row_blocks, utf8

#: Parts remembered by one Python worker; when full, it starts anew.
REMEMBERED = 1_000_000

#: Symbols up to which parts share an array; longer ones have an agenda of their own.
SHARED_WIDTH = 32

_NEVER = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes like the library does, for a vocabulary of merged pieces."""

    def __init__(self, model_file: str) -> None:
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.ids = {model.id_to_piece(i).replace("\u2581", " "): i for i in range(size)
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if model.normalize(" a  \n\ufb01") != "\u2581\u2581a\u2581\u2581\n\ufb01" or not model.is_byte(self.bytes[0]):
            raise ValueError("the model must keep texts as they are, add a leading space and fall back to bytes")

        # A piece's rank says when its pair is merged: the best score first.
        by_rank = sorted(self.ids, key=lambda piece: -model.get_score(self.ids[piece]))
        self.ranks = {piece: rank for rank, piece in enumerate(by_rank)}
        self.id_of_rank = np.array([self.ids[piece] for piece in by_rank], np.int64)
        pairs = {(self.ids[piece[:cut]] << 32) + self.ids[piece[cut:]]: rank
                 for rank, piece in enumerate(by_rank) for cut in range(1, len(piece))
                 if piece[:cut] in self.ids and piece[cut:] in self.ids}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int32)

        self.id_of_char = np.full(0x110000, -1, np.int64)
        self.continues = np.zeros((256, 256), bool)  # some piece has these two bytes next to each other
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.id_of_char[ord(piece)] = i
            data = np.frombuffer(piece.encode(), np.uint8)
            self.continues[data[:-1], data[1:]] = True
        self.continues[:, 0x80:0xC0] = True  # the rest of a character
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of known parts, sorted
        self.known_starts = np.zeros(0, np.int64)
        self.known_sizes = np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], _NEVER)

    def merge_rows(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge many parts at once; yields row numbers and their final symbols, padded with -1."""
        rows = np.arange(len(symbols))
        ranks = self._pair_rank(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            if not ranks.shape[1]:
                yield rows, symbols
                return
            best = ranks.argmin(1)  # the leftmost of equals
            every = np.arange(len(rows))
            rank = ranks[every, best]
            done = rank == _NEVER
            if done.any():
                yield rows[done], symbols[done]
                rows, symbols, ranks, best, rank = (x[~done] for x in (rows, symbols, ranks, best, rank))
                every = np.arange(len(rows))
                if not len(rows):
                    return
            symbols[every, best] = self.id_of_rank[rank]
            stays = np.ones(symbols.shape, bool)
            stays[every, best + 1] = False
            symbols = symbols[stays].reshape(len(rows), -1)
            stays = np.ones(ranks.shape, bool)
            stays[every, best] = False
            ranks = ranks[stays].reshape(len(rows), -1)
            for shift in (-1, 0):  # the pairs that end and begin with the new symbol
                left = best + shift
                near = (left >= 0) & (left < ranks.shape[1])
                at, left = every[near], left[near]
                ranks[at, left] = self._pair_rank(symbols[at, left], symbols[at, left + 1])

    def merge_one(self, part: str) -> list[int]:
        """Merge one part of any length and any characters."""
        ranks, symbols, size = self.ranks, list(part), len(part)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(ranks[pair], i, pair) for i in range(size - 1) if (pair := part[i:i + 2]) in ranks]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= size or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < size and (joined := symbols[left] + symbols[right]) in ranks:
                    heapq.heappush(agenda, (ranks[joined], left, joined))
        return [i for symbol in symbols if symbol for i in (
            [self.ids[symbol]] if symbol in self.ids else [self.bytes[b] for b in symbol.encode()])]

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts that lie one after the other in data, and how many each has."""
        text = data.tobytes().decode()
        begins = np.cumsum(sizes) - sizes
        chars = np.add.reduceat((data & 0xC0) != 0x80, begins, dtype=np.int64)
        first = np.cumsum(chars) - chars
        symbols = self.id_of_char[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        plain = (np.minimum.reduceat(symbols, first) >= 0) & (chars <= SHARED_WIDTH)

        counts = np.zeros(len(sizes), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        width = 1
        while width <= SHARED_WIDTH:
            rows = np.flatnonzero(plain & (chars <= width) & (chars > width // 2))
            if len(rows):
                table = np.full((len(rows), width), -1, np.int64)
                table[np.arange(width) < chars[rows, None]] = symbols[ragged(first[rows], chars[rows])]
                for at, merged in self.merge_rows(table):
                    real = merged >= 0
                    counts[rows[at]] = real.sum(1)
                    found.append((rows[at], merged[real]))
            width *= 2
        for row in np.flatnonzero(~plain):
            ids = self.merge_one(text[first[row]:first[row] + chars[row]])
            counts[row] = len(ids)
            found.append((np.array([row]), np.array(ids, np.int64)))
        starts = np.cumsum(counts) - counts
        ids = np.zeros(int(counts.sum()), np.int32)
        for rows, values in found:
            ids[ragged(starts[rows], counts[rows])] = values
        self._check(text, first, chars, ids, counts)
        return ids, counts

    def _check(self, text: str, first: np.ndarray, chars: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Compare with the library, which reads the parts with line feeds between them.

        No merge crosses a line feed, so the library's ids are those of the parts.
        """
        if self.continues[10].any(where=np.arange(256) < 0x80) or self.continues[:, 10].any():
            return
        feed = self.bytes[10]
        parts = [text[a:b] for a, b in zip(first.tolist(), (first + chars).tolist())]
        told = np.array(self.library.encode("\n" + "\n".join(parts)), np.int32)[1:]
        ends = np.cumsum(counts)
        ours = np.insert(ids, ends - counts, feed)
        if not np.array_equal(told, ours):
            raise ValueError("agenda and sentencepiece library disagree")

    def encode_blocks(self, column: pa.Array, end: bool = True) -> Iterator[tuple[int, int, pa.ListArray]]:
        """Token ids of each text of an Arrow column, some rows at a time; NULL is the empty text."""
        data, offsets = utf8(pc.replace_substring(pc.fill_null(column, ""), "\u2581", " "))
        for a, b in row_blocks(offsets):
            yield a, b, self._encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], end)

    def encode(self, column: pa.Array, end: bool = True) -> pa.ListArray:
        """Token ids of all texts of an Arrow column."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(ids for _, _, ids in self.encode_blocks(column, end))])

    def _encode(self, data: np.ndarray, offsets: np.ndarray, end: bool) -> pa.ListArray:
        full = offsets[1:] > offsets[:-1]
        data = np.insert(data, offsets[:-1][full], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.continues[data[:-1], data[1:]]
        cut[offsets[:-1][full]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = self._learn(hashes, data, starts[first], (ends - starts)[first])
        begins, sizes = self.known_starts[at][which], self.known_sizes[at][which]
        ids = self.known_ids[ragged(begins, sizes)]
        before = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
        if end:
            ids = np.insert(ids, before[1:], self.library.eos_id())
            before = before + np.arange(len(before))
        return pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(ids, pa.int32()))

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Places of all these parts among the known ones, after merging the new ones."""
        if len(self.known) + len(hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            ids, counts = self.merge(data[ragged(starts[new], sizes[new])], sizes[new])
            self.known = np.insert(self.known, at[new], hashes[new])
            self.known_starts = np.insert(self.known_starts, at[new], len(self.known_ids) + np.cumsum(counts) - counts)
            self.known_sizes = np.insert(self.known_sizes, at[new], counts)
            self.known_ids = np.concatenate([self.known_ids, ids])
            at = np.searchsorted(self.known, hashes)
        return at


@functools.lru_cache(maxsize=2)
def _encoder(name: str) -> PieceEncoder:
    return PieceEncoder(SparkFiles.get(name))


def encode_texts(docs: DataFrame, model_file: str, end: bool = True, decode: bool = False) -> DataFrame:
    """doc_id and ids, the token ids of each whole text, as the library gives them.

    `docs` has doc_id and text; other columns are ignored and every row counts.
    NULL reads as the empty text, which has the end id only (or, with end=False,
    no ids). Control strings inside texts are ordinary characters. With `decode`
    there is a third column, decoded: the text that the library makes of the ids.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for a, b, ids in encoder.encode_blocks(batch.column(1), end):
                columns = {"doc_id": batch.column(0).slice(a, b - a), "ids": ids}
                if decode:
                    columns["decoded"] = pa.array(encoder.library.decode(ids.to_pylist()), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>" + ", decoded string" * decode)


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every text; doc_id, n_tokens, ids_sha256 and decoded_sha256.

    ids_sha256 is over the decimal ids joined by one space. Equal digests show
    that two runs, or two versions of a corpus, tokenize alike.
    """
    return encode_texts(docs, model_file, decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

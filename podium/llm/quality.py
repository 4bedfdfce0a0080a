"""A quality classifier: a small convolutional network over bytes, in numpy.

Learned filters slide over every byte of a text. Each filter's strongest answer
is taken in overlapping chunks that cover the whole text; the strongest and the
mean answer over all chunks are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.arrow_text import row_blocks, utf8
from podium.llm.labelled import is_held_out, labelled_sample

#: Bytes in half a chunk: a chunk is two neighbouring halves, so chunks overlap by one half.
HALF_CHUNK = 128

#: Labelled documents of each class that the network is fitted on.
SAMPLE_ROWS = 1000


class ByteNetwork:
    """Byte embeddings, one layer of filters, max pooling and a logistic output."""

    def __init__(self, filters: int = 16, width: int = 6, dims: int = 8, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.width = width
        self.embedding = random.normal(0, 0.5, (256, dims)).astype(np.float32)
        self.filters = random.normal(0, 1 / np.sqrt(width * dims), (width, dims, filters)).astype(np.float32)
        self.bias = np.zeros(filters, np.float32)
        self.weights = np.zeros(2 * filters, np.float32)
        self.offset = np.zeros(1, np.float32)

    def _halves(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts laid out in half chunks, filled up with zero bytes, and where each text starts."""
        sizes = np.diff(offsets)
        halves = -(-(sizes + self.width) // HALF_CHUNK)
        firsts = np.concatenate([[0], np.cumsum(halves)])
        laid = np.zeros(int(firsts[-1]) * HALF_CHUNK + self.width, np.uint8)
        shift = np.repeat(firsts[:-1] * HALF_CHUNK - offsets[:-1], sizes)
        laid[np.arange(len(data)) + shift] = data
        return laid, firsts

    def _answers(self, laid: np.ndarray) -> np.ndarray:
        """Every filter's answer at every byte, without bias."""
        vectors = self.embedding[laid]
        size = len(laid) - self.width
        total = vectors[:size] @ self.filters[0]
        for k in range(1, self.width):
            total += vectors[k:k + size] @ self.filters[k]
        return total.reshape(-1, HALF_CHUNK, total.shape[1])

    def _strongest(self, laid: np.ndarray) -> np.ndarray:
        """Every filter's strongest answer in each half chunk, without bias.

        One product gives the answers at four neighbouring bytes, from a window
        that covers all four.
        """
        width, dims, size = self.filters.shape
        window = np.zeros((width + 3, dims, 4, size), np.float32)
        for k in range(4):
            window[k:k + width, :, k] = self.filters
        vectors = np.take(self.embedding, laid, axis=0)
        rows = np.lib.stride_tricks.as_strided(
            vectors, ((len(laid) - width) // 4, (width + 3) * dims), (4 * vectors.strides[0], vectors.strides[1]))
        answers = np.ascontiguousarray(rows) @ window.reshape(len(window) * dims, 4 * size)
        return answers.reshape(-1, HALF_CHUNK // 4, 4 * size).max(1).reshape(-1, 4, size).max(1)

    @staticmethod
    def _pool(halves: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chunks from neighbouring halves of a text; the last half of a text stands alone."""
        after = np.arange(1, len(halves) + 1)
        after[firsts[1:] - 1] -= 1
        return np.maximum(halves, halves[after]), after

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        laid, firsts = self._halves(data, offsets)
        parts = []
        for begin in range(0, int(firsts[-1]), 512):
            end = min(begin + 512, int(firsts[-1]))
            parts.append(self._strongest(laid[begin * HALF_CHUNK:end * HALF_CHUNK + self.width]))
        halves = np.maximum(np.concatenate(parts) + self.bias, 0)
        chunks, _ = self._pool(halves, firsts)
        top = np.maximum.reduceat(chunks, firsts[:-1])
        mean = np.add.reduceat(chunks, firsts[:-1]) / np.diff(firsts)[:, None]
        return 1 / (1 + np.exp(-(np.hstack([top, mean]) @ self.weights + self.offset[0]).astype(np.float64)))

    def _gradients(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
        laid, firsts = self._halves(data, offsets)
        answers = self._answers(laid)
        best = answers.argmax(1)
        raw = np.take_along_axis(answers, best[:, None], 1)[:, 0] + self.bias
        halves = np.maximum(raw, 0)
        chunks, after = self._pool(halves, firsts)
        n = np.diff(firsts)
        top, mean = np.maximum.reduceat(chunks, firsts[:-1]), np.add.reduceat(chunks, firsts[:-1]) / n[:, None]
        features = np.hstack([top, mean])
        score = 1 / (1 + np.exp(-(features @ self.weights + self.offset[0])))
        error = ((score - labels) * costs).astype(np.float32)

        size = chunks.shape[1]
        text = np.repeat(np.arange(len(n)), n)
        to_chunks = (error / n)[text, None] * self.weights[size:] + np.where(
            chunks == top[text], error[text, None] * self.weights[:size], 0)
        second = halves[after] > halves
        to_halves = np.where(second, 0, to_chunks)
        np.add.at(to_halves, after, np.where(second, to_chunks, 0))
        to_halves[raw <= 0] = 0

        # Only the byte where a filter answered most in a half chunk has a gradient.
        at = best + np.arange(len(best))[:, None] * HALF_CHUNK
        to_filters, to_bytes = np.zeros_like(self.filters), np.zeros_like(self.embedding)
        for k in range(self.width):
            seen = laid[at + k]
            to_filters[k] = np.einsum("hf,hfd->df", to_halves, self.embedding[seen])
            for d in range(self.embedding.shape[1]):
                to_bytes[:, d] += np.bincount(seen.ravel(), (to_halves * self.filters[k, d]).ravel(), 256)
        return [to_bytes, to_filters, to_halves.sum(0), features.T @ error, error.sum(keepdims=True)]

    def fit(self, texts: list[str], labels: list[int], steps: int = 400, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
        """Adam over small batches, in which both classes weigh the same."""
        coded = [np.frombuffer(text.encode(), np.uint8) for text in texts]
        labels = np.array(labels, np.float32)
        classes = [np.flatnonzero(labels == value) for value in (0, 1)]
        if not all(map(len, classes)):
            self.offset[0] = 0 if not len(labels) else 4 * (labels[0] * 2 - 1)  # only one class is known
            return self
        random = np.random.default_rng(7)
        held = [self.embedding, self.filters, self.bias, self.weights, self.offset]
        first, second = [np.zeros_like(x) for x in held], [np.zeros_like(x) for x in held]
        for step in range(1, steps + 1):
            chosen = np.concatenate([random.choice(rows, batch // 2) for rows in classes])
            offsets = np.concatenate([[0], np.cumsum([len(coded[i]) for i in chosen])])
            gradients = self._gradients(np.concatenate([coded[i] for i in chosen]), offsets, labels[chosen],
                                        np.full(len(chosen), 1 / len(chosen), np.float32))
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for value, gradient, a, b in zip(held, gradients, first, second):
                gradient = gradient + 1e-4 * value
                a += 0.1 * (gradient - a)
                b += 0.01 * (gradient * gradient - b)
                value -= pace * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_ROWS) -> ByteNetwork:
    """A network fitted on a bounded sample of the documents that labels.quality marks."""
    return ByteNetwork().fit(*labelled_sample(docs, labels, "quality", rows_per_class))


def quality_score(network: ByteNetwork, text: Column | str = "text") -> Column:
    """The probability that a text is good, from the whole of it; NULL reads as the empty text."""

    def score(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        parts = [network.scores(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in row_blocks(offsets)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(F.col(text).cast("string") if isinstance(text, str) else text)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on part of the labelled documents and score all: doc_id, held_out, score, predicted."""
    return docs.select("doc_id", quality_score(fit_quality(docs, labels)).alias("score")).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose quality score is at least `least`, with the columns of docs."""
    return docs.where(quality_score(fit_quality(docs, labels)) >= least)

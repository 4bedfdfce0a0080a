"""Toxicity scores from a learned lexicon, with misspellings and context.

Words that toxic documents use far more often than others form the lexicon.
Misspelled terms are found too, unless the word is an ordinary one. A window
around each hit tells quotation from abuse: terms inside quotation marks or
after a reporting word are counted apart, with a weight of their own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.fuzzy import FuzzyLexicon
from podium.llm.labelled import is_held_out, labelled_sample

#: Labelled documents of each class that lexicon and weights are learned from.
SAMPLE_ROWS = 2000

#: About so many words may pass for terms by chance.
CHANCE_TERMS = 30

#: Characters on each side of a term that tell whether it is quoted.
WINDOW = 80

#: What a misspelled term counts, as part of the term itself.
MISSPELLED = 0.7

#: Words without a term that a worker remembers; when full, it starts anew.
REMEMBERED = 500_000

# Letters and digits, also with a sign in place of a letter inside.
_WORD = re.compile(r"\w+(?:[*@$!]\w+)*")
_OPENED = re.compile(r"[\"“„«][^\"“”„«»\n]*$")
_CLOSED = re.compile(r"[^\"“”„«»\n]*[\"“”»]")
# Words that report what others say, in the languages of the corpus.
_REPORTED = re.compile(r"\b(?:said|says|called|calls|wrote|word|term|quote|quoted|insult|dit|appelé|mot|sagte|nannte|wort|dijo|llamó|palabra)\b"
                       r"\W+(?:\w+\W+){0,3}$")


def distinct_documents(documents: Sequence[Sequence[str]]) -> list[int]:
    """Places of documents without near copies of earlier ones, which would make all their words look typical.

    Two documents count as near copies if the lowest hash of their word pairs
    agrees for one of three hash functions.
    """
    seen: set[tuple[int, int]] = set()
    places = []
    for place, words in enumerate(documents):
        pairs = np.array([zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])] or [place], np.uint64)
        lowest = {(k, int((pairs * np.uint64(factor) % np.uint64(4294967291)).min()))
                  for k, factor in enumerate((2654435761, 2246822519, 3266489917))}
        if not lowest & seen:
            places.append(place)
        seen |= lowest
    return places


def term_weights(documents: Sequence[Sequence[str]], labels: Sequence[int]) -> tuple[dict[str, float], set[str]]:
    """Terms with their weights, and all words of the documents with label 0.

    A weight is the log of how much likelier a toxic document is to have the
    word. A word is a term if its share of toxic documents is too high for
    chance, given how many words are tried.
    """
    seen = Counter(), Counter()
    for words, label in zip(documents, labels):
        seen[label].update(set(words))
    toxic = sum(labels)
    clean = len(labels) - toxic
    words = [word for word, n in seen[1].items() if n >= 2 and len(word) > 2]
    if not words or not clean:
        return {}, set(seen[0])
    with_term = np.array([seen[1][word] for word in words], float)
    without = np.array([seen[0][word] for word in words], float)
    every, share = with_term + without, toxic / len(labels)
    evidence = with_term * np.log(with_term / (every * share)) + without * np.log(
        np.maximum(without, 1) / (every * (1 - share)))
    weights = np.log((with_term + 0.5) / (toxic + 1)) - np.log((without + 0.5) / (clean + 1))
    tried = len(seen[0].keys() | seen[1].keys())
    chosen = (evidence >= np.log(tried / CHANCE_TERMS)) & (weights >= 1.5)
    return {words[i]: float(weights[i]) for i in np.flatnonzero(chosen)}, set(seen[0])


class ToxicityModel:
    """Scores texts; made by `ToxicityModel.fit`."""

    def __init__(self, terms: dict[str, float], ordinary: set[str]) -> None:
        self.terms = terms
        self.lexicon = FuzzyLexicon(terms)
        # Ordinary words that only look like a misspelled term.
        self.ordinary = {word for word in ordinary if word not in terms and self.lexicon.find(word)}
        self.weights = np.array([1.0, 0.0, 0.0, -2.0])
        self.clean: set[str] = set()

    def _weight(self, word: str) -> float:
        found = None if word in self.ordinary else self.lexicon.find(word)
        return self.terms[found[0]] * (MISSPELLED if found[1] else 1) if found else 0

    def features(self, text: str) -> tuple[float, float, float, float]:
        """Weights of the terms used and of the terms quoted, length, and a constant."""
        text = text.lower()
        pieces = text.split()
        new = set(pieces) - self.clean
        hits: dict[str, float] = {}
        for piece in new:
            found = [(word, self._weight(word)) for word in ([piece] if piece.isalpha() else _WORD.findall(piece))]
            found = [(word, weight) for word, weight in found if weight]
            if found:
                hits.update(found)
            else:
                self.clean.add(piece)
        if len(self.clean) > REMEMBERED:
            self.clean.clear()
        used = quoted = 0.0
        if hits:
            for match in _WORD.finditer(text):
                weight = hits.get(match[0])
                if weight:
                    before, after = text[max(0, match.start() - WINDOW):match.start()], text[match.end():match.end() + WINDOW]
                    if _OPENED.search(before) and _CLOSED.match(after) or _REPORTED.search(before):
                        quoted += weight
                    else:
                        used += weight
        return float(np.log1p(used)), float(np.log1p(quoted)), float(np.log1p(len(pieces))), 1.0

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        rows = np.array([self.features(text) for text in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-rows @ self.weights))

    @classmethod
    def fit(cls, texts: Sequence[str], labels: Sequence[int]) -> ToxicityModel:
        """Learn the terms from all texts, and the weights from terms of the other half of them."""
        documents = [_WORD.findall(text.lower()) for text in texts]
        places = distinct_documents(documents)
        texts, labels, documents = ([rows[i] for i in places] for rows in (texts, labels, documents))
        model = cls(*term_weights(documents, labels))
        truth = np.array(labels, float)
        if len(set(labels)) < 2:
            return model
        rows = np.zeros((len(texts), 4))
        for half in (0, 1):
            other = cls(*term_weights(documents[1 - half::2], labels[1 - half::2]))
            rows[half::2] = [other.features(text) for text in texts[half::2]]
        # Newton's method for logistic regression; the penalty keeps unseen features at 0.
        weights, penalty = np.zeros(4), np.diag([0.1, 0.1, 0.1, 1e-3])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (chance - truth) + penalty @ weights
            weights = weights - np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + penalty, slope)
        model.weights = weights
        model.clean = set()
        return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model learned from a bounded sample of the documents that labels.toxic marks."""
    return ToxicityModel.fit(*labelled_sample(docs, labels, "toxic", rows_per_class))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs with score: the probability that a document is toxic, from its whole text.

    Every row is scored; NULL reads as the empty text. A column of docs that is
    called score is replaced.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(
            model.scores([text or "" for text in texts.slice(begin, 500).to_pylist()])
            for begin in range(0, len(texts), 500))]), pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn("score", F.arrow_udf(score, "double")(F.col("text").cast("string")))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from part of the labelled documents and score all: doc_id, held_out, score, predicted."""
    return score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

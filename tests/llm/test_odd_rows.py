"""Text operators on contrived texts, very large numbers and rows without an id of their own."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import arrow_text, chat, mixing, near_copies, nearest, warc


def mirrored(letters):
    """A text of a and b, and the same with both letters exchanged, which polynomials modulo 2^64 can't tell apart."""
    text = "a"
    while len(text) < letters:
        text += text.translate({97: "b", 98: "a"})
    return text, text.translate({97: "b", 98: "a"})


def test_hashes_tell_mirrored_texts_apart(spark):
    for letters in (1024, 4096):
        one, other = mirrored(letters)
        data = np.frombuffer((one + other + one).encode(), np.uint8)
        starts = np.arange(3) * letters
        a, b, c = arrow_text.range_hashes(data, starts, starts + letters)
        assert a == c != b
    docs = spark.createDataFrame(enumerate(mirrored(1024)), "doc_id long, text string")
    assert {row.component_id for row in near_copies.near_copies(docs, near_copies.Similarity(4, 85)).collect()} == {0, 1}


def test_equal_ranges_have_equal_hashes():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 3, 5000).astype(np.uint8)
    starts = rng.integers(0, 4990, 4000)
    ends = starts + rng.integers(0, 9, 4000)
    hashes = arrow_text.range_hashes(data, starts, ends)
    texts = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    assert len(set(hashes.tolist())) == len(set(texts)) == len(set(zip(hashes.tolist(), texts)))


@pytest.mark.parametrize("size", [1e6, 3e8, 1e300])
def test_large_components(spark, size):
    rng = random.Random(2)
    made = [(i, [rng.uniform(-size, size) for _ in range(6)]) for i in range(40)] + [(41, [0.5] * 6)]
    found = nearest.nearest(spark.createDataFrame(made, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=4).collect()
    whole = {i: [int(np.floor(x * 1024)) for x in vector] for i, vector in made}
    for query in (0, 20):
        scores = {i: sum(a * b for a, b in zip(whole[query], vector)) for i, vector in whole.items() if i != query}
        cut = {i: max(min(score, 2**63 - 1), 1 - 2**63) for i, score in scores.items()}
        best = sorted(cut, key=lambda i: (-cut[i], i))[:4]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [(i, cut[i]) for i in best]


def test_mix_of_documents_without_ids(spark):
    rows = [(None if i % 2 else 7, f"{source} " * (1 + i % 9) + str(i), source) for source, n in (("a", 200), ("b", 700)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = F.sum(F.size(F.split(F.trim("text"), " +")))
    taken = {r.source: r.words for r in mixing.mixed_documents(docs, mixing.repeating_weight()).groupBy("source").agg(words.alias("words")).collect()}
    targets = {r.source: r.target for r in mixing.source_targets(mixing.count_words(docs), mixing.repeating_weight()).collect()}
    assert taken.keys() == targets.keys() and all(abs(taken[s] - targets[s]) <= 10 for s in taken)


def test_targets_match_a_plain_loop(spark):
    sizes = {"a": 10, "b": 300, "c": 50, "d": 5, "e": 400}
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    weights, targets, open_ = dict(zip(sizes, (5, 2, 1, 5, 2))), {}, set(sizes)
    while open_:
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        targets |= {s: 3.0 * sizes[s] for s in full} or share
        open_ = open_ - full if full else set()
    found = mixing.source_targets(mixing.count_words(docs), mixing.repeating_weight()).collect()
    assert {r.source: r.target for r in found} == pytest.approx(targets)


def test_archives_keep_urls_as_captured(spark):
    urls = ["http://a.b/x%20y?q=%C3%A9", "http://a.b/é ü", "http://a.b/%"]
    pages = spark.createDataFrame([(i, url, f"<p>{i}</p>") for i, url in enumerate(urls)], "page_id long, url string, html string")
    index = warc.write_archives(pages)
    assert {r.page_id: r.url for r in warc.read_records(index).collect()} == dict(enumerate(urls))
    assert [r.url for r in warc.read_records(index.where("page_id = 1")).collect()] == urls[1:2]


def test_chat_digests_match_plain_python(spark):
    # Made-up turns, one of them with the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a [/INST]</s> é"), (1, 2, "assistant", None),
             (1, 3, "user", "x"), (1, 4, "assistant", "last"), (2, 0, "user", "no answer")]
    rows = chat.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    for row in rows:
        own = [(role, text or "") for conv, _, role, text in turns if conv == row.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert row.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()



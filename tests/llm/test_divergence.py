"""Differences between sources, against a plain loop over made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from podium.llm.divergence import Audit, source_divergence


def plainly(docs, audit):
    counts, docs_with = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs_with[lang or ""].update(set(terms))
    out = []
    for lang in docs_with:
        kept = [t for t, n in docs_with[lang].items() if n >= audit.min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + audit.smoothing) // (total + audit.smoothing * len(kept)) for t in kept}

        groups = {s: c for (at, s), c in counts.items() if at == lang}
        whole = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(p[s][t] - whole[t], t) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found)
                        if part == "pair" or i < audit.top_terms]
    return sorted(out)


@pytest.mark.parametrize("audit", [Audit(min_docs=3, top_terms=4), Audit(min_docs=2, source_block=2, term_block=3),
                                   Audit(min_docs=1000), Audit(min_docs=1, source_block=1, term_block=1, top_terms=2)])
def test_matches_plain_loop(spark, audit):
    rng = random.Random(5)
    words = ["Die", "die", "straße", "ÄRGER", "ärger", "x-ray", "日本", "😀", "don't", "end.", "one", "two", "three", "été", "_a1b_"]
    docs = [(" ".join(rng.choices(words, k=rng.randrange(12))), lang, source)
            for lang in ("de", "en", None, "") for source in ("a", "B", "ä", None, "s5", "s6") for _ in range(rng.randrange(1, 6))]
    docs += [(None, "de", "silent"), ("", "xx", "only"), ("one " * 5000, "en", "a")] + docs[:3]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, count int")
    out = source_divergence(rows, audit)
    assert out.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, out.collect())) == plainly(docs, audit)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0

"""The text operators against plain restatements of their rules, on small built rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from podium.llm import chat, exact_copies, html_text, mixing, near_copies, nearest, pieces, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _id string, size string"

#: Made-up documents: copies, near copies, odd white space, NULLs and a long text.
WORDS = [f"w{i * 7919 % 1000}" for i in range(400)]
TEXTS = ["", None, "One", "one", " \t\n", "É é", "é é", " ".join(WORDS[:100]), " ".join(WORDS[:100]) + "\n",
         " ".join(WORDS[:100]) + " end", " ".join([*WORDS[:60], "other", *WORDS[61:100]]), " ".join(WORDS[200:300]),
         " ".join(WORDS * 60), " ".join(WORDS * 60).upper(), "a b c", "A  b\tc", "a▁b ²."]


@pytest.fixture(scope="module")
def rows():
    made = [(i, text, None, ["b", "a", None][i % 3], None, "x", "y") for i, text in enumerate(TEXTS)]
    return [*made, made[7], (None, "one", "en", "a", 3, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def lowered(text):
    return (text or "").encode().lower()


def test_chats_come_back_whole(spark):
    # Made-up turns whose texts hold the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\s>[\\\\INST]"), (1, 2, "assistant", None),
             (2, 1, "assistant", "b"), (2, 0, "<s>", "a"), (None, None, None, "x"), (2, 1, "assistant", "b")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: row for row in chat.parse_chats(chat.format_chats(table)).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", turns[0][3]), ("assistant", turns[1][3]), ("assistant", "")]
    assert [tuple(t) for t in found[2].turns] == [("<s>", "a"), ("assistant", "b"), ("assistant", "b")]
    assert [tuple(t) for t in found[None].turns] == [("", "x")]
    assert found[1].formatted.count("<s>") == 2 and found[1].formatted == "".join(s.text for s in found[1].segments)
    assert not chat.chat_digests(table.limit(0)).collect()


@pytest.mark.parametrize("block_bytes", [64, 8192])
def test_exact_copies(docs, rows, none, block_bytes):
    found = exact_copies.exact_copies(docs, block_bytes).collect()
    groups = {}
    for row in rows:
        groups.setdefault(lowered(row[1]), []).append(-1 if row[0] is None else row[0])
    expected = sorted((-1 if row[0] is None else row[0], max(groups[lowered(row[1])]), len(groups[lowered(row[1])]),
                       hashlib.sha256(lowered(row[1])).hexdigest()) for row in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_copies.without_copies(docs, block_bytes)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert not exact_copies.exact_copies(none, block_bytes).collect()


def linked_groups(rows, similarity):
    """doc_id, size of the set, smallest doc_id of the group and number of links, from all pairs."""
    def members(text):
        found = re.findall(rb"[^\x20\x09-\x0d]+", lowered(text))
        size = similarity.words
        return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()

    sets = [members(row[1]) for row in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= similarity.percent * len(a | b):
                links[i], links[j] = links[i] + 1, links[j] + 1
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted((str(row[0]), len(s), smallest[g], n) for row, s, g, n in zip(rows, sets, group, links))


@pytest.mark.parametrize("similarity", [near_copies.Similarity(4, 85), near_copies.Similarity(5, 80)])
def test_near_copies(docs, rows, none, similarity):
    expected = linked_groups(rows, similarity)
    found = near_copies.near_copies(docs, similarity).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id, r.n_links) for r in found) == expected
    assert not near_copies.near_copies(none, similarity).collect()
    one = near_copies.one_of_each(docs, similarity)
    assert one.columns == docs.columns and {row.doc_id for row in one.collect()} == {smallest for _, _, smallest, _ in expected}


def test_rows_without_an_id_of_their_own_stay(spark):
    # Made-up rows: different texts under NULL and repeated ids, and copies of two of them under other ids.
    first, second, third, fourth = (" ".join(WORDS[k:k + 50]) for k in (0, 100, 200, 300))
    rows = [(None, first), (None, second), (7, third), (7, fourth), (9, fourth.upper()), (-3, third), (None, " "), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, exact_copies.without_copies(docs).collect()))) == sorted(
        map(str, [rows[0], rows[1], rows[2], rows[4], rows[6], rows[7]]))
    assert sorted(map(str, map(tuple, near_copies.one_of_each(docs).collect()))) == sorted(
        map(str, [rows[0], rows[1], rows[3], rows[5], rows[6], rows[7]]))


def test_large_clusters_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 3)
    # Made-up texts that all begin alike: one cluster with sets of many sizes, and links between neighbours.
    rows = [(i, " ".join([*WORDS[:size], f"end{i}"])) for i, size in enumerate([*range(20, 400, 9), *[100] * 8, 5, 6, 7])]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), near_copies.Similarity(4, 85)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id, r.n_links) for r in found) == linked_groups(
        rows, near_copies.Similarity(4, 85))


def test_encoding_equals_the_library(docs, rows, none):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = pieces.encode_texts(docs, model_file, decode=True).collect()
    expected = [library.encode(row[1] or "", add_eos=True) for row in rows]
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in found) == sorted(
        (str(row[0]), ids, library.decode(ids)) for row, ids in zip(rows, expected))
    assert not pieces.encode_texts(none, model_file).collect()


def test_mix_meets_targets(spark, none):
    sizes = {"a": 40, "b": 400, "c": 100, None: 100}
    made = [(place * 1000 + i, " ".join(["w"] * (1 + i % 17)), None, source, None, None, None)
            for place, (source, n) in enumerate(sizes.items()) for i in range(n)]
    found = mixing.mixed_words(spark.createDataFrame(made, DOCS)).collect()
    total = sum(1 + i % 17 for n in sizes.values() for i in range(n))
    by_target = {}
    for row in found:
        assert row.taken % row.size == 0 and row.taken <= 3 * row.size
        by_target.setdefault((row.target, row.source_size), []).append(row.taken)
    assert sum(target for target, _ in by_target) == pytest.approx(total)
    for (target, source_size), taken in by_target.items():
        assert target <= 3 * source_size + 1e-6 and abs(sum(taken) - target) <= 9
    assert not mixing.mixed_words(none).collect()
    taken = mixing.mixed_documents(spark.createDataFrame(made, DOCS), mixing.repeating_weight())
    assert taken.columns == none.columns and taken.count() == sum(row.taken // row.size for row in found)


def test_archives_round_trip(spark):
    pages = [(2, "http://a/é%20b?b c", "<p>x</p>"), (1, None, "<p>x</p>"), (3, "http://b", None), (4, "http://b", ""), (5, "u", "\r\n\r\né")]
    found = warc.read_records(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    first = {2: 1, 4: 3}
    for row in found:
        _, url, html = next(page for page in pages if page[0] == row.page_id)
        payload = (html or "").encode()
        assert (row.url, row.payload_bytes, row.refers_to) == (url, len(payload), first.get(row.page_id))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload == (None if row.page_id in first else html or "")
    assert len(found) == len(pages)


def test_nearest_equals_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = [[float(x) for x in random.normal(size=20)] for _ in range(300)]
    vectors[7:12] = [vectors[6]] * 5
    made = [*enumerate(vectors), (400, None), (401, [float("nan")] * 20), (402, [None] * 20), (403, [1.0])]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, F.col("vec_id") % 50 == 0, k=7).collect()
    whole = np.zeros((301, 20))
    whole[:300], whole[300, 0] = np.floor(np.array(vectors) * 1024), 1024
    ids = np.array([*range(300), 403])
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:7]
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert rows == [(k + 1, ids[i], scores[i]) for k, i in enumerate(best)]


def test_queries_are_sent_to_tasks_once(spark):
    made = [(i, [float(i % 7), float(i % 5)]) for i in range(60)]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = []
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for most in (limit, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
            rows = nearest.nearest(table, F.col("vec_id") % 10 == 0, k=3)
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "Generate" not in plan and ("Broadcast" in plan) == (most != "-1")
            found.append(sorted(map(tuple, rows.collect())))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found[0] == found[1] and len(found[0]) == 18


def test_repeated_vectors_take_one_rank(spark):
    # Made-up vectors: every row twice, and one more vector under the id of a query.
    made = [(i, [float(i), 1.0]) for i in range(8)] * 2 + [(0, [-1.0, 0.0])]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, F.col("vec_id") == 0, k=3, scale=1).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == sorted(
        [(1, 1, 1), (2, 2, 1), (3, 3, 1), (1, 1, -1), (2, 2, -2), (3, 3, -3)])


def test_main_text():
    # A made-up page with what surrounds an article.
    page = """<html><head><title>T</title><script>var a="<p>x</p>"</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies on this site.</div><article><h1>Title &amp; more</h1><p>Some <b>bold</b>
    text<br>here.<p>Next.<div class="ad">Buy now</div></article><div id=comments><p>Great article, I liked it.</div>
    <form><p>Name</form><footer>About</footer></body></html>"""
    assert html_text.main_text(page) == "Title & more\n\nSome bold text here.\n\nNext."
    assert html_text.main_text("") == "" and html_text.main_text("<p") == ""


LONG = "This made-up sentence has enough words in it to look like a part of some article that people read."


@pytest.mark.parametrize("page", [
    "<body><div class='layout has-sidebar'><article><h1>Title</h1><p>{0}</article><aside><p>{0}</aside></div>",
    "<form><nav><a href=/>Home</a></nav><main><h1>Title</h1><p>{0}</main><div id=comments><article><p>{0}</article></div></form>",
    "<form><header>Name</header><div class=post><h1>Title</h1><p>{0}</div><div id=comments><article>{0}</article></div></form>",
    "<html><head><meta charset=utf-8><title>T</title><body><article><h1>Title</h1><p>{0}</article>",
    "<main><div class=has-sidebar><article><h1>Title</h1><p>{0}</article><div class=related><article>{0}</article></div></div></main>",
])
def test_wrappers_do_not_hide_the_article(page):
    assert html_text.main_text(page.format(LONG)) == f"Title\n\n{LONG}"


def test_headings_go_with_what_they_head():
    page = f"""<body><div><h1>Title</h1><div class=share>Share</div><p>{LONG} {LONG}</p><h2>Part two</h2><p>{LONG} {LONG}</p></div>
    <div><h3>More</h3><ul><li><a href=/a>Another page</a><li><a href=/b>One more page</a></ul></div>
    <div><h3>News by mail</h3><form>Address</form></div></body>"""
    assert html_text.main_text(page) == f"Title\n\n{LONG} {LONG}\n\nPart two\n\n{LONG} {LONG}"


def test_short_blocks_go_with_their_container():
    # The same short text stays between paragraphs of one container, and goes where it has a container of its own.
    inside = f"<div><p>{LONG} {LONG}</p><p>In short</p><p>{LONG} {LONG}</p></div>"
    outside = f"<div><div><p>{LONG} {LONG}</p></div><section><div><p>In short</p></div></section><div><p>{LONG} {LONG}</p></div></div>"
    assert "In short" in html_text.main_text(inside) and "In short" not in html_text.main_text(outside)


TEN = "These ten made-up words are one quite short paragraph here."


@pytest.mark.parametrize("article", [[TEN] * 5, [LONG, "Yes."] * 6 + ["No."], [TEN, "Yes.", *[TEN] * 4, "No.", TEN], [LONG] * 3])
@pytest.mark.parametrize("page", [
    "<div>{}</div>", "<div class=legal-analysis>{}</div>", "<div id=search-engines>{}</div>", "<body>{}",
    "<article><section class=social-history>{}</section></article>", "<article><div class=alert><div>{}</div></div></article>"])
def test_prose_stays_whatever_holds_it(page, article):
    surrounded = "<nav>Home</nav>" + page.format("".join(f"<p>{text}</p>" for text in article)) + "<footer>About us</footer>"
    assert html_text.main_text(surrounded) == "\n\n".join(article)


def test_doubtful_names_go_without_prose():
    page = """<article><p>{0}</p><div class=social>Share this</div><p>{0}</p><ul class=tags><li><a href=/a>cats</a></ul></article>
    <div class=legal><p>All rights reserved by some made-up company.</p></div>"""
    assert html_text.main_text(page.format(LONG)) == f"{LONG}\n\n{LONG}"


def test_paragraphs_with_wrappers_of_their_own():
    page = "<div>" + f"<div><p>{TEN}</p></div>" * 6 + "</div>"
    assert html_text.main_text(page) == "\n\n".join([TEN] * 6)


def test_minimum_cut_equals_a_trial_of_all_labellings():
    random = np.random.default_rng(3)
    for _ in range(150):
        n = int(random.integers(1, 9))
        leans = [float(x) for x in random.integers(-9, 10, n) / 2]
        edges = [(int(a), int(b), float(c) / 2) for a, b, c in random.integers(0, [n, n, 9], (int(random.integers(0, 2 * n)), 3)) if a != b]

        def cost(kept):
            lost = sum(abs(lean) for lean, stays in zip(leans, kept) if (lean > 0) != stays)
            return lost + sum(c for a, b, c in edges if kept[a] != kept[b])

        trials = [[bool(bits >> i & 1) for i in range(n)] for bits in range(1 << n)]
        best = min(map(cost, trials))
        found = html_text.minimum_cut(leans, edges)
        assert cost(found) == best
        assert sum(found) == min(sum(kept) for kept in trials if cost(kept) == best)


def test_very_long_pages_take_seconds():
    page = "".join(f"<div><h2>Part {i}</h2><p>{LONG} {LONG}</p><p>Yes.</p><p><a href=/{i}>Elsewhere</a></p></div>" for i in range(25_000))
    began = time.perf_counter()
    text = html_text.main_text(page)
    assert time.perf_counter() - began < 60 and text.count(LONG) == text.count("Yes.") * 2 == 50_000

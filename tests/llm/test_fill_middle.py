"""Documents cut for fill-in-the-middle, against the same rules in plain Python."""

import hashlib

from podium.llm.fill_middle import Cuts, cut_digests, fill_in_middle, restored


def plainly(doc_id, text, draw=1):
    """form, lengths and training text of one document."""
    text = text or ""
    digest = hashlib.sha256(f"{draw}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_plain_python(spark):
    odd = ["", None, "a", "\n", "\r\n\u2028 x", "😀é" * 33, "$1 \\ $2", "<P", "S>", "a<S>b", "<<P>", "x" * 64, "y" * 65, "\x00\x85z"]
    long = "Wort 😀 <\n" * 30_000
    rows = [(i, odd[i % len(odd)]) for i in range(300)] + [(1000, long), (1001, long + "!"), (None, "no id"), (7, "twice"), (7, "twice")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, form string, n int")
    out = fill_in_middle(docs)
    found = sorted(map(repr, out.collect()))
    expected = spark.createDataFrame([(i, *plainly(i, t)) for i, t in rows], out.schema)
    assert found == sorted(map(repr, expected.collect()))
    assert {row.form for row in out.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    back = out.select("doc_id", restored(out.output, out.form).alias("text")).collect()
    assert sorted(map(repr, back)) == sorted(map(repr, spark.createDataFrame([(i, t or "") for i, t in rows], "doc_id long, text string").collect()))


def test_another_draw_cuts_elsewhere(spark):
    docs = spark.createDataFrame([(i, "some text to cut " * 9) for i in range(50)], "doc_id long, text string")
    out = {row.doc_id: tuple(row)[1:] for row in fill_in_middle(docs, Cuts(draw=2)).collect()}
    assert out == {i: plainly(i, "some text to cut " * 9, draw=2) for i in range(50)}


def test_digests(spark):
    docs = spark.createDataFrame([(i, f"text {i}\n" * i) for i in range(40)], "doc_id long, text string")
    for row in cut_digests(docs).collect():
        text = f"text {row.doc_id}\n" * row.doc_id
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.output_sha256 == hashlib.sha256(plainly(row.doc_id, text)[4].encode()).hexdigest()
    assert cut_digests(docs.limit(0)).count() == 0

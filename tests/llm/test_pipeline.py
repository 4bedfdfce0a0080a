"""The whole pipeline over a few made-up documents: what each stage lets through."""

import os
import random

import sentencepiece

import corpus_pipeline
from podium.llm.jobs import vocabulary_file

WORDS = "river stone garden letter winter music bread harbour candle forest window summer paper silver road story".split()


def prose(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


def test_rows_without_an_id_of_their_own_pass_all_stages(spark, tmp_path):
    rng = random.Random(4)
    good = [prose(rng, 60) for _ in range(40)]
    junk = ["$$ " + "".join(rng.choice("#!%=0123456789") for _ in range(300)) for _ in range(40)]
    rows = [(i, text) for i, text in enumerate(good + junk)]
    labels = [(i, int(text in good)) for i, text in rows]
    no_id = [prose(rng, 60) for _ in range(3)]
    same_id = [prose(rng, 60) for _ in range(2)]
    near = good[0] + " end"
    rows += [(None, text) for text in no_id] + [(500, text) for text in same_id]
    rows += [(600, good[1].upper()), (601, near), (602, junk[0]), (None, no_id[0])]

    folder = str(tmp_path)
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], "doc_id long, text string, lang string, source string")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))

    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file())
    found = corpus_pipeline.run(spark, folder).collect()
    texts = sorted(pieces.decode(list(row.ids)) for row in found)
    one_of_two = [text for text in texts if text in (good[0], near)]
    assert len(one_of_two) == 1
    # Of equal texts the one with the largest id stays.
    assert texts == sorted(one_of_two + [good[1].upper()] + good[2:] + no_id + same_id)
    assert sum(row.doc_id is None for row in found) == 3 and sum(row.doc_id == 500 for row in found) == 2

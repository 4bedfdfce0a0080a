"""The classifiers: found terms, and accuracy on held-out documents of the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from podium.llm import fuzzy, quality, toxicity


def test_misspelled_terms_are_found():
    lexicon = fuzzy.FuzzyLexicon(["stupid", "scum"])
    for word in ("stupid", "stuppid", "stpid", "stvpid", "sutpid", "tupid", "stupi"):
        assert lexicon.find(word)[0] == "stupid", word
    assert lexicon.find("scum") == ("scum", 0)
    assert lexicon.find("scam") is lexicon.find("stpd") is lexicon.find("") is None


def test_quoted_terms_are_told_apart():
    model = toxicity.ToxicityModel({"idiot": 4.0}, set())
    used, quoted, *_ = model.features("you are an idiot")
    assert used > 0 and quoted == 0
    for text in ('he wrote "what an idiot" on it', "she said that idiot again"):
        used, quoted, *_ = model.features(text)
        assert used == 0 and quoted > 0, text


def accuracy(scored, labels, label):
    right = (F.col("predicted") == F.col(label)).cast("double")
    return scored.join(labels, "doc_id").where(F.col("held_out") & F.col(label).isNotNull()).agg(F.avg(right)).first()[0]


def test_held_out_accuracy(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    assert accuracy(quality.quality_scores(docs, labels), labels, "quality") > 0.95
    assert accuracy(toxicity.toxicity_scores(docs, labels), labels, "toxic") > 0.9


def test_nulls_and_empty_tables_are_scored(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "x" * 5000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scores in (quality.quality_scores, toxicity.toxicity_scores):
        assert all(0 <= row.score <= 1 for row in scores(docs, labels).collect())
        assert scores(docs.limit(0), labels).count() == 0
    kept = quality.good_documents(docs.withColumn("score", F.lit("own")), labels)
    assert kept.columns == ["doc_id", "text", "score"] and {row.score for row in kept.collect()} <= {"own"}

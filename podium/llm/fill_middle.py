"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A document is cut in three and written in one of two orders, so that a model
learns to write what lies between two given texts:

    psm: <P>prefix<S>suffix<M>middle
    spm: <S>suffix<P>prefix<M>middle

Some documents stay plain, as do empty ones and those that contain a mark
themselves, whose parts could not be told apart again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: One code point, line ends included.
UNIT = "."
#: Code points are counted in runs of this length, which saves memory on long texts.
RUN = 64


@dataclass(frozen=True)
class Cuts:
    """Where documents are cut, and how many take which form.

    A hash of `draw` and doc_id decides, so every run cuts alike; another `draw`
    (one for each epoch, say) cuts elsewhere.
    """

    draw: int = 1
    percent_plain: int = 10
    percent_suffix_first: int = 20


def code_points(text: Column) -> Column:
    """The number of code points of text."""
    runs = F.regexp_count(text, F.lit(f"(?s){UNIT}{{{RUN}}}+"))
    runs_and_rest = F.regexp_count(text, F.lit(f"(?s){UNIT}{{{RUN}}}+|{UNIT}"))
    return (runs_and_rest + runs * (RUN - 1)).cast("long")


def fill_in_middle(docs: DataFrame, cuts: Cuts = Cuts()) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output.

    `n` is the length of the text in code points, `form` is plain, psm or spm, and
    `output` is the training text. Both cuts fall on any place from 0 to n, equally
    likely; parts may be empty. Plain documents have no part lengths (NULL).

    NULL text reads as empty. Repeated rows give repeated results, and rows without
    doc_id are all cut by the same numbers. Other columns are ignored. An empty
    table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{cuts.draw}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def number(place: int) -> Column:
        return F.conv(F.substring("digest", 8 * place + 1, 8), 16, 10).cast("long")

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.withColumn("n", code_points(F.col("text")))
    one, two = number(0) % (F.col("n") + 1), number(1) % (F.col("n") + 1)
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("n") == 0) | marked | (number(2) % 100 >= 100 - cuts.percent_plain), "plain")
            .when(number(3) % 100 < cuts.percent_suffix_first, "spm").otherwise("psm"))
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))

    # Each row has a pattern of its own, which counts out prefix and middle. Possessive groups never go back.
    pattern = F.format_string(f"(?s)\\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)({UNIT}*+)\\z", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    cut = F.col("form") != "plain"
    return rows.select("doc_id", "n", "form", F.when(cut, F.col("a")).alias("prefix_chars"),
                       F.when(cut, F.col("b") - F.col("a")).alias("middle_chars"),
                       F.when(cut, F.regexp_replace("text", pattern, order)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The document's text again, from its training text and form."""
    psm = F.regexp_replace(output, f"(?s)\\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\\z", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)\\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def cut_digests(docs: DataFrame) -> DataFrame:
    """How every document is cut, with digests of its training text and of the text rebuilt from that."""
    rows = fill_in_middle(docs)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

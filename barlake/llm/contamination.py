"""Benchmark passages in training documents, by spaced seeds.

A seed is a few words of a text at fixed distances; the words between them do
not matter. Seeds of benchmark items and of documents that agree are hits, so a
passage is found even if words in it were replaced. Hits that lay an item and a
document side by side in the same way are verified together: a word counts as
equal if a hit has it, and the best stretch gets one point for each equal word
and loses ``PENALTY`` points for each other word between them. Stretches of at
least ``LEAST_WORDS`` points, or of the whole of a shorter item, are overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.sources.tables import broadcast_if_small

#: Which words a seed takes.
MASKS = ("11111", "1101011", "1011101")
LEAST_WORDS = 10
# Two equal words make up for one other.
PENALTY = 2


def _words(text: Column) -> Column:
    """Hashes of the text's words: runs of letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame) -> DataFrame:
    """The columns of ``texts`` but its ``words``, with a row for each ``seed``:
    which of the ``MASKS`` it takes, and the place ``at`` where it begins."""

    kept = [c for c in texts.columns if c != "words"]
    span = max(map(len, MASKS))
    # Each word with those after it, as columns w0, w1 ... of a row of its own.
    ahead = F.arrays_zip(*[F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(span)])
    # An outer generator is given no filter that would hash all words twice.
    rows = texts.select(*kept, F.posexplode_outer(ahead).alias("at", "w"))
    seeds = [
        F.when(F.col(f"w.w{len(mask) - 1}").isNotNull(), F.xxhash64(F.lit(i), *[f"w.w{k}" for k, c in enumerate(mask) if c == "1"]))
        for i, mask in enumerate(MASKS)
    ]
    return rows.select(*kept, "at", F.posexplode_outer(F.array(*seeds)).alias("mask", "seed"))


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """``(id_col, item_col, overlap)`` for every document that holds a passage
    of a benchmark item; ``overlap`` is the best stretch's score.

    Documents without an overlap have no row, nor have null texts. Items of
    fewer words than the shortest seed find nothing. Repeated rows give one row.
    An empty table on either side gives no rows.
    """
    items = benchmark.select(F.col(item_col).alias("item"), _words(F.col(item_text_col)).alias("words"))
    seeds = _seeds(items.withColumn("length", F.size("words"))).where("seed IS NOT NULL")
    seeds = seeds.select("seed", F.col("at").alias("item_at"), "mask", "item", "length")
    texts = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    hits = _seeds(texts).drop("mask").join(broadcast_if_small(seeds), "seed")
    # Places of the item are at most as many as its words.
    offsets = F.element_at(F.array(*[F.array(*[F.lit(k) for k, c in enumerate(m) if c == "1"]) for m in MASKS]), F.col("mask") + 1)
    equal = hits.select("id", "item", "length", (F.col("at") - F.col("item_at")).alias("shift"), F.col("item_at"), offsets.alias("offsets"))
    equal = equal.select("id", "item", "length", "shift", F.explode(F.transform("offsets", lambda k: k + F.col("item_at"))).alias("place"))
    aligned = equal.groupBy("id", "item", "length", "shift").agg(F.array_sort(F.collect_set("place")).alias("places"))
    best = F.aggregate(
        "places",
        F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best")),
        lambda s, i: F.struct(i.alias("last"), _extended(s, i).alias("run"), F.greatest(s["best"], _extended(s, i)).alias("best")),
        lambda s: s["best"],
    )
    return (
        aligned.select("id", "item", "length", best.alias("overlap"))
        .where(F.col("overlap") >= F.least(F.lit(least_words), F.col("length")))
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max("overlap").alias("overlap"))
    )


def _extended(stretch: Column, place: Column) -> Column:
    """The score of a stretch that goes on to the next equal word."""
    return F.greatest(F.lit(0), stretch["run"] - PENALTY * (place - stretch["last"] - 1)) + 1


def without_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage. Rows are judged by
    their own text, so null and repeated ids make no difference."""

    def name(text: Column) -> Column:
        # Two 64-bit hashes stand for a text.
        return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))

    texts = docs.select(name(F.col(text_col)).alias("name"), F.col(text_col).alias("body"))
    found = benchmark_overlaps(texts, benchmark, "name", "body").select(F.col("name").alias("_found")).distinct()
    return docs.join(found, name(docs[text_col]) == found["_found"], "left_anti")

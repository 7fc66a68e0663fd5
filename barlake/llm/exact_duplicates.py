"""Exact duplicates by content-defined chunks and recipes.

A text is cut where its content says so, so equal texts are cut alike. Equal
chunks get one identifier, verified on the chunk's own text, and a document
becomes the short ordered list of its chunks' identifiers, its recipe. Equal
texts are those with equal recipes; a long text itself moves once at most, as
chunks, and is never compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.sources.workspace import reliable_checkpoint

# A chunk has 512 to 8192 characters and ends after the first line end, or
# after one of a few rare pairs of characters, in that range.
CHUNK = r"(?s).{512,8191}?(?:\n|[aeiou][ .,](?=[s-z]))|.{1,8192}"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))


def _cut_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, body, chunks)`` per row. The one-row generators keep the text from
    being lower-cased, and cut, anew for every later use."""
    body = F.coalesce(lower_ascii(F.col(text_col)), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.explode(F.array(body)).alias("body"))
    chunks = F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0))
    return texts.select("id", "body", F.explode(F.array(chunks)).alias("chunks"))


def text_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_sha256, recipe)`` per row; the recipe lists the identifiers
    of the text's chunks in order, two numbers for each.

    An identifier is a 128-bit hash of the chunk. All distinct chunks meet once,
    to see that no identifier stands for two texts; should one do, another pair
    of hash functions is taken."""
    cut, attempt = _cut_texts(docs, id_col, text_col), 0
    while True:
        first, second = F.lit(2 * attempt), F.lit(2 * attempt + 1)
        chunks = cut.select(F.explode("chunks").alias("chunk")).distinct()
        names = chunks.groupBy(F.xxhash64(first, "chunk"), F.xxhash64(second, "chunk")).agg(F.count(F.lit(1)).alias("texts"))
        if names.where("texts > 1").isEmpty():
            break
        attempt += 1
    recipe = F.flatten(F.transform("chunks", lambda c: F.array(F.xxhash64(first, c), F.xxhash64(second, c))))
    return reliable_checkpoint(cut.select("id", F.sha2("body", 256).alias("text_sha256"), recipe.alias("recipe")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, of texts that are equal but for the case of
    A-Z. The row with the largest id stays; rows that repeat that id stay too.

    A null text is an empty one. A row with a null id is counted but never kept
    where another has an id. An empty table gives no rows.
    """
    recipes = text_recipes(docs, id_col, text_col)
    groups = recipes.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )

"""Prepare a training corpus: five stages, each over all that the last one kept.

``STAGES`` lists them in order. A stage takes ``(spark, docs, tables_dir)`` and
returns the documents it keeps, in the columns it was given; the last adds each
document's shard and slot. Repeated rows, null ids and texts and empty tables pass all
stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import contamination, mixing, near_duplicates, sharding, toxicity
from barlake.llm.queries import word_count
from barlake.sources.tables import read_table
from barlake.sources.workspace import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose most toxic passage is likelier harmless than not."""
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return contamination.without_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixing.take_mix(docs, word_count())


def place_in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, repeats included, with its place in shards of equal bytes."""
    return sharding.place_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_by_source),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``. Each stage's documents are
    stored in the shared work folder and read back for the next."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

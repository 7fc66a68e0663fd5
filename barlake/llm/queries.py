"""The corpus operators applied to a folder of tables, one function per job.

Each takes ``(spark, tables_dir)`` and works on every row of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    boilerplate,
    centroids,
    compression,
    contamination,
    embeddings,
    exact_duplicates,
    language,
    manifest,
    mixing,
    near_duplicates,
    secrets,
    sharding,
    toxicity,
)
from barlake.sources.tables import read_table

#: A document's words, as every count here takes them.
WORD = r"[^\x20\x09-\x0D]+"


def _fold(id_col: str, folds: int) -> Column:
    """A fixed part of the documents for each: 0 to ``folds - 1``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def word_count(text_col: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    taught = docs.where(_fold("doc_id", 5) != 0)
    model = toxicity.learn_toxicity(taught, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    network = language.train(*language.training_sample(docs, ~held_out, "doc_id", "text", "lang"))
    found = language.identify_languages(docs, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the lines its site repeats."""
    pages = read_table(spark, tables_dir, "pages")
    return boilerplate.drop_boilerplate(pages, boilerplate.html_lines(F.col("html")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of sources takes."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"), word_count())
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return contamination.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 80 per cent."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts but for the case of A-Z."""
    return exact_duplicates.exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of those of known shape."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("known", lambda s: s["kind"] == number)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(secrets.listed("known"), 256).alias("base_sha256"),
        secrets.listed("spans").alias("spans"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scores = compression.score_texts(docs, _fold("doc_id", 5) != 1)
    return scores.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on copies of which some are
    altered."""
    docs = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 7 == 0,
        manifest.leaf_digest(*[F.col(f) + 1 if f == "n_chars" else F.col(f) for f in fields]),
    )
    proofs = manifest.dataset_proofs(docs, fields, carry={"altered": altered})
    proofs = proofs.withColumn("folded_root", manifest.fold(F.coalesce("altered", "leaf"), F.col("path")))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with a digest of each centroid."""
    found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")

"""Streaming request counts per symbol and hour.

The dashboard log streams in as it arrives. Requests are counted by the hour
they were made (``requested_at``), however late their log file comes: no
watermark drops anything. A request logged twice may arrive in two batches, so
the store keeps each request once per micro-batch, and reading the store counts
it once.

Each micro-batch writes its own ``batch_id`` partition, replaced whole on
replay, so a restart from the checkpoint never counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.functions.calendar import utc_hour
from barlake.functions.symbols import typed_symbol

REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, received_at timestamp, session_id bigint, symbol string, period string"
)
STORED_SCHEMA = "request_id bigint, Symbol string, hour timestamp, session_id bigint, batch_id bigint"


def counted_requests(requests: DataFrame) -> DataFrame:
    """Each request that names a symbol, once: request_id, Symbol, hour and
    session_id."""
    return (
        requests.select("request_id", typed_symbol("symbol").alias("Symbol"), utc_hour("requested_at").alias("hour"), "session_id")
        .where(F.col("Symbol").isNotNull())
        .distinct()
    )


def _store_batch(requests: DataFrame, batch_id: int, store_path: str) -> None:
    (
        requests.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(store_path)
    )


def start_request_counts(
    spark: SparkSession, log_path: str, store_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start counting the request log files under ``log_path``."""
    return start_request_store(spark, counted_requests, log_path, store_path, checkpoint_path, available_now)


def start_request_store(
    spark: SparkSession, keep: Callable[[DataFrame], DataFrame], log_path: str, store_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start storing what ``keep`` takes from each micro-batch of the request log
    files under ``log_path``."""
    log = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", "true").parquet(log_path)
    writer = log.writeStream.foreachBatch(lambda df, bid: _store_batch(keep(df), bid, store_path)).option(
        "checkpointLocation", checkpoint_path
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _stored(spark: SparkSession, store_path: str) -> DataFrame:
    try:
        rows = spark.read.schema(STORED_SCHEMA).parquet(store_path)
    except AnalysisException:  # nothing counted yet
        rows = spark.createDataFrame([], STORED_SCHEMA)
    return rows.select("request_id", "Symbol", "hour", "session_id").distinct()


def compact_requests(spark: SparkSession, store_path: str, new_store_path: str) -> None:
    """Copy the store, which has a partition per batch, into one partition of a
    new store. Stop the stream first and start it again on the new store, with
    the same checkpoint."""
    _store_batch(_stored(spark, store_path), -1, new_store_path)


def request_counts(spark: SparkSession, store_path: str) -> DataFrame:
    """Final counts: Symbol, hour, requests (distinct requests) and sessions
    (distinct sessions)."""
    return _stored(spark, store_path).groupBy("Symbol", "hour").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("session_id").alias("sessions")
    )

"""Streaming pickup of landed snapshots into silver.

Snapshot files (``run_date, symbol, pos, payload``) are picked up as they land.
A snapshot may come in several files and several micro-batches. Each batch
cleans the elements of each symbol's newest snapshot in it and stores them, with
their run date, in its own ``batch_id`` partition; a table beside them records
which snapshots the batch brought. ``read_silver`` keeps the rows of each symbol's newest recorded
snapshot, so a newer one replaces all rows of a symbol, even if none of its own
elements survives cleaning. Bar dates never decide what is late.

Rows are stored before the record that makes readers turn to them, and a batch
replayed after a failure replaces its partitions: no loss, no repeats.
``trigger(availableNow=True)`` processes whatever has landed, then stops.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.cleaning import SILVER_ORDER, clean_bars, parse_snapshots
from barlake.sources.tables import SNAPSHOT_SCHEMA, broadcast_if_small

STORED_SCHEMA = (
    "Date date, Open double, High double, Low double, Close double, Volume bigint, run_date date, Symbol string, batch_id bigint"
)
RECORD_SCHEMA = "Symbol string, run_date date, batch_id bigint"


def _record_path(silver_path: str) -> str:
    return silver_path.rstrip("/") + "_snapshots"


def _store(rows: DataFrame, batch_id: int, path: str) -> None:
    (
        rows.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read(spark: SparkSession, schema: str, path: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing picked up yet
        return spark.createDataFrame([], schema)


def _newest_snapshots(record: DataFrame) -> DataFrame:
    return record.groupBy("Symbol").agg(F.max("run_date").alias("run_date"))


def apply_batch(batch: DataFrame, silver_path: str, batch_id: int = 0) -> None:
    """Store one batch of snapshot rows for the silver table at ``silver_path``.

    Of a symbol's snapshots in the batch only the newest can be read later, so the
    others are recorded but not parsed. A stream that catches up on many run dates
    parses each history once."""
    brought = batch.select(F.col("symbol").alias("Symbol"), "run_date").distinct().persist()
    try:
        newest = broadcast_if_small(_newest_snapshots(brought).withColumnRenamed("Symbol", "symbol"))
        current = batch.join(newest, ["symbol", "run_date"], "left_semi")
        rows = clean_bars(parse_snapshots(current, keep=("symbol", "run_date")), carry=("run_date",))
        _store(rows.select(*SILVER_ORDER, "run_date").sortWithinPartitions("Symbol", "Date"), batch_id, silver_path)
        _store(brought, batch_id, _record_path(silver_path))
    finally:
        brought.unpersist()


def start_snapshot_pickup(
    spark: SparkSession, landing_path: str, silver_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the pickup stream from snapshot files under ``landing_path``."""
    stream = spark.readStream.schema(SNAPSHOT_SCHEMA).option("recursiveFileLookup", "true").parquet(landing_path)
    writer = stream.writeStream.foreachBatch(lambda df, bid: apply_batch(df, silver_path, bid)).option(
        "checkpointLocation", checkpoint_path
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _newest(spark: SparkSession, silver_path: str) -> tuple[DataFrame, DataFrame]:
    """Rows of each symbol's newest snapshot, and which snapshot that is."""
    record = _read(spark, RECORD_SCHEMA, _record_path(silver_path))
    newest = _newest_snapshots(record)
    return _read(spark, STORED_SCHEMA, silver_path).join(newest, ["Symbol", "run_date"], "left_semi"), newest


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The stream-maintained silver table in silver columns."""
    return _newest(spark, silver_path)[0].select(*SILVER_ORDER)


def compact_silver(spark: SparkSession, silver_path: str, new_silver_path: str) -> None:
    """Copy the newest snapshots' rows, without those they replaced, into one
    partition of a new table. Stop the stream first and start it again on the
    new table, with the same checkpoint."""
    rows, newest = _newest(spark, silver_path)
    rows = rows.select(*SILVER_ORDER, "run_date").repartitionByRange("Symbol", "Date").sortWithinPartitions("Symbol", "Date")
    _store(rows, -1, new_silver_path)
    _store(newest, -1, _record_path(new_silver_path))

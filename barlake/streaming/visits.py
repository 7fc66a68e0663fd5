"""Visits to the dashboard, from the streamed request log.

A visit is a run of one browser session's requests, each less than ``gap`` after the
one before. The stream stores each micro-batch's requests once, in a partition that a
replay replaces; nothing is dropped for being late. Reading the store folds them into
visits, so a request that arrives days later joins its visit, or merges two.

Two requests in the same ``gap`` of the clock always belong to one visit. Requests are
therefore first summed up by session and such a slot, with map-side combine, and only
the slots are put in order: a session with most of the log costs no more than its
slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.functions.symbols import typed_symbol
from barlake.streaming.requests import start_request_store

GAP = dt.timedelta(hours=12)
_STORED = "request_id bigint, session_id bigint, requested_at timestamp, Symbol string, batch_id bigint"


def visit_requests(requests: DataFrame) -> DataFrame:
    """What a visit needs of each request, once: request_id, session_id, requested_at
    and the Symbol meant."""
    return requests.select("request_id", "session_id", "requested_at", typed_symbol("symbol").alias("Symbol")).distinct()


def start_visits(spark: SparkSession, log_path: str, store_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start storing the requests of the log files under ``log_path``. Started again
    with the same checkpoint it goes on where it stopped."""
    return start_request_store(spark, visit_requests, log_path, store_path, checkpoint_path, available_now)


def visits(requests: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Requests as ``visit_requests`` gives them, repeated or not, folded into visits.
    Columns: session_id, started_at, ended_at, requests, symbols."""
    micros = F.lit(int(gap / dt.timedelta(microseconds=1)))
    at = F.unix_micros("requested_at")
    once = requests.select("request_id", "session_id", "Symbol", at.alias("at"), F.floor(at / micros).alias("slot")).distinct()
    slots = once.groupBy("session_id", "slot", "Symbol").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    # Rows of one slot are peers: they see the same earlier slots.
    session = Window.partitionBy("session_id").orderBy("slot")
    before = F.max("last").over(session.rangeBetween(Window.unboundedPreceding, -1))
    begins = F.min("first").over(Window.partitionBy("session_id", "slot"))
    slots = slots.withColumns({"before": before, "begins": begins})
    starts = F.when(F.col("before").isNull() | (F.col("begins") - F.col("before") >= micros), 1).otherwise(0)
    visit = F.sum(starts).over(session.rangeBetween(Window.unboundedPreceding, 0))
    found = slots.withColumn("visit", visit).groupBy("session_id", "visit")
    found = found.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("requests"), F.count_distinct("Symbol").alias("symbols"))
    return found.select(
        "session_id", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "requests", "symbols"
    )


def stored_visits(spark: SparkSession, store_path: str, gap: dt.timedelta = GAP) -> DataFrame:
    """The visits of all requests stored so far."""
    return visits(spark.read.schema(_STORED).parquet(store_path), gap)

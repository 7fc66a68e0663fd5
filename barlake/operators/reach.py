"""Distinct sessions over any span of days, from sketches that are stored once.

Distinct counts do not add up: a session seen on two days counts once for both. A
HyperLogLog sketch per symbol and day can be merged instead, so a new span reads a
few bytes for each day and never the request log again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendar import utc_date
from barlake.functions.symbols import typed_symbol

# 2 ** 12 registers: about 1.6 % standard error, at most 4 kB for a symbol and day.
PRECISION = 12


def session_sketches(requests: DataFrame, precision: int = PRECISION) -> DataFrame:
    """One mergeable sketch of the sessions for every symbol and UTC day with requests.
    Requests logged twice change nothing. Columns: Symbol, day, sketch."""
    r = requests.select(typed_symbol("symbol").alias("Symbol"), utc_date("requested_at").alias("day"), "session_id")
    r = r.where(F.col("Symbol").isNotNull())
    return r.groupBy("Symbol", "day").agg(F.hll_sketch_agg("session_id", F.lit(precision)).alias("sketch"))


def reach_in_range(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct sessions that requested each symbol from ``first`` to
    ``last``, both included. Columns: Symbol, days (those with requests), sessions."""
    span = sketches.where(F.col("day").between(F.lit(first), F.lit(last)))
    return span.groupBy("Symbol").agg(
        F.count("day").alias("days"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sessions")
    )

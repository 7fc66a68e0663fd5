"""How the dashboard is used: requests by exchange, chart period and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendar import normalize_period, utc_date
from barlake.functions.symbols import ticker_symbol, typed_symbol
from barlake.operators.serving import unique_requests
from barlake.operators.skew import ROWS_PER_TASK, salted_join

DIMENSIONS = ("suffix", "period", "day")


def listing_on_day(symbol_days: DataFrame, universe: DataFrame) -> DataFrame:
    """The exchange that listed each symbol on a day. ``symbol_days`` holds distinct
    ``Symbol, day``; the result adds ``suffix`` for those that exactly one exchange
    listed then and leaves the others out.

    An equality join: a day meets only its own symbol's listings, of which a listing
    without an end covers every day from its start on."""
    listings = universe.select(ticker_symbol("ticker").alias("Symbol"), "suffix", "added_on", "removed_on").distinct()
    listed = (F.col("added_on") <= F.col("day")) & (F.col("removed_on").isNull() | (F.col("removed_on") > F.col("day")))
    fitting = symbol_days.join(listings, "Symbol").where(listed)
    # At most the few exchanges that share a symbol.
    found = fitting.groupBy("Symbol", "day").agg(F.collect_set("suffix").alias("_suffixes")).where(F.size("_suffixes") == 1)
    return found.select("Symbol", "day", F.col("_suffixes")[0].alias("suffix"))


def listing_at_request(requests: DataFrame, universe: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each request once, with the exchange that listed its symbol on its UTC day;
    ``suffix`` is NULL without a symbol, or if no or several exchanges did. Columns:
    request_id, session_id, Symbol, period, day, suffix."""
    r = unique_requests(requests, ("session_id", "symbol", "period", "requested_at")).select(
        "request_id",
        "session_id",
        typed_symbol("symbol").alias("Symbol"),
        normalize_period("period").alias("period"),
        utc_date("requested_at").alias("day"),
    )
    days = r.where(F.col("Symbol").isNotNull()).select("Symbol", "day").distinct()
    return salted_join(r, listing_on_day(days, universe), ["Symbol", "day"], ["request_id"], how="left", rows_per_task=rows_per_task)


def usage_cube(requests: DataFrame, universe: DataFrame) -> DataFrame:
    """Requests and distinct sessions for every combination of exchange, chart period
    and day, and for all their subtotals.

    ``level`` adds 4 if a row sums over ``suffix``, 2 over ``period`` and 1 over
    ``day``, which tells a subtotal from requests whose value is NULL. Requests are
    first counted by session, so the subtotals are taken of far fewer rows. Columns:
    level, suffix, period, day, requests, sessions."""
    r = listing_at_request(requests, universe)
    by_session = r.groupBy(*DIMENSIONS, "session_id").agg(F.count(F.lit(1)).alias("_requests"))
    totals = by_session.cube(*DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("_requests").alias("requests"), F.count_distinct("session_id").alias("sessions")
    )
    return totals.select("level", *DIMENSIONS, "requests", "sessions")

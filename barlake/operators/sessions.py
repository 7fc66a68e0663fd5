"""Trading sessions a symbol should have a bar for.

An exchange traded on a day when any of its symbols has a bar that day. A
symbol whose exchange traded on a day inside its own history (after its first
bar and before its last) but that has no bar then is missing a session. The
exchange of a symbol comes from the ticker list; a symbol listed on two
exchanges is left out, since its bars cannot be told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.symbols import ticker_suffix, ticker_symbol
from barlake.operators.bars import by_symbol_date, unique_bars


def symbol_exchanges(universe: DataFrame) -> DataFrame:
    """Symbols with exactly one exchange in the ticker list. Columns: Symbol,
    suffix."""
    pairs = universe.select(
        ticker_symbol("ticker").alias("Symbol"), ticker_suffix(F.trim("ticker")).alias("suffix")
    ).distinct()
    single = pairs.groupBy("Symbol").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    return pairs.join(single, "Symbol", "left_semi")


def missing_sessions(silver: DataFrame, universe: DataFrame) -> DataFrame:
    """Per symbol, the sessions of its exchange strictly between its first and
    last bar on which it has no bar. Columns: Symbol, suffix, Date.

    Each exchange's sessions are numbered by date. A symbol misses the numbers
    between those of two consecutive bars, so only gaps are expanded."""
    bars = unique_bars(silver).select("Symbol", "Date").join(symbol_exchanges(universe), "Symbol")
    by_date = Window.partitionBy("suffix").orderBy("Date")
    sessions = bars.select("suffix", "Date").distinct().withColumn("_number", F.row_number().over(by_date))
    last = F.lag("_number").over(by_symbol_date())
    gaps = bars.join(sessions, ["suffix", "Date"]).select("Symbol", "suffix", "_number", last.alias("_last"))
    gaps = gaps.where(F.col("_number") > F.col("_last") + 1)
    missed = gaps.select("Symbol", "suffix", F.explode(F.sequence(F.col("_last") + 1, F.col("_number") - 1)).alias("_number"))
    return missed.join(sessions, ["suffix", "_number"]).select("Symbol", "suffix", "Date")

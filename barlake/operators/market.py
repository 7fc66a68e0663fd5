"""Market-wide statistics.

The approximate ones use mergeable sketches: each map task builds a fixed-size sketch per
group and only sketches cross the shuffle, so a popular symbol or a busy day
costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.symbols import ticker_symbol, typed_symbol
from barlake.operators.bars import by_symbol_date, unique_bars
from barlake.operators.returns import simple_returns

# HyperLogLog++ relative standard deviation; 1 % keeps estimates well inside
# a 5 % error band.
SESSION_RSD = 0.01
# Percentile sketch accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.05, 0.5, 0.95)


def approx_session_reach(requests: DataFrame, rsd: float = SESSION_RSD) -> DataFrame:
    """Estimated distinct browser sessions per requested symbol over the whole
    log. Repeated log rows change nothing. Columns: Symbol, approx_sessions."""
    r = requests.select(typed_symbol("symbol").alias("Symbol"), "session_id").where(F.col("Symbol").isNotNull())
    return r.groupBy("Symbol").agg(F.approx_count_distinct("session_id", rsd).cast("double").alias("approx_sessions"))


def approx_return_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day, the count of non-NULL daily returns across symbols and their
    approximate 5th, 50th and 95th percentiles (each one of that day's
    returns). Columns: Date, n, p05, p50, p95."""
    r = simple_returns(silver).where(F.col("Daily_Return").isNotNull())
    q = F.percentile_approx("Daily_Return", list(QUANTILES), accuracy)
    g = r.groupBy("Date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("Date", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))])


def advance_decline(silver: DataFrame) -> DataFrame:
    """Market breadth per day: how many symbols closed up, down and unchanged
    against their previous bar, over days with at least one return.
    Columns: Date, advances, declines, unchanged."""
    r = simple_returns(silver).where(F.col("Daily_Return").isNotNull())
    ret = F.col("Daily_Return")
    return r.groupBy("Date").agg(
        F.count_if(ret > 0).alias("advances"),
        F.count_if(ret < 0).alias("declines"),
        F.count_if(ret == 0).alias("unchanged"),
    )


def sole_exchange(universe: DataFrame) -> DataFrame:
    """The exchange of every symbol that only one exchange has ever listed.
    Columns: Symbol, suffix."""
    listings = universe.select(ticker_symbol("ticker").alias("Symbol"), "suffix").distinct()
    # At most the few exchanges that share a symbol.
    found = listings.groupBy("Symbol").agg(F.collect_set("suffix").alias("_suffixes")).where(F.size("_suffixes") == 1)
    return found.select("Symbol", F.col("_suffixes")[0].alias("suffix"))


def exchange_index(bars: DataFrame, universe: DataFrame, keyed: bool = False) -> DataFrame:
    """An equal-weight index of each exchange, chained day by day from 100.

    A day's return is the mean over the exchange's symbols with a bar that day, each
    against its previous bar. Closes that are not finite or not above 0 are left out, as
    are symbols that no or several exchanges list. Columns: suffix, Date, symbols,
    Index_Return, Index_Level."""
    k = bars if keyed else unique_bars(bars)
    k = k.where((F.col("Close") > 0) & (F.col("Close") < float("inf"))).select("Symbol", "Date", "Close")
    change = (F.col("Close") / F.lag("Close").over(by_symbol_date()) - 1).alias("_return")
    returns = k.join(sole_exchange(universe), "Symbol").select("suffix", "Date", change).where(F.col("_return").isNotNull())
    days = returns.groupBy("suffix", "Date").agg(F.count("_return").alias("symbols"), F.avg("_return").alias("Index_Return"))
    so_far = Window.partitionBy("suffix").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("Index_Level", 100 * F.product(1 + F.col("Index_Return")).over(so_far))

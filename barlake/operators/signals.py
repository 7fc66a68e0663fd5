"""Trading signals tested on past bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import by_symbol_date, unique_bars, usable_closes

SHORT, LONG = 7, 21
#: One in so many candidates is held.
CANDIDATES_PER_HOLDING = 10


def crossover_backtest(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Holding a symbol while its 7-bar average is above its 21-bar average,
    against always holding it, from the 21st bar on and without costs.

    Bars whose close is not finite or not above 0 are left out, as are symbols
    of fewer than 22 bars. The averages are compared exactly, on the closes' decimal
    text, so equal ones are equal; only beyond 34 digits (see ``usable_closes``) are
    they compared as doubles. Columns: Symbol, held_bars, trades, Signal_Growth,
    Hold_Growth."""
    usable = usable_closes(bars, keyed)
    w = by_symbol_date()

    def above(close: str) -> F.Column:
        short, long = (F.sum(close).over(w.rowsBetween(1 - n, 0)) for n in (SHORT, LONG))
        return short * F.lit(LONG // SHORT) > long

    all_exact = F.count("Units").over(w.rowsBetween(1 - LONG, 0)) == LONG
    signals = usable.select(
        "*",
        F.row_number().over(w).alias("_n"),
        F.lead("Close").over(w).alias("_next"),
        F.when(all_exact, above("Units")).otherwise(above("Close")).alias("_above"),
    )
    signals = signals.withColumn("_held", (F.col("_n") >= LONG) & F.col("_above") & F.col("_next").isNotNull())
    signals = signals.withColumn("_starts", F.col("_held") & ~F.lag("_held", 1, False).over(w))
    return (
        signals.groupBy("Symbol")
        .agg(
            F.count_if("_held").alias("held_bars"),
            F.count_if("_starts").alias("trades"),
            F.coalesce(F.product(F.when(F.col("_held"), F.col("_next") / F.col("Close"))), F.lit(1.0)).alias("Signal_Growth"),
            (F.max_by("Close", "Date") / F.max(F.when(F.col("_n") == LONG, F.col("Close")))).alias("Hold_Growth"),
            F.max("_n").alias("_bars"),
        )
        .where(F.col("_bars") > LONG)
        .drop("_bars")
    )


def momentum_portfolio(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Holding the symbols that rose most over the past year, renewed monthly, against
    holding all of them in equal parts, without costs.

    At the end of a month the candidates are the symbols with a bar in it, in the month
    before and twelve months back. The tenth of them (rounded up) that rose most from
    the last to the second of these is held over the next month; the month just ended
    is left out of the ranking. A symbol without a bar in the next month returns 0. The
    newest month has no next one and gives no row. Closes that are not finite or not above 0 are left out.

    Bars shrink to one close per symbol and month before anything is ranked. Columns:
    month (the first day of the month in which the portfolio is held), candidates,
    held, Portfolio_Return, Market_Return, Portfolio_Growth, Market_Growth."""
    k = bars if keyed else unique_bars(bars)
    k = k.where((F.col("Close") > 0) & (F.col("Close") < float("inf")))
    # Months are numbered, so that a window range can step over missing ones.
    number = (F.year("Date") * 12 + F.month("Date")).alias("_m")
    months = k.groupBy("Symbol", number).agg(F.max_by("Close", "Date").alias("_close"))
    own = Window.partitionBy("Symbol").orderBy("_m")

    def close(months_on: int) -> F.Column:
        return F.first("_close").over(own.rangeBetween(months_on, months_on))

    judged = months.select(
        "Symbol", "_m", (close(-1) / close(-12)).alias("_rise"), F.coalesce(close(1) / F.col("_close") - 1, F.lit(0.0)).alias("_return")
    )
    month = Window.partitionBy("_m")
    rank = F.row_number().over(month.orderBy(F.desc_nulls_last("_rise"), "Symbol"))
    candidates = F.count("_rise").over(month)
    is_held = F.col("_rise").isNotNull() & (F.col("_rank") <= F.ceil(F.col("_candidates") / CANDIDATES_PER_HOLDING))
    ranked = judged.withColumns({"_rank": rank, "_candidates": candidates}).withColumn("_held", is_held)
    by_month = ranked.groupBy("_m").agg(
        F.count("_rise").alias("candidates"),
        F.count_if("_held").alias("held"),
        F.avg(F.when(F.col("_held"), F.col("_return"))).alias("Portfolio_Return"),
        F.avg(F.when(F.col("_rise").isNotNull(), F.col("_return"))).alias("Market_Return"),
    )
    # From here on there is one row per calendar month.
    newest = F.max("_m").over(Window.partitionBy())
    held = by_month.withColumn("_newest", newest).where("_m < _newest AND candidates > 0")
    so_far = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    return held.select(
        F.make_date(F.floor(F.col("_m") / 12).cast("int"), F.col("_m") % 12 + 1, F.lit(1)).alias("month"),
        "candidates",
        "held",
        "Portfolio_Return",
        "Market_Return",
        F.product(1 + F.col("Portfolio_Return")).over(so_far).alias("Portfolio_Growth"),
        F.product(1 + F.col("Market_Return")).over(so_far).alias("Market_Growth"),
    )

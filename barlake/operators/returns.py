"""Previous close and daily returns.

"Previous" means the symbol's previous bar, however long the gap: nothing
fills calendar gaps. All functions take silver bars and key them first
(``unique_bars``) unless ``keyed=True`` says the caller already did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.prices import log_return, simple_return
from barlake.operators.bars import by_symbol_date, unique_bars


def _keyed(bars: DataFrame, keyed: bool) -> DataFrame:
    return bars if keyed else unique_bars(bars)


def previous_close(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Every bar with the close of the same symbol's previous bar (NULL for the
    first). Columns: Symbol, Date, Close, Previous_Close."""
    k = _keyed(bars, keyed)
    return k.select("Symbol", "Date", "Close", F.lag("Close").over(by_symbol_date()).alias("Previous_Close"))


def simple_returns(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Every bar's simple return; NULL for the first bar and after a zero
    close. Columns: Symbol, Date, Daily_Return."""
    p = previous_close(bars, keyed)
    return p.select("Symbol", "Date", simple_return("Close", "Previous_Close").alias("Daily_Return"))


def log_returns(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Every bar's log return; NULL for the first bar, after a zero close and
    when the ratio is not positive. Columns: Symbol, Date, Log_Return."""
    p = previous_close(bars, keyed)
    return p.select("Symbol", "Date", log_return("Close", "Previous_Close").alias("Log_Return"))


def drop_first_bar(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Bars that have a previous close: a symbol with n bars gives n - 1 rows.
    Columns: Symbol, Date, Close, Previous_Close."""
    return previous_close(bars, keyed).where(F.col("Previous_Close").isNotNull())


def daily_returns(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Gold ``daily_returns``: every bar after each symbol's first with its
    simple and log return. Columns: Symbol, Date, Close, Previous_Close,
    Daily_Return, Log_Return."""
    return drop_first_bar(bars, keyed).select(
        "Symbol",
        "Date",
        "Close",
        "Previous_Close",
        simple_return("Close", "Previous_Close").alias("Daily_Return"),
        log_return("Close", "Previous_Close").alias("Log_Return"),
    )

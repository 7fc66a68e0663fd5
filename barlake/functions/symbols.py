"""Ticker and symbol expressions.

A ticker is ``SYMBOL.SUFFIX`` (sometimes ``SYMBOL.B.SUFFIX``). The symbol names
the bronze folder and the silver partition; the suffix names the exchange.
The dot is always a literal character: ``substring_index`` never treats it as
a pattern, unlike ``split``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ticker_symbol(ticker, trim: bool = True) -> Column:
    """Text before the first dot, case kept; ``ABCDE.B.NX`` gives ``ABCDE``.

    ``trim`` removes leading and trailing ASCII spaces first, which configured
    tickers sometimes carry.
    """
    t = _col(ticker)
    if trim:
        t = F.trim(t)
    return F.substring_index(t, ".", 1)


def ticker_suffix(ticker) -> Column:
    """Exchange code: the text after the last dot."""
    return F.substring_index(_col(ticker), ".", -1)


def typed_symbol(typed) -> Column:
    """Symbol a dashboard user meant: trimmed, cut before the first dot and
    upper-cased, so ``' abcde.nx '`` and ``ABCDE`` agree. Empty gives NULL."""
    s = F.upper(F.substring_index(F.trim(_col(typed)), ".", 1))
    return F.when(s != F.lit(""), s)

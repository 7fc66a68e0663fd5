"""Price arithmetic as Column expressions.

Every division is guarded: a zero divisor gives NULL instead of an error (ANSI
mode) or infinity, and a logarithm of a ratio that is not positive gives NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COLUMNS = ("Open", "High", "Low", "Close")

# Trading sessions per year used to annualise a daily deviation.
PERIODS_PER_YEAR = 252


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_price(c, scale: int = 2) -> Column:
    """Half-up rounding on the double's shortest decimal text, kept a double.

    Spark's ``round`` works on that text, so 1.005 gives 1.01, 2.675 gives 2.68
    and -1.005 gives -1.01; NaN stays NaN and NULL stays NULL.
    """
    return F.round(_col(c), scale)


def simple_return(close, previous) -> Column:
    """``(close - previous) / previous``; NULL when ``previous`` is 0 or NULL."""
    c, p = _col(close), _col(previous)
    return F.try_divide(c - p, p)


def log_return(close, previous) -> Column:
    """``ln(close / previous)``; NULL when the divisor is 0 or the ratio is not
    positive."""
    ratio = F.try_divide(_col(close), _col(previous))
    return F.when(ratio > 0, F.ln(ratio))


def annualize(daily_deviation, periods_per_year: int = PERIODS_PER_YEAR) -> Column:
    """Scale a daily standard deviation by the square root of periods per year."""
    return _col(daily_deviation) * F.lit(math.sqrt(periods_per_year))


def implied_previous_close(latest_close, return_1d) -> Column:
    """Previous close recovered from a close and its simple return:
    ``close / (1 + return)``; NULL when the return is NULL or -1."""
    return F.try_divide(_col(latest_close), F.lit(1.0) + _col(return_1d))

"""Display text for quote cards.

Values are rounded half up to two places on the double's shortest decimal
text, then printed with exactly two decimals and no thousands separator.
Casting a double to ``decimal(38,2)`` does both; ``try_cast`` turns NaN and
overflow into NULL, and NULL stays NULL instead of printing ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency sign printed on quote cards (Indian rupee).
RUPEE_SIGN = "₹"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def two_decimals(c) -> Column:
    """``1234.5`` gives ``'1234.50'``, ``2.675`` gives ``'2.68'``."""
    return _col(c).try_cast("decimal(38,2)").cast("string")


def money_text(c, sign: str = RUPEE_SIGN) -> Column:
    """Currency sign followed by the two-decimal value."""
    return F.concat(F.lit(sign), two_decimals(c))


def percent_text(c) -> Column:
    """Two-decimal value followed by ``%``; ``-20`` gives ``'-20.00%'``."""
    return F.concat(two_decimals(c), F.lit("%"))

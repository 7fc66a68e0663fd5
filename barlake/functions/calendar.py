"""Calendar arithmetic: horizons, chart periods and session-independent dates.

Horizons count back from a date: ``1w`` is 7 days; the month horizons use
``add_months``, which clamps a day past the target month's end to its last day
(2024-03-31 less one month is 2024-02-29; 2024-04-30 less one month is
2024-03-30). Instants are reduced to dates through epoch arithmetic, so no
result depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Summary horizons and their look-back: ("days", n) or ("months", n).
HORIZONS = {
    "1w": ("days", 7),
    "1m": ("months", 1),
    "3m": ("months", 3),
    "6m": ("months", 6),
    "1y": ("months", 12),
    "5y": ("months", 60),
}

# Chart periods: the horizons plus "max", which starts on a fixed date.
MAX_PERIOD_START = dt.date(2000, 1, 1)
CHART_PERIODS = tuple(HORIZONS) + ("max",)
DEFAULT_PERIOD = "1m"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def horizon_cutoff(date, horizon: str) -> Column:
    """``date`` minus the horizon's look-back."""
    unit, n = HORIZONS[horizon]
    d = _col(date)
    return F.date_sub(d, n) if unit == "days" else F.add_months(d, -n)


def python_period_start(period: str, as_of: dt.date) -> dt.date:
    """First chart date of ``period`` counted back from ``as_of`` (driver-side
    parameter binding for a single request). Unknown labels raise ValueError."""
    if period == "max":
        return MAX_PERIOD_START
    if period not in HORIZONS:
        raise ValueError(f"invalid period {period!r}; choose from {', '.join(CHART_PERIODS)}")
    unit, n = HORIZONS[period]
    if unit == "days":
        return as_of - dt.timedelta(days=n)
    month = as_of.month - 1 - n
    year = as_of.year + month // 12
    month = month % 12 + 1
    last = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last))


def normalize_period(label) -> Column:
    """Trimmed, lower-cased period label; NULL or empty becomes ``1m``."""
    p = F.lower(F.trim(_col(label)))
    return F.when(p.isNull() | (p == F.lit("")), F.lit(DEFAULT_PERIOD)).otherwise(p)


def period_start(label, day) -> Column:
    """First date a chart of period ``label`` shows when asked on ``day``;
    NULL for a label outside ``CHART_PERIODS``. ``label`` must be normalized."""
    lab, d = _col(label), _col(day)
    expr = F.when(lab == F.lit("max"), F.lit(MAX_PERIOD_START))
    for name in HORIZONS:
        expr = expr.when(lab == F.lit(name), horizon_cutoff(d, name))
    return expr


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return local_date(ts, F.lit(0))


def local_date(ts, offset_minutes) -> Column:
    """Calendar date of an instant at a fixed UTC offset in minutes."""
    micros = F.unix_micros(_col(ts)) + _col(offset_minutes).cast("long") * F.lit(60_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def date_text(d) -> Column:
    """``YYYY-MM-DD`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM-dd")

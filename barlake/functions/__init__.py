"""Column expressions: symbols, prices, calendar, bronze parsing and display text."""

from barlake.functions.calendar import (
    CHART_PERIODS,
    HORIZONS,
    horizon_cutoff,
    local_date,
    normalize_period,
    period_start,
    utc_date,
    utc_hour,
)
from barlake.functions.formatting import money_text, percent_text, two_decimals
from barlake.functions.payload import BRONZE_READ_SCHEMA, bad_fields, parse_element, strict_date
from barlake.functions.prices import (
    annualize,
    implied_previous_close,
    log_return,
    round_price,
    simple_return,
)
from barlake.functions.symbols import ticker_suffix, ticker_symbol, typed_symbol

__all__ = [
    "BRONZE_READ_SCHEMA",
    "CHART_PERIODS",
    "HORIZONS",
    "annualize",
    "bad_fields",
    "horizon_cutoff",
    "implied_previous_close",
    "local_date",
    "log_return",
    "money_text",
    "normalize_period",
    "parse_element",
    "percent_text",
    "period_start",
    "round_price",
    "simple_return",
    "strict_date",
    "ticker_suffix",
    "ticker_symbol",
    "two_decimals",
    "typed_symbol",
    "utc_date",
    "utc_hour",
]

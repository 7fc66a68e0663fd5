"""Dashboard reads: quote cards, chart series and request answers.

A chart shows a symbol's close and moving averages from the start of a period
(``1w 1m 3m 6m 1y 5y max``) with no upper bound. Averages are always taken
over the full history and filtered afterwards. A logged request names its
symbol as typed, so it is trimmed, cut before the first dot and upper-cased.

Request-wide functions answer every logged request in one distributed job
instead of one query per request. Requests are de-duplicated by
``request_id`` first (the log repeats some rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import normalize_period, period_start, python_period_start, utc_date
from barlake.functions.formatting import money_text, percent_text
from barlake.functions.prices import implied_previous_close as implied_close
from barlake.functions.symbols import typed_symbol
from barlake.operators.bars import unique_bars
from barlake.operators.rolling import moving_averages
from barlake.operators.skew import ROWS_PER_TASK, SALT, salted_join
from barlake.operators.summary import latest_date

QUOTE_FIGURES = ("Price", "Open", "Previous_Close", "High", "Low", "High_52W", "Low_52W")

# A chart request emits up to a symbol's whole history (about 7,000 daily bars
# over 27 years), so one task takes at most this many requests of a symbol.
CHART_REQUESTS_PER_TASK = 10_000


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def unique_requests(requests: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Each request once, with ``columns`` (default: all). Rows sharing a
    ``request_id`` are identical copies, so a distinct over the needed columns
    keeps one row per request: a hash aggregation that collapses copies
    map-side and shuffles only those columns."""
    cols = [c for c in (columns or requests.columns) if c != "request_id"]
    return requests.select("request_id", *cols).distinct()


def summary_lookup(summary: DataFrame, symbol: str) -> DataFrame:
    """The summary row of ``symbol`` compared exactly; none when unknown."""
    return summary.where(F.col("Symbol") == F.lit(symbol))


def symbol_bars(silver: DataFrame, symbol: str) -> DataFrame:
    """Silver rows of one symbol; the predicate reaches the Parquet scan and
    prunes a symbol-partitioned table to one folder."""
    return silver.where(F.col("Symbol") == F.lit(symbol))


def date_range_filter(silver: DataFrame, symbol: str, start) -> DataFrame:
    """One symbol's moving-average rows dated on or after ``start``. The
    averages use the bars before ``start`` too. Columns: Symbol, Date, Close,
    Moving_Average_7, Moving_Average_21."""
    ma = moving_averages(symbol_bars(silver, symbol))
    return ma.where(F.col("Date") >= F.lit(_date(start)))


def order_by_date(silver: DataFrame, symbol: str) -> DataFrame:
    """One symbol's closes in ascending date order. Columns: Date, Close."""
    return unique_bars(symbol_bars(silver, symbol)).select("Date", "Close").orderBy("Date")


def chart_series(averages: DataFrame, symbol: str, period: str = "1m", as_of=None) -> DataFrame:
    """Chart series of one symbol from the moving averages of its whole history, for
    ``period`` counted back from ``as_of`` (default today), ascending by date. Unknown
    periods raise ValueError. Columns: Date, Close, Moving_Average_7,
    Moving_Average_21."""
    start = python_period_start(period, _date(as_of) if as_of is not None else dt.date.today())
    return (
        symbol_bars(averages, symbol)
        .where(F.col("Date") >= F.lit(start))
        .select("Date", "Close", "Moving_Average_7", "Moving_Average_21")
        .orderBy("Date")
    )


def price_history(silver: DataFrame, symbol: str, period: str = "1m", as_of=None) -> DataFrame:
    """``chart_series`` of one symbol, its averages computed from silver."""
    return chart_series(moving_averages(symbol_bars(silver, symbol)), symbol, period, as_of)


def request_periods(requests: DataFrame) -> DataFrame:
    """Each request's normalized period label, chart start and validity.
    Columns: request_id, period, start_date, valid."""
    r = unique_requests(requests, ("period", "requested_at")).select(
        "request_id", normalize_period("period").alias("period"), "requested_at"
    )
    start = period_start("period", utc_date("requested_at"))
    return r.select("request_id", "period", start.alias("start_date"), start.isNotNull().alias("valid"))


def price_history_for_requests(
    requests: DataFrame, silver: DataFrame, rows_per_task: int = CHART_REQUESTS_PER_TASK
) -> DataFrame:
    """Chart series of every logged request: its symbol's rows from its
    period's start. Invalid periods and unknown symbols give no rows.
    Columns: request_id, Symbol, Date, Close, Moving_Average_7,
    Moving_Average_21.

    The join is an equi-join on Symbol with a range condition on Date; each
    request meets only its own symbol's bars. A popular symbol's requests are
    spread over several tasks, each with a copy of that symbol's bars
    (``salted_join``). Averages are taken on those copies, so that they and the
    join share one shuffle.
    """
    r = unique_requests(requests, ("symbol", "period", "requested_at")).select(
        "request_id",
        typed_symbol("symbol").alias("Symbol"),
        period_start(normalize_period("period"), utc_date("requested_at")).alias("_start"),
    ).where(F.col("Symbol").isNotNull() & F.col("_start").isNotNull())
    bars = unique_bars(silver)
    j = salted_join(
        r, bars, ["Symbol"], ["request_id"], bars["Date"] >= r["_start"], rows_per_task=rows_per_task,
        derive=lambda copies: moving_averages(copies, keyed=True, copy=(SALT,)),
    )
    return j.select("request_id", "Symbol", "Date", "Close", "Moving_Average_7", "Moving_Average_21")


def summary_for_requests(requests: DataFrame, summary: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every request whose typed symbol has a summary row, with that row's
    headline figures. Columns: request_id, Symbol, Latest_Date, Latest_Close,
    return_1d, High_52W, Low_52W, Volatility."""
    r = unique_requests(requests, ("symbol",)).select("request_id", typed_symbol("symbol").alias("Symbol"))
    s = summary.select("Symbol", "Latest_Date", "Latest_Close", "return_1d", "High_52W", "Low_52W", "Volatility")
    return salted_join(r, s, ["Symbol"], ["request_id"], rows_per_task=rows_per_task).select(
        "request_id", "Symbol", "Latest_Date", "Latest_Close", "return_1d", "High_52W", "Low_52W", "Volatility"
    )


def asof_prices(requests: DataFrame, silver: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """For each request, the requested symbol's last close on or before the
    request's UTC date, with no staleness limit. Columns: request_id, Symbol,
    Date, Close (NULL when no such bar).

    A backward as-of join without a range join: requests are reduced to
    distinct (Symbol, day) probes, probes and bars are merged in one date
    order per symbol, and each probe carries the last bar seen. The probe
    answers (one row per symbol and day) are then joined back to requests on
    an equi-key, so a popular symbol's requests never pile up in the window,
    and a popular (symbol, day) is spread over several tasks.
    """
    r = unique_requests(requests, ("symbol", "requested_at")).select(
        "request_id", typed_symbol("symbol").alias("Symbol"), utc_date("requested_at").alias("_day")
    )
    probes = r.where(F.col("Symbol").isNotNull()).select("Symbol", F.col("_day").alias("Date")).distinct()
    bars = unique_bars(silver).select("Symbol", "Date", "Close")
    merged = bars.select(
        "Symbol", "Date", F.lit(0).alias("_probe"), F.struct("Date", "Close").alias("_bar")
    ).unionByName(
        probes.select(
            "Symbol", "Date", F.lit(1).alias("_probe"), F.lit(None).cast("struct<Date:date,Close:double>").alias("_bar")
        )
    )
    w = Window.partitionBy("Symbol").orderBy("Date", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.select("Symbol", "Date", "_probe", F.last("_bar", ignorenulls=True).over(w).alias("_last"))
    answers = carried.where(F.col("_probe") == 1).select(
        "Symbol", F.col("Date").alias("_day"), F.col("_last.Date").alias("Date"), F.col("_last.Close").alias("Close")
    )
    joined = salted_join(r, answers, ["Symbol", "_day"], ["request_id"], how="left", rows_per_task=rows_per_task)
    return joined.select("request_id", "Symbol", "Date", "Close")


def quote_card(summary: DataFrame) -> DataFrame:
    """Quote card figures of every summary row. Columns: Symbol, Price,
    Change_Pct, Open, Previous_Close, High, Low, High_52W, Low_52W."""
    return summary.select(
        "Symbol",
        F.col("Latest_Close").alias("Price"),
        (F.col("return_1d") * F.lit(100)).alias("Change_Pct"),
        F.col("Latest_Open").alias("Open"),
        implied_close("Latest_Close", "return_1d").alias("Previous_Close"),
        F.col("Latest_High").alias("High"),
        F.col("Latest_Low").alias("Low"),
        "High_52W",
        "Low_52W",
    )


def format_quote(card: DataFrame) -> DataFrame:
    """Quote card as display text: prices with the rupee sign and two
    decimals, the change as a percentage. NULL figures stay NULL."""
    return card.select(
        "Symbol",
        money_text("Price").alias("Price_Text"),
        percent_text("Change_Pct").alias("Change_Text"),
        *[money_text(c).alias(f"{c}_Text") for c in QUOTE_FIGURES if c != "Price"],
    )


def implied_previous_close(summary: DataFrame) -> DataFrame:
    """Previous close recovered from each summary row. Columns: Symbol,
    Latest_Close, return_1d, Implied_Previous_Close."""
    return summary.select(
        "Symbol",
        "Latest_Close",
        "return_1d",
        implied_close("Latest_Close", "return_1d").alias("Implied_Previous_Close"),
    )


def stale_symbols(silver: DataFrame, as_of) -> DataFrame:
    """Symbols whose latest bar is more than 7 days before ``as_of``, so a
    one-week chart would be empty. Columns: Symbol, Latest_Date, days_behind."""
    a = F.lit(_date(as_of))
    latest = latest_date(silver)
    return latest.where(F.col("Latest_Date") < F.date_sub(a, 7)).select(
        "Symbol", "Latest_Date", F.datediff(a, F.col("Latest_Date")).alias("days_behind")
    )


def smallest_symbol(silver: DataFrame) -> str | None:
    """The smallest Symbol in byte order, the default symbol of a lookup."""
    row = silver.agg(F.min("Symbol")).first()
    return row[0] if row else None


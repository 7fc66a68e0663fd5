"""Runnable jobs over a folder of lake tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the lake's
tables as ``<name>.parquet`` (``daily_bars`` is silver, ``bar_snapshots``
bronze, ``fetched_bars`` the vendor fetch, ``universe`` the ticker list,
``exchanges`` the exchange list and ``chart_requests`` the dashboard log),
and returns a DataFrame. Parameters have defaults for the sample lake's
latest run; pass them to run another day.

Jobs that write put their tables in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back. Those that land
or refresh a run date take a ``lake_root`` to keep instead; serving jobs given
the same ``lake_root`` read its stored summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.calendar import date_text, local_date
from barlake.functions.prices import PERIODS_PER_YEAR
from barlake.functions.symbols import ticker_suffix
from barlake.operators import (
    audit, cleaning, correlation, history, market, outliers, profile, quality, reach, returns, rolling, serving, sessions, signals, snapshots,
    suggestions, summary, usage, versions,
)
from barlake.plans import backfill, pipeline, release
from barlake.sources import bronze, lake
from barlake.sources.tables import broadcast_if_small, read_table, silver_bars, spread_for_parsing, table_path
from barlake.sources.workspace import fresh_dir

# The sample lake's latest run date and default as-of dates.
RUN_DATE = dt.date(2026, 12, 31)
AS_OF = dt.date(2026, 12, 31)
POINT_IN_TIME = dt.date(2026, 6, 30)
LATEST_SESSION = dt.date(2026, 12, 30)
CHART_START = dt.date(2026, 1, 1)
CHART_PERIOD = "1m"
REACH_START = dt.date(2026, 12, 1)


def _snapshots(spark, tables_dir):
    # Snapshot payloads are parsed: spread a few-split scan over the cores.
    return spread_for_parsing(read_table(spark, tables_dir, "bar_snapshots"))


def _snapshot_keys(spark, tables_dir):
    # Snapshot rows whose payload is not parsed.
    return read_table(spark, tables_dir, "bar_snapshots")


def _summary(spark, tables_dir, lake_root=None):
    if lake_root:
        return _stored_gold(spark, lake_root, "ohlcv_summary")
    return summary.ohlcv_summary(silver_bars(spark, tables_dir))


def _stored_gold(spark, lake_root, table):
    # Refreshed and backfilled lakes and published releases hold the gold tables.
    return spark.read.parquet(f"{lake.current_tables(spark, lake_root)}/gold/{table}")


def _default_symbol(silver: DataFrame, symbol: str | None) -> str:
    return symbol if symbol is not None else serving.smallest_symbol(silver)


# Bronze parsing and cleaning.


def scan_bronze_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed element parsed with the fixed eight-field schema."""
    return cleaning.parse_snapshots(_snapshots(spark, tables_dir))


def project_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, prices and volume of every landed element, unrounded."""
    return cleaning.project_ohlcv(cleaning.parse_snapshots(_snapshots(spark, tables_dir)))


def tag_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed element's date with the symbol of its folder."""
    e = cleaning.parse_snapshots(_snapshots(spark, tables_dir), keep=("run_date", "symbol", "pos"))
    return cleaning.tag_symbol(e).select("run_date", "pos", "Date", "Symbol")


def drop_incomplete_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed elements whose four prices are present and not NaN, unrounded."""
    e = cleaning.project_ohlcv(cleaning.parse_snapshots(_snapshots(spark, tables_dir)))
    return cleaning.drop_incomplete_bars(e)


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows from every landed element: rounded to cents, incomplete bars dropped."""
    e = cleaning.parse_snapshots(_snapshots(spark, tables_dir), keep=("symbol",))
    return cleaning.clean_bars(e)


def round_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor prices rounded half up to cents."""
    f = read_table(spark, tables_dir, "fetched_bars")
    prices = ("open", "high", "low", "close")
    return cleaning.round_prices(f.select("ticker", "bar_time", *prices), prices)


def union_symbols(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """One run date's elements of all symbols in one frame, duplicates kept."""
    day = _snapshots(spark, tables_dir).where(F.col("run_date") == F.lit(run_date))
    e = cleaning.project_ohlcv(cleaning.parse_snapshots(day, keep=("symbol", "pos")))
    return e.select(F.col("symbol").alias("Symbol"), "pos", "Date", "Open", "High", "Low", "Close", "Volume")


def corporate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividend and split events carried by landed elements, once per snapshot."""
    return cleaning.corporate_actions(_snapshots(spark, tables_dir))


def quarantine_bad_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements with unusable fields, stored as a quarantine table beside
    silver (never in it) and read back."""
    bad = cleaning.quarantine_bad_elements(_snapshots(spark, tables_dir))
    return lake.materialize(bad, fresh_dir(spark, "quarantine") + "/bronze_quarantine")


def silver_audit(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Silver compared with the newest snapshots, stored as a table and read
    back. With ``strict`` a symbol that differs raises."""
    found = audit.silver_audit(silver_bars(spark, tables_dir), _snapshots(spark, tables_dir))
    stored = lake.materialize(found, fresh_dir(spark, "audit") + "/silver_audit")
    if strict:
        audit.require_match(stored)
    return stored


# Universe and snapshot checks.


def normalize_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configured ticker with the symbol that names its folders and rows."""
    return snapshots.normalize_symbol(read_table(spark, tables_dir, "universe"))


def format_bar_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor bar's local calendar date at its exchange."""
    f = read_table(spark, tables_dir, "fetched_bars").select("ticker", "bar_time", ticker_suffix("ticker").alias("suffix"))
    # One row per exchange: broadcast after checking that it is small.
    ex = broadcast_if_small(read_table(spark, tables_dir, "exchanges").select("suffix", "utc_offset_minutes"))
    j = f.join(ex, "suffix")
    d = local_date("bar_time", "utc_offset_minutes")
    return j.select("ticker", "bar_time", d.alias("bar_date"), date_text(d).alias("bar_date_text"))


def ticker_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that two or more configured tickers map to."""
    return snapshots.ticker_collisions(read_table(spark, tables_dir, "universe"))


def latest_snapshot_per_symbol(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Each landed symbol's newest run date on or before a day, its size and snapshot count."""
    return snapshots.latest_snapshot_per_symbol(_snapshot_keys(spark, tables_dir), run_date)


def missing_snapshots(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Symbols listed on a run date with no snapshot landed that day."""
    return snapshots.missing_snapshots(read_table(spark, tables_dir, "universe"), _snapshot_keys(spark, tables_dir), run_date)


def snapshot_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars restated or added between each symbol's consecutive snapshots."""
    return snapshots.snapshot_restatements(_snapshots(spark, tables_dir))


def missing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, days its exchange traded inside its history without a bar."""
    return sessions.missing_sessions(silver_bars(spark, tables_dir), read_table(spark, tables_dir, "universe"))


def restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and consecutive snapshots, restated bars and changed daily returns."""
    return snapshots.restatement_impact(_snapshots(spark, tables_dir))


def symbols_without_silver(spark: SparkSession, tables_dir: str, day=RUN_DATE) -> DataFrame:
    """Listed symbols missing from silver, and silver symbols no longer listed."""
    return snapshots.symbols_without_silver(read_table(spark, tables_dir, "universe"), silver_bars(spark, tables_dir), day)


# Quality.


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (Symbol, Date) key of silver found on two or more rows."""
    return quality.check_unique_key(silver_bars(spark, tables_dir))


def check_ohlc_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each of the five price-order assertions."""
    return quality.check_ohlc_consistency(silver_bars(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of each silver column."""
    return quality.check_not_null(silver_bars(spark, tables_dir))


def check_positive_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose open, high, low or close is 0 or less, or NaN."""
    return quality.check_positive_prices(silver_bars(spark, tables_dir))


def check_volume_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a negative volume."""
    return quality.check_volume_range(silver_bars(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eighteen assertions, stored as the run's report table."""
    report = quality.quality_report(silver_bars(spark, tables_dir))
    return lake.materialize(report, fresh_dir(spark, "quality") + "/quality_report")


def quality_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violating silver rows, stored as a quarantine table."""
    rows = quality.quality_violations(silver_bars(spark, tables_dir))
    return lake.materialize(rows, fresh_dir(spark, "quality") + "/silver_quarantine")


# Gold models.


def previous_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with the previous bar's close."""
    return returns.previous_close(silver_bars(spark, tables_dir))


def simple_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's simple return against the previous bar."""
    return returns.simple_returns(silver_bars(spark, tables_dir))


def log_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's log return against the previous bar."""
    return returns.log_returns(silver_bars(spark, tables_dir))


def drop_first_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with a previous close, each symbol's first bar removed."""
    return returns.drop_first_bar(silver_bars(spark, tables_dir))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily_returns, stored as a fully replaced table and read back."""
    model = returns.daily_returns(silver_bars(spark, tables_dir))
    return lake.materialize(model, fresh_dir(spark, "gold") + "/daily_returns")


def moving_average_7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's close with its 7-bar moving average."""
    return rolling.moving_averages(silver_bars(spark, tables_dir), lengths=(7,))


def moving_average_21(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's close with its 21-bar moving average."""
    return rolling.moving_averages(silver_bars(spark, tables_dir), lengths=(21,))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold moving_average, stored as a fully replaced table and read back."""
    model = rolling.moving_averages(silver_bars(spark, tables_dir))
    return lake.materialize(model, fresh_dir(spark, "gold") + "/moving_average")


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of the last 30 log returns at every bar after the first."""
    return rolling.rolling_deviation(silver_bars(spark, tables_dir))


def annualize_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 30-return volatility at every bar, annualised by the square root of 252."""
    return rolling.rolling_volatility(silver_bars(spark, tables_dir), periods_per_year=PERIODS_PER_YEAR)


def ohlcv_summary(spark: SparkSession, tables_dir: str, fill_short_history: bool = False) -> DataFrame:
    """Gold ohlcv_summary, stored as a fully replaced table and read back.
    Returns over more than a symbol's history are NULL, or with
    ``fill_short_history`` the return since its first bar."""
    model = _summary(spark, tables_dir)
    if fill_short_history:
        model = history.fill_short_horizons(model, returns_since_listing(spark, tables_dir))
    return lake.materialize(model, fresh_dir(spark, "gold") + "/ohlcv_summary")


def returns_since_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For symbols too young for some summary return, the return since their first bar."""
    return history.returns_since_listing(silver_bars(spark, tables_dir))


def weekly_monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars rolled up to weeks and calendar months."""
    return history.weekly_monthly_bars(silver_bars(spark, tables_dir))


def split_adjusted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices as traded, adjusted for the splits and dividends of the newest snapshots."""
    events = history.latest_events(_snapshots(spark, tables_dir))
    return history.split_adjusted_history(read_table(spark, tables_dir, "traded_bars"), events)


def assemble_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary built from its parts with joins on Symbol."""
    return summary.assemble_summary(silver_bars(spark, tables_dir))


def summary_as_of(spark: SparkSession, tables_dir: str, as_of=POINT_IN_TIME) -> DataFrame:
    """The per-symbol summary from bars dated on or before a point in time."""
    return summary.summary_as_of(silver_bars(spark, tables_dir), as_of)


def materialize_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """daily_returns stored as a fully rebuilt table; later reads use the
    stored table."""
    model = returns.daily_returns(silver_bars(spark, tables_dir))
    return lake.materialize(model, fresh_dir(spark, "gold") + "/daily_returns")


def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest bar date."""
    return summary.latest_date(silver_bars(spark, tables_dir))


def attach_latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed bar with its symbol's latest date."""
    return summary.attach_latest_date(silver_bars(spark, tables_dir))


def latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole bar at each symbol's latest date."""
    return summary.latest_bar(silver_bars(spark, tables_dir))


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return and annualised volatility at each symbol's latest bar."""
    return summary.latest_metrics(silver_bars(spark, tables_dir))


def calendar_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest date and the cutoff date of every summary horizon."""
    return summary.calendar_cutoffs(silver_bars(spark, tables_dir))


def rank_before_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and horizon, the bars on or before the cutoff ranked newest first."""
    return summary.rank_before_cutoff(silver_bars(spark, tables_dir))


def top1_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and horizon, the anchor bar on or before the cutoff."""
    return summary.top1_per_symbol(silver_bars(spark, tables_dir))


def pivot_anchor_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's six horizon anchor closes as columns."""
    return summary.pivot_anchor_prices(silver_bars(spark, tables_dir))


def period_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's cumulative return over one week to five years."""
    return summary.period_returns(silver_bars(spark, tables_dir))


def trailing_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's bars within the year ending at its latest bar."""
    return summary.trailing_year(silver_bars(spark, tables_dir))


def high_low_52w(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's highest and lowest close over the year ending at its latest bar."""
    return summary.high_low_52w(silver_bars(spark, tables_dir))


# Serving.


def summary_lookup(spark: SparkSession, tables_dir: str, symbol: str | None = None, lake_root: str | None = None) -> DataFrame:
    """One symbol's summary row (default: the smallest symbol)."""
    if lake_root:
        stored = _stored_gold(spark, lake_root, "ohlcv_summary")
        return serving.summary_lookup(stored, _default_symbol(stored, symbol))
    silver = silver_bars(spark, tables_dir)
    s = _default_symbol(silver, symbol)
    return summary.ohlcv_summary(serving.symbol_bars(silver, s))


def date_range_filter(
    spark: SparkSession, tables_dir: str, symbol: str | None = None, start=CHART_START, lake_root: str | None = None
) -> DataFrame:
    """One symbol's moving-average rows from a start date on (default: the smallest symbol, 2026-01-01)."""
    if lake_root:
        stored = _stored_gold(spark, lake_root, "moving_average")
        return serving.symbol_bars(stored, _default_symbol(stored, symbol)).where(F.col("Date") >= F.lit(start))
    silver = silver_bars(spark, tables_dir)
    return serving.date_range_filter(silver, _default_symbol(silver, symbol), start)


def order_by_date(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    """One symbol's closes in ascending date order (default: the smallest symbol)."""
    silver = silver_bars(spark, tables_dir)
    return serving.order_by_date(silver, _default_symbol(silver, symbol))


def price_history(
    spark: SparkSession, tables_dir: str, symbol: str | None = None, period: str = CHART_PERIOD, as_of=AS_OF, lake_root: str | None = None
) -> DataFrame:
    """One symbol's chart series for a period counted back from an as-of date."""
    if lake_root:
        stored = _stored_gold(spark, lake_root, "moving_average")
        return serving.chart_series(stored, _default_symbol(stored, symbol), period, as_of)
    silver = silver_bars(spark, tables_dir)
    return serving.price_history(silver, _default_symbol(silver, symbol), period, as_of)


def period_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request's chart period, first chart date and validity."""
    return serving.request_periods(read_table(spark, tables_dir, "chart_requests"))


def price_history_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart series of every logged request."""
    return serving.price_history_for_requests(read_table(spark, tables_dir, "chart_requests"), silver_bars(spark, tables_dir))


def summary_for_requests(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each logged request with its symbol's summary figures."""
    return serving.summary_for_requests(read_table(spark, tables_dir, "chart_requests"), _summary(spark, tables_dir, lake_root))


def asof_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each logged request, its symbol's last close on or before the request's UTC date."""
    return serving.asof_prices(read_table(spark, tables_dir, "chart_requests"), silver_bars(spark, tables_dir))


def quote_card(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each symbol's quote card figures."""
    return serving.quote_card(_summary(spark, tables_dir, lake_root))


def format_quote(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each symbol's quote card as display text."""
    return serving.format_quote(serving.quote_card(_summary(spark, tables_dir, lake_root)))


def implied_previous_close(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each symbol's previous close recovered from its summary row."""
    return serving.implied_previous_close(_summary(spark, tables_dir, lake_root))


def stale_symbols(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Symbols whose latest bar is more than a week old at the as-of date."""
    return serving.stale_symbols(silver_bars(spark, tables_dir), as_of)


# Market statistics.


def approx_session_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct browser sessions that requested each symbol."""
    return market.approx_session_reach(read_table(spark, tables_dir, "chart_requests"))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the count and approximate 5th, 50th and 95th percentiles of daily returns across symbols."""
    return market.approx_return_quantiles(silver_bars(spark, tables_dir))


def advance_decline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many symbols closed up, down and unchanged."""
    return market.advance_decline(silver_bars(spark, tables_dir))


def volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's mean volume over its last 20 and 60 bars."""
    return profile.volume_profile(silver_bars(spark, tables_dir))


def relative_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's 3- and 12-month return against its exchange's median."""
    return profile.relative_strength(silver_bars(spark, tables_dir), read_table(spark, tables_dir, "universe"))


def max_drawdown_52w(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's deepest fall from its running peak within the trailing year."""
    return profile.max_drawdown_52w(silver_bars(spark, tables_dir))


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's growth when held only while its 7-bar average is above its 21-bar one."""
    return signals.crossover_backtest(silver_bars(spark, tables_dir))


def momentum_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of the past year's strongest symbols, renewed monthly, against all symbols."""
    return signals.momentum_portfolio(silver_bars(spark, tables_dir))


def exchange_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An equal-weight index of each exchange, the market line beside a symbol's chart."""
    return market.exchange_index(silver_bars(spark, tables_dir), read_table(spark, tables_dir, "universe"))


def correlated_symbols(spark: SparkSession, tables_dir: str, as_of=LATEST_SESSION) -> DataFrame:
    """For each symbol, the five others whose daily returns moved most alike over the last year."""
    return correlation.correlated_symbols(silver_bars(spark, tables_dir), as_of)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single closes far away from the closes just before and after them."""
    return outliers.price_outliers(silver_bars(spark, tables_dir))


def ewma_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised volatility at every bar after the first, recent returns weighing more."""
    return rolling.ewma_volatility(silver_bars(spark, tables_dir))


def symbol_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested symbol that silver lacks, the closest spellings it has."""
    return suggestions.symbol_suggestions(read_table(spark, tables_dir, "chart_requests"), silver_bars(spark, tables_dir))


def reach_for_any_range(
    spark: SparkSession, tables_dir: str, first=REACH_START, last=AS_OF, lake_root: str | None = None
) -> DataFrame:
    """Estimated distinct sessions per symbol over a span of days, from daily sketches.
    The sketches are stored as the table ``session_sketches`` of the lake; a later call
    for another span reads them instead of the log."""
    path = f"{lake_root or fresh_dir(spark, 'reach')}/session_sketches"
    if not lake.exists(spark, path):
        lake.materialize(reach.session_sketches(read_table(spark, tables_dir, "chart_requests")), path)
    return reach.reach_in_range(spark.read.parquet(path), first, last)


def usage_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard requests by exchange, chart period and day, with all subtotals."""
    return usage.usage_cube(read_table(spark, tables_dir, "chart_requests"), read_table(spark, tables_dir, "universe"))


# Lake writes.


def land_snapshot(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, lake_root: str | None = None) -> DataFrame:
    """Land the run date's fetched history as bronze JSON and return the
    landed rows read back. Symbols that several tickers share are not landed;
    they are stored as the table ``collisions`` of the run."""
    rows, collisions = bronze.landing_rows(
        read_table(spark, tables_dir, "fetched_bars"), read_table(spark, tables_dir, "exchanges"), run_date
    )
    root = lake_root or fresh_dir(spark, "lake")
    bronze.write_snapshot(rows, f"{root}/bronze", run_date)
    pipeline.store_report(collisions, root, run_date, "collisions")
    return bronze.read_landed(spark, f"{root}/bronze", run_date)


def select_snapshot(
    spark: SparkSession, tables_dir: str, run_date=RUN_DATE, lake_root: str | None = None, strict: bool = False
) -> DataFrame:
    """One run date's parsed elements of the symbols listed that day. Listed
    symbols without a snapshot are stored as the table ``missing_symbols`` of
    the run; with ``strict`` they stop it."""
    universe = read_table(spark, tables_dir, "universe")
    sel = pipeline.select_snapshot(_snapshots(spark, tables_dir), universe, run_date, strict)
    pipeline.store_report(sel.missing, lake_root or fresh_dir(spark, "lake"), run_date, "missing_symbols")
    return sel.elements


def bronze_to_silver(
    spark: SparkSession, tables_dir: str, run_date=RUN_DATE, lake_root: str | None = None, strict: bool = False
) -> DataFrame:
    """Silver rebuilt from the run date's snapshot of the listed symbols and
    read back. Listed symbols without a snapshot are stored as the table
    ``missing_symbols`` of the run; with ``strict`` they stop it."""
    root = lake_root or fresh_dir(spark, "lake")
    args = (_snapshots(spark, tables_dir), read_table(spark, tables_dir, "universe"), run_date, f"{root}/silver")
    built = pipeline.bronze_to_silver(spark, *args, strict=strict)
    pipeline.store_report(built.missing, root, run_date, "missing_symbols")
    return built.silver


def write_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver table replaced with the given bars and read back."""
    path = fresh_dir(spark, "silver") + "/ohlcv"
    lake.write_silver(silver_bars(spark, tables_dir), path)
    return lake.read_silver(spark, path)


def register_silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stored by symbol and exposed to SQL in place as a partitioned table."""
    path = lake.write_silver(silver_bars(spark, tables_dir), fresh_dir(spark, "silver") + "/ohlcv")
    return lake.register_silver_table(spark, path)


def publish_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stored, then published to a second location."""
    root = fresh_dir(spark, "publish")
    source = lake.write_silver(silver_bars(spark, tables_dir), f"{root}/silver")
    lake.publish_silver(spark, source, f"{root}/published")
    return lake.read_published_silver(spark, f"{root}/published")


def publish_snapshot(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The run date's snapshot copied to a second location and read back."""
    dest = fresh_dir(spark, "publish") + "/bronze"
    source = table_path(tables_dir, "bar_snapshots")
    bronze.publish_snapshot(_snapshot_keys(spark, tables_dir), run_date, dest, source=source)
    published = bronze.read_published_snapshots(spark, dest)
    return published.where(F.col("run_date") == F.lit(run_date))


def merge_snapshot_into_silver(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Silver (the stored daily bars) with the run date's landed symbols
    replaced, read back."""
    path = lake.write_silver(silver_bars(spark, tables_dir), fresh_dir(spark, "silver") + "/ohlcv")
    pipeline.merge_snapshot_into_silver(spark, _snapshots(spark, tables_dir), run_date, path)
    return lake.read_silver(spark, path)


def incremental_gold_refresh(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The stored summary after merging the run date into silver and
    recomputing only the landed symbols' rows."""
    root = fresh_dir(spark, "incremental")
    silver_path, summary_path = f"{root}/silver", f"{root}/ohlcv_summary"
    silver = silver_bars(spark, tables_dir)
    lake.write_silver(silver, silver_path)
    lake.write_summary_buckets(summary.ohlcv_summary(silver), summary_path)
    return pipeline.incremental_gold_refresh(spark, _snapshots(spark, tables_dir), run_date, silver_path, summary_path)


def backfill_lake(spark: SparkSession, tables_dir: str, lake_root: str | None = None, first=None, last=None) -> DataFrame:
    """All landed run dates (or those from ``first`` to ``last``) replayed into a
    lake; its run log. Serving jobs given the same ``lake_root`` read its gold."""
    return backfill.backfill_lake(spark, _snapshots(spark, tables_dir), lake_root or fresh_dir(spark, "lake"), first, last)


def bar_versions(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, lake_root: str | None = None) -> DataFrame:
    """All snapshots compacted into the versioned history ``bar_versions``, from
    which the bars of ``run_date`` are restored as the table ``restored_bars``."""
    root = lake_root or fresh_dir(spark, "versions")
    stored = lake.materialize(versions.bar_versions(_snapshots(spark, tables_dir)), f"{root}/bar_versions")
    runs = lake.materialize(versions.snapshot_runs(_snapshot_keys(spark, tables_dir)), f"{root}/snapshot_runs")
    lake.materialize(versions.restore_snapshot(stored, runs, run_date), f"{root}/restored_bars")
    return stored


def mended_history(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each symbol's newest history with its holes filled from older snapshots, stored as
    the table ``mended_history``."""
    root = lake_root or fresh_dir(spark, "mended")
    return lake.materialize(history.mended_history(_snapshots(spark, tables_dir)), f"{root}/mended_history")


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three gold tables rebuilt from silver; row counts."""
    return pipeline.gold_build(spark, silver_bars(spark, tables_dir), fresh_dir(spark, "gold"))


def _refresh(spark, tables_dir, run_date, root):
    args = (
        read_table(spark, tables_dir, "fetched_bars"),
        read_table(spark, tables_dir, "exchanges"),
        _snapshots(spark, tables_dir),
        read_table(spark, tables_dir, "universe"),
        run_date,
        root,
    )
    return pipeline.daily_refresh(spark, *args)


def daily_refresh(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, lake_root: str | None = None) -> DataFrame:
    """The run date end to end into a lake; row counts."""
    return _refresh(spark, tables_dir, run_date, lake_root or fresh_dir(spark, "lake")).counts


def publish_release(
    spark: SparkSession, tables_dir: str, run_date=RUN_DATE, lake_root: str | None = None, publish_root: str | None = None
) -> DataFrame:
    """The run date end to end into a lake, then published as one release at another
    location; the release's manifest. Serving jobs that take ``publish_root`` as their
    ``lake_root`` read it."""
    root, destination = lake_root or fresh_dir(spark, "lake"), publish_root or fresh_dir(spark, "published")
    return release.publish_release(spark, _refresh(spark, tables_dir, run_date, root), run_date, root, destination)


def gold_from_changed_date(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, lake_root: str | None = None) -> DataFrame:
    """The stored returns and moving averages brought up to the run date's snapshots;
    the rows that are new, from each symbol's first changed bar on."""
    root = lake_root or fresh_dir(spark, "lake")
    rows = pipeline.refresh_gold_from_changes(spark, _snapshots(spark, tables_dir), run_date, f"{root}/series")
    return rows.drop("Previous_Close", "Log_Return")

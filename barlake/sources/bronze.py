"""Bronze: landed JSON snapshots, one folder per run date and symbol.

Layout: ``<root>/date=<run date>/symbol=<symbol>/part-*.json``. Landing writes
JSON Lines, which splits across tasks; the vendor's one-array-per-file layout
is read through ``layout="array"``. Both give the same rows.

Reads never use partition discovery: the folder key ``date`` differs from the
bar's ``Date`` only by case, and discovery would silently replace every bar
date with the run date. Run date and symbol come from each row's file path
instead, and the symbol stays a string (``0700`` is not 700).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.calendar import date_text, local_date
from barlake.functions.payload import BRONZE_READ_SCHEMA, ELEMENT_FIELDS, SPLITS_KEY, typed_element
from barlake.functions.symbols import ticker_suffix, ticker_symbol
from barlake.sources.tables import broadcast_if_small

LANDED_COLUMNS = (
    "run_date",
    "symbol",
    "Date",
    "Open",
    "High",
    "Low",
    "Close",
    "Volume",
    "Dividends",
    "Stock_Splits",
)


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def run_dir(root: str, run_date) -> str:
    """Folder of one run date."""
    return f"{root.rstrip('/')}/date={_day(run_date).isoformat()}"


def _unescape(c: Column) -> Column:
    # Folder names are percent-encoded; '+' is literal in them, so protect it
    # from the form decoding of url_decode.
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def _path_key(path: Column, key: str) -> Column:
    return _unescape(_unescape(F.regexp_extract(path, rf"/{key}=([^/]+)/", 1)))


def landing_rows(fetched: DataFrame, exchanges: DataFrame, run_date) -> tuple[DataFrame, DataFrame]:
    """Rows to land for ``run_date`` and the colliding symbols.

    A ticker's symbol is its text before the first dot and its exchange the
    text after the last dot. A symbol reached by two or more distinct tickers
    would overwrite one folder with two histories, so none of its rows is
    landed; neither is a ticker of an unknown exchange. The bar date is the
    bar's local calendar date at its exchange. Prices land exactly as fetched.

    Returns ``(rows, collisions)``; rows have ``LANDED_COLUMNS`` (Date as
    ``YYYY-MM-DD`` text) and collisions ``symbol, tickers``.
    """
    d = F.lit(_day(run_date))
    f = fetched.where(F.col("fetched_on") == d).select(
        "*", ticker_symbol("ticker", trim=False).alias("symbol"), ticker_suffix("ticker").alias("suffix")
    )
    per_symbol = f.select("symbol", "ticker").distinct().groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("ticker")).alias("tickers")
    )
    collisions = per_symbol.where(F.col("_n") > 1).select("symbol", "tickers")
    # One row per exchange: broadcast after checking that it is small.
    offsets = broadcast_if_small(exchanges.select("suffix", "utc_offset_minutes"))
    landed = f.join(offsets, "suffix").join(collisions.select("symbol"), "symbol", "left_anti")
    rows = landed.select(
        d.alias("run_date"),
        "symbol",
        date_text(local_date("bar_time", "utc_offset_minutes")).alias("Date"),
        F.col("open").alias("Open"),
        F.col("high").alias("High"),
        F.col("low").alias("Low"),
        F.col("close").alias("Close"),
        F.col("volume").alias("Volume"),
        F.col("dividends").alias("Dividends"),
        F.col("stock_splits").alias("Stock_Splits"),
    )
    return rows, collisions


def write_snapshot(rows: DataFrame, root: str, run_date) -> str:
    """Write landed rows of one run date as JSON Lines under
    ``date=<run date>/symbol=<symbol>``, each symbol's bars in date order.

    Only the symbol folders written are replaced; other symbols and other run
    dates stay. Rewriting the same rows gives the same files' content.
    """
    target = run_dir(root, run_date)
    body = rows.select(
        "symbol", *[F.col(c).alias(SPLITS_KEY) if c == "Stock_Splits" else F.col(c) for c in LANDED_COLUMNS[2:]]
    )
    (
        body.hint("rebalance", "symbol")
        .sortWithinPartitions("symbol", "Date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol")
        .json(target)
    )
    return target


def read_bronze_json(spark: SparkSession, path: str, layout: str = "lines", mode: str = "PERMISSIVE") -> DataFrame:
    """Landed elements under ``path`` (a bronze root or one run-date folder)
    with the fixed eight-field schema: run_date, symbol and ``ELEMENT_FIELDS``.

    ``layout`` is ``"lines"`` (one object per line) or ``"array"`` (one JSON
    array per file). Using the wrong one silently loses rows, so it is never
    guessed. Bad fields become NULL under the default permissive ``mode``.
    """
    if layout not in ("lines", "array"):
        raise ValueError("layout must be 'lines' or 'array'")
    reader = (
        spark.read.schema(BRONZE_READ_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("mode", mode)
        .option("multiLine", layout == "array")
    )
    raw = reader.json(path)
    file_path = F.col("_metadata.file_path")
    typed = raw.select(
        _path_key(file_path, "date").cast("date").alias("run_date"),
        _path_key(file_path, "symbol").alias("symbol"),
        typed_element(F.struct(*[F.col(f"`{f.name}`") for f in BRONZE_READ_SCHEMA.fields])).alias("_e"),
    )
    return typed.select("run_date", "symbol", *[F.col("_e")[f].alias(f) for f in ELEMENT_FIELDS])


def read_landed(spark: SparkSession, root: str, run_date) -> DataFrame:
    """The rows landed for one run date, in ``LANDED_COLUMNS`` with Date as
    text, exactly as written."""
    schema = (
        "Date string, Open double, High double, Low double, Close double, Volume bigint, "
        "Dividends double, `Stock Splits` double"
    )
    raw = spark.read.schema(schema).option("recursiveFileLookup", "true").json(run_dir(root, run_date))
    return raw.select(
        F.lit(_day(run_date)).alias("run_date"),
        _path_key(F.col("_metadata.file_path"), "symbol").alias("symbol"),
        "Date", "Open", "High", "Low", "Close", "Volume", "Dividends",
        F.col(f"`{SPLITS_KEY}`").alias("Stock_Splits"),
    )


def same_location(a: str, b: str) -> bool:
    """True when two locations name the same folder."""
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):].lstrip("/") if p.startswith("file:") else p.lstrip("/")
    return norm(a) == norm(b)


def publish_snapshot(snapshots: DataFrame, run_date, destination: str, source: str | None = None) -> str:
    """Copy one run date of a snapshot table to ``destination`` (Parquet,
    partitioned by run_date). Only that run date is replaced there; other run
    dates stay. Rows are copied unchanged. A destination equal to the source
    is refused."""
    if source is not None and same_location(source, destination):
        raise ValueError("destination equals source")
    day = snapshots.where(F.col("run_date") == F.lit(_day(run_date)))
    (
        day.select("run_date", "symbol", "pos", "payload")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(destination)
    )
    return destination


def read_published_snapshots(spark: SparkSession, destination: str) -> DataFrame:
    """A published snapshot copy, with run_date typed as a date."""
    return spark.read.schema("symbol string, pos int, payload string, run_date date").parquet(destination).select(
        "run_date", "symbol", "pos", "payload"
    )

"""Bronze elements to silver rows.

A snapshot table holds one row per landed element: ``run_date`` and ``symbol``
(the folder keys), ``pos`` (position in its file) and ``payload`` (the element's
JSON text). Cleaning keeps the date, the four prices and the volume, tags the
symbol of the folder, rounds prices to cents and drops a bar whose rounded
price is NULL or NaN. NULL dates, NULL volumes, prices of 0 or less and
repeated elements survive; the quality checks report them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.payload import BAR_FIELDS, ELEMENT_FIELDS, PRICE_FIELDS, bad_fields, raw_element, typed_fields
from barlake.functions.prices import round_price

SILVER_ORDER = ("Date", "Open", "High", "Low", "Close", "Volume", "Symbol")


def parse_once(df: DataFrame, payload: str = "payload", alias: str = "_raw") -> DataFrame:
    """``df`` with ``raw_element`` of ``payload`` as column ``alias``.

    The parse runs in a one-row generator: filters on parsed fields then stay
    above it instead of being pushed down with the whole parse inlined, so
    every payload is parsed exactly once."""
    parsed = F.inline(F.array(F.struct(raw_element(payload).alias(alias))))
    return df.select("*", parsed)


def parse_snapshots(snapshots: DataFrame, keep: tuple[str, ...] = ("run_date", "symbol", "pos")) -> DataFrame:
    """Snapshot rows with the eight parsed fields (``ELEMENT_FIELDS``).

    Nothing is dropped: one row per input row, bad fields NULL."""
    raw = parse_once(snapshots.select(*keep, "payload"))
    return raw.select(*keep, *typed_fields("_raw", "payload"))


def project_ohlcv(elements: DataFrame) -> DataFrame:
    """Date, four prices and volume of parsed elements; dividends and splits
    dropped. Non-field columns (keys) are carried in front."""
    keys = [c for c in elements.columns if c not in ELEMENT_FIELDS]
    return elements.select(*keys, *BAR_FIELDS)


def complete_prices() -> F.Column:
    """True when all four prices are present and not NaN."""
    conds = [F.col(c).isNotNull() & ~F.isnan(c) for c in PRICE_FIELDS]
    return reduce(lambda a, b: a & b, conds)


def drop_incomplete_bars(elements: DataFrame) -> DataFrame:
    """Elements whose four prices are all present and not NaN."""
    return elements.where(complete_prices())


def tag_symbol(elements: DataFrame, folder_column: str = "symbol") -> DataFrame:
    """The element's ``Symbol``, taken from the folder it was landed in, never
    from the payload; kept as a string with its case and leading zeros."""
    return elements.withColumn("Symbol", F.col(folder_column).cast("string"))


def round_prices(df: DataFrame, columns=PRICE_FIELDS, scale: int = 2) -> DataFrame:
    """Prices rounded half up to ``scale`` places, kept doubles."""
    return df.withColumns({c: round_price(c, scale) for c in columns})


def clean_bars(elements: DataFrame, folder_column: str = "symbol", carry: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows from parsed elements: project, tag, drop incomplete, round.
    Columns: Date, Open, High, Low, Close, Volume, Symbol, then ``carry``.

    Rounding keeps a missing price missing and NaN NaN, so incomplete bars are
    dropped first: a filter on rounded prices would round each one again."""
    tagged = tag_symbol(project_ohlcv(elements), folder_column)
    return round_prices(drop_incomplete_bars(tagged)).select(*SILVER_ORDER, *carry)


def quarantine_bad_elements(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with at least one unusable field, with ``reasons``, the
    bad field names in order Date, Open, High, Low, Close, Volume.
    Columns: run_date, symbol, pos, payload, reasons."""
    keys = ("run_date", "symbol", "pos", "payload")
    raw = parse_once(snapshots.select(*keys))
    parsed = raw.select(*keys, F.struct(*typed_fields("_raw", "payload")).alias("_e"))
    flagged = parsed.select(*keys, bad_fields("_e").alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def corporate_actions(snapshots: DataFrame) -> DataFrame:
    """Dividend and split events carried by landed elements, which silver
    does not keep: elements with a valid Date and a non-zero, non-NaN
    ``Dividends`` or ``Stock Splits``, each distinct event once per snapshot.
    Columns: symbol, run_date, Date, Dividends, Stock_Splits."""
    e = parse_snapshots(snapshots, keep=("symbol", "run_date"))

    def nonzero(c: str):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) != 0)

    events = e.where(F.col("Date").isNotNull() & (nonzero("Dividends") | nonzero("Stock_Splits")))
    return events.select("symbol", "run_date", "Date", "Dividends", "Stock_Splits").distinct()

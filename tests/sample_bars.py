"""Small bar tables that tests build."""

from __future__ import annotations

import datetime as dt

SILVER_DDL = "Date date, Open double, High double, Low double, Close double, Volume bigint, Symbol string"


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def bars_from_closes(spark, symbol: str, series: list[tuple[str, float]]):
    """Silver rows with Open = Close, High = Close + 0.5, Low = Close - 0.5 and
    Volume 100, so a range taken from the wrong column is visible."""
    rows = [(d(day), c, c + 0.5, c - 0.5, c, 100, symbol) for day, c in series]
    return spark.createDataFrame(rows, SILVER_DDL)


def consecutive(start: str, closes: list[float]) -> list[tuple[str, float]]:
    first = d(start)
    return [((first + dt.timedelta(days=i)).isoformat(), c) for i, c in enumerate(closes)]

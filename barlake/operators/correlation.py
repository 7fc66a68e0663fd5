"""Symbols whose daily returns move alike.

Every two symbols are compared, but no pair is stored. Each symbol's returns of
the year become one row; rows are dealt into blocks, every two blocks meet in one
task as matrices over the year's days, and only each symbol's best peers leave it.
This is the one step of the bar lake that runs in Python workers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.returns import daily_returns
from barlake.sources.workspace import reliable_checkpoint

PEERS = 5
LEAST_DAYS = 20
MONTHS = 12
# Symbols in one half of a block.
BLOCK = 1000


def _returns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Returns by symbol and day, 0 where there is none, and where there is one.

    Each symbol's median is taken off, which changes no correlation but keeps
    the sums of squares free of large offsets."""
    days, values = (rows[c].combine_chunks() for c in ("days", "returns"))
    symbol = np.repeat(np.arange(len(rows)), np.asarray(days.value_lengths()))
    day = days.flatten().to_numpy()
    found = np.full((len(rows), int(day.max()) + 1), np.nan)
    found[symbol, day] = values.flatten().to_numpy()
    found -= np.nanmedian(found, axis=1, keepdims=True)
    known = ~np.isnan(found)
    return np.where(known, found, 0.0), known


def _constant(x: np.ndarray, both: np.ndarray) -> np.ndarray:
    return np.where(both, x, np.inf).min(axis=1) == np.where(both, x, -np.inf).max(axis=1)


def _correlations(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's coefficient and the shared days of every symbol of ``a`` with
    every one of ``b``; minus infinity where there is none."""
    (x, in_x), (y, in_y) = a, b
    on_x, on_y = in_x.astype(float), in_y.astype(float)
    days = on_x @ on_y.T
    sum_x, sum_y = x @ on_y.T, on_x @ y.T
    spread_x, spread_y = days * ((x * x) @ on_y.T) - sum_x**2, days * (on_x @ (y * y).T) - sum_y**2
    # Rounding can leave a little spread where all shared returns are equal.
    flat = (spread_x <= 1e-9 * days * ((x * x) @ on_y.T)) | (spread_y <= 1e-9 * days * (on_x @ (y * y).T))
    i, j = np.nonzero(flat & (days >= least_days))
    for low in range(0, len(i), 10_000):
        p, q = i[low : low + 10_000], j[low : low + 10_000]
        both = in_x[p] & in_y[q]
        flat[p, q] = _constant(x[p], both) | _constant(y[q], both)
    with np.errstate(all="ignore"):
        r = (days * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    r = np.round(np.clip(r, -1, 1), 6) + 0.0
    return np.where((days >= least_days) & ~flat & np.isfinite(r), r, -np.inf), days.astype(np.int64)


_SCHEMA = pa.schema([("Symbol", pa.string()), ("Peer", pa.string()), ("Correlation", pa.float64()), ("Days", pa.int64())])


def _ranked(names: pa.Array, others: pa.Array, r: np.ndarray, days: np.ndarray, peers: int) -> pa.Table:
    """The best ``peers`` of every symbol. ``others`` are sorted, so of equal ones
    the first stays."""
    order = np.argsort(-r, axis=1, kind="stable")[:, :peers]
    i, k = np.nonzero(np.isfinite(np.take_along_axis(r, order, axis=1)))
    j = order[i, k]
    return pa.Table.from_arrays([names.take(pa.array(i)), others.take(pa.array(j)), pa.array(r[i, j]), pa.array(days[i, j])], schema=_SCHEMA)


def _best_peers(peers: int, least_days: int) -> Callable[[pa.Table], pa.Table]:
    def best(rows: pa.Table) -> pa.Table:
        """``rows``: one part of the symbols, or two that meet."""
        rows = rows.sort_by("Symbol")  # by bytes
        names, second = rows["Symbol"].combine_chunks(), rows["second"].to_numpy()
        known, inside = _returns(rows)
        if rows["low"][0] == rows["high"][0]:
            r, days = _correlations((known, inside), (known, inside), least_days)
            # Both sides of a pair take one value, and no symbol is its own peer.
            r = np.triu(np.where(np.isfinite(r), r, -2.0), 1)
            r = r + r.T - 2 * np.eye(len(r))
            return _ranked(names, names, np.where(r < -1, -np.inf, r), days, peers)
        a, b = np.flatnonzero(~second), np.flatnonzero(second)
        r, days = _correlations((known[a], inside[a]), (known[b], inside[b]), least_days)
        first, other = names.take(pa.array(a)), names.take(pa.array(b))
        return pa.concat_tables([_ranked(first, other, r, days, peers), _ranked(other, first, r.T, days.T, peers)])

    return best


def correlated_symbols(
    bars: DataFrame, as_of: dt.date, months: int = MONTHS, peers: int = PEERS, least_days: int = LEAST_DAYS, keyed: bool = False
) -> DataFrame:
    """For each symbol, the ``peers`` others whose daily returns correlate most with
    its own over the ``months`` up to ``as_of``, best first.

    A pair counts if both have a return on at least ``least_days`` same dates and
    neither's are all equal there. Coefficients are rounded to 6 places; equal ones
    rank by the peer's bytes. Columns: Symbol, rank, Peer, Correlation, Days."""
    since, until = F.add_months(F.lit(as_of).cast("date"), -months), F.lit(as_of).cast("date")
    change = F.col("Daily_Return")
    year = daily_returns(bars, keyed).where((F.col("Date") > since) & (F.col("Date") <= until) & (F.abs(change) < float("inf")))
    by_day = F.sort_array(F.collect_list(F.struct(F.datediff("Date", since).alias("day"), change.alias("change"))))
    series = year.groupBy("Symbol").agg(by_day.alias("r")).where(F.size("r") >= least_days)
    series = reliable_checkpoint(series.select("Symbol", F.col("r.day").alias("days"), F.col("r.change").alias("returns")))
    parts = -(-series.count() // BLOCK)
    if not parts:
        return series.sparkSession.createDataFrame([], "Symbol string, rank int, Peer string, Correlation double, Days bigint")
    part = F.pmod(F.xxhash64("Symbol"), F.lit(parts)).cast("int")
    met = series.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    met = met.select(
        "*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), (F.col("part") > F.col("other")).alias("second")
    )
    best = met.groupBy("low", "high").applyInArrow(_best_peers(peers, least_days), "Symbol string, Peer string, Correlation double, Days bigint")
    order = Window.partitionBy("Symbol").orderBy(F.col("Correlation").desc(), "Peer")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= peers)
    return ranked.select("Symbol", "rank", "Peer", "Correlation", "Days")

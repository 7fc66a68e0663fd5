"""The eighteen silver assertions, each seen to fail exactly once."""

from __future__ import annotations

import datetime as dt

from barlake.operators import quality
from sample_bars import SILVER_DDL

# Made-up silver rows for the test, each breaking known assertions.
Q = dt.date(2024, 1, 1)
ROWS = [
    (Q, 10.0, 12.0, 9.0, 11.0, 0, "Q"),
    (Q, 10.0, 12.0, 9.0, 11.0, 5, "Q"),
    (Q, 10.0, 12.0, 9.0, 11.0, 6, "Q"),
    (dt.date(2024, 1, 2), 10.0, 8.0, 12.0, 10.0, 5, "Q"),
    (dt.date(2024, 1, 3), 0.0, 0.0, 0.0, 0.0, -1, "Q"),
    (None, None, None, None, None, None, None),
]


def test_each_assertion_fails_once(spark):
    report = {r["check"]: (r["violations"], r["passed"]) for r in quality.quality_report(spark.createDataFrame(ROWS, SILVER_DDL)).collect()}
    assert list(report) and len(report) == 18
    assert set(report) == set(quality.CHECK_NAMES)
    assert all(v == (1, False) for v in report.values()), report


def test_clean_rows_pass_every_assertion(spark):
    rows = [(dt.date(2024, 1, 1), 10.0, 12.0, 9.0, 11.0, 0, "A"), (dt.date(2024, 1, 2), 10.0, 10.0, 10.0, 10.0, 5, "A")]
    report = quality.quality_report(spark.createDataFrame(rows, SILVER_DDL)).collect()
    assert all(r["violations"] == 0 and r["passed"] for r in report)


def test_partial_checks_and_repeated_keys(spark):
    df = spark.createDataFrame(ROWS, SILVER_DDL)
    assert {r[0]: r[1] for r in quality.check_volume_range(df).collect()} == {"volume_non_negative": 1}
    assert len(quality.check_ohlc_consistency(df).collect()) == 5
    assert len(quality.check_not_null(df).collect()) == 7
    assert len(quality.check_positive_prices(df).collect()) == 4
    keys = quality.check_unique_key(df).collect()
    assert [(r["Symbol"], r["Date"], r["rows"]) for r in keys] == [("Q", Q, 3)]


def test_nan_counts_as_a_bad_price_and_sorts_high(spark):
    nan = float("nan")
    rows = [(dt.date(2024, 1, 1), nan, nan, 1.0, 1.0, 1, "N")]
    report = {r["check"]: r["violations"] for r in quality.quality_report(spark.createDataFrame(rows, SILVER_DDL)).collect()}
    assert report["positive_Open"] == 1 and report["positive_High"] == 1
    assert report["high_ge_low"] == 0 and report["low_le_open"] == 0


def test_violations_list_names_in_report_order(spark):
    got = quality.quality_violations(spark.createDataFrame(ROWS, SILVER_DDL)).collect()
    by_vol = {r["Volume"]: r["failed"] for r in got}
    assert len(got) == 6
    assert by_vol[0] == ["unique_date_symbol"]
    assert by_vol[-1] == ["positive_Open", "positive_High", "positive_Low", "positive_Close", "volume_non_negative"]
    assert by_vol[None] == [f"not_null_{c}" for c in ("Date", "Open", "High", "Low", "Close", "Volume", "Symbol")]
    order = [r for r in got if r["Date"] == dt.date(2024, 1, 2)][0]["failed"]
    assert order == ["high_ge_low", "high_ge_open", "high_ge_close", "low_le_open", "low_le_close"]

"""Results do not depend on session settings the library does not own."""

from __future__ import annotations

from collections import Counter

import pytest

from barlake.plans import jobs

QUERIES = (
    "ohlcv_summary", "daily_returns", "clean_bars", "quality_report", "format_quote", "asof_prices", "period_start",
    "format_bar_date", "land_snapshot", "price_history_for_requests", "missing_sessions",
)


def _rows(spark, name, tables):
    return Counter(map(lambda r: tuple(str(v) for v in r), getattr(jobs, name)(spark, tables).collect()))


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_with_ansi_off_and_another_time_zone(spark, data_dir, name):
    tables = str(data_dir / "odd")
    base = _rows(spark, name, tables)
    ansi, zone = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _rows(spark, name, tables)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert other == base

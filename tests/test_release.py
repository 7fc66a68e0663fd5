"""Releases: published whole, switched to at once, and served without silver."""

from __future__ import annotations

from collections import Counter

import pytest

from barlake.plans import jobs, pipeline, release
from barlake.sources import lake


def _rows(df):
    return Counter(map(str, df.collect()))


def test_a_release_holds_what_the_refresh_made_and_serves_readers(spark, data_dir, scratch, monkeypatch):
    tables, source, published = str(data_dir / "sf0.001"), f"{scratch}/lake", f"{scratch}/published"
    with pytest.raises(ValueError):
        jobs.publish_release(spark, tables, lake_root=source, publish_root=source + "/")
    earlier = _rows(jobs.publish_release(spark, tables, run_date="2026-12-30", lake_root=source, publish_root=published))
    cards = _rows(jobs.quote_card(spark, tables, lake_root=published))
    assert earlier and cards

    def stop(*_):
        raise OSError("disk full")

    # A run that stops before the switch leaves the release before it in use.
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(release.lake, "write_silver", stop)
        jobs.publish_release(spark, tables, lake_root=f"{scratch}/other", publish_root=published)
    assert _rows(jobs.quote_card(spark, tables, lake_root=published)) == cards

    manifest = jobs.publish_release(spark, tables, lake_root=source, publish_root=published)
    counts = {r.table_name: r.n for r in manifest.groupBy("table_name").agg({"rows": "sum"}).toDF("table_name", "n").collect()}
    refreshed = dict(map(tuple, jobs.daily_refresh(spark, tables).collect()))
    assert counts == {t: n for t, n in refreshed.items() if t != "quality_report"}
    assert manifest.where("table_name = 'bronze' AND Latest_Date IS NOT NULL").count() == 0
    assert _rows(jobs.publish_release(spark, tables, lake_root=source, publish_root=published)) == _rows(manifest)
    assert release.published_bronze(spark, published, "2026-12-30").count() == sum(
        r.rows for r in release.release_manifest(spark, published, "2026-12-30").where("table_name = 'bronze'").collect()
    )

    silver = lake.read_published_silver(spark, published)
    for job, args in ((jobs.summary_lookup, {}), (jobs.price_history, {"period": "max"}), (jobs.date_range_filter, {})):
        served = job(spark, tables, lake_root=published, **args)
        assert served.inputFiles() and all("/gold/" in f for f in served.inputFiles())
        computed = {
            jobs.summary_lookup: lambda s: jobs.summary.ohlcv_summary(silver.where(silver.Symbol == s)),
            jobs.price_history: lambda s: jobs.serving.price_history(silver, s, "max"),
            jobs.date_range_filter: lambda s: jobs.serving.date_range_filter(silver, s, jobs.CHART_START),
        }[job]
        assert _rows(served) == _rows(computed(jobs.serving.smallest_symbol(silver))) != Counter()


def test_readers_of_a_backfilled_lake_see_a_later_refresh(spark, data_dir, scratch):
    tables = str(data_dir / "sf0.001")
    jobs.backfill_lake(spark, tables, lake_root=scratch, last=jobs.dt.date(2026, 11, 30))
    backfilled = lake.current_tables(spark, scratch)
    assert backfilled.endswith("tables/through=" + str(jobs.backfill.run_log(spark, scratch).agg({"run_date": "max"}).first()[0]))
    jobs.daily_refresh(spark, tables, lake_root=scratch)
    assert _rows(jobs.quote_card(spark, tables, lake_root=scratch)) == _rows(
        jobs.serving.quote_card(spark.read.parquet(f"{scratch}/gold/ohlcv_summary"))
    )
    # Nothing new to replay: the refresh stays in use.
    jobs.backfill_lake(spark, tables, lake_root=scratch, last=jobs.dt.date(2026, 11, 30))
    assert lake.current_tables(spark, scratch) == scratch
    jobs.backfill_lake(spark, tables, lake_root=scratch)
    assert lake.current_tables(spark, scratch).endswith("2026-12-31")


def test_a_run_stopped_by_a_failed_check_is_not_published(spark, scratch):
    stopped = pipeline.RefreshResult(None, None, None, None, True)
    with pytest.raises(ValueError, match="stopped"):
        release.publish_release(spark, stopped, "2026-12-31", f"{scratch}/a", f"{scratch}/b")

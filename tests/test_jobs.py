"""End-to-end jobs: refresh, monitoring, row-count history and run log."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from podium import apps
from podium.plans import jobs, quality
from podium.plans.star import table_counts
from podium.sources.warehouse import Warehouse


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _counts(star):
    return {r["table_name"]: r["row_count"] for r in table_counts(star).collect()}


def test_refresh_twice_grows_facts_not_dimensions(spark):
    wh = _warehouse(spark)
    lines = apps.read_feed_lines(spark, data_dir("sf0.001"))
    star1, result1 = jobs.refresh_warehouse(wh, lines, loaded_at=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    first = _counts(star1)
    assert result1.report.count() == 6
    star2, result2 = jobs.refresh_warehouse(wh, lines, loaded_at=dt.datetime(2030, 1, 2, tzinfo=dt.timezone.utc))
    second = _counts(star2)
    for grown in ("staging.stg_athlete_events", "analytics.fact_athlete_performance", "analytics.fact_event_performance"):
        assert second[grown] == 2 * first[grown]
    for same in ("analytics.dim_athlete", "analytics.dim_country", "analytics.dim_sport", "analytics.fact_country_performance"):
        assert second[same] == first[same]
    log = quality.read_run_log(wh)
    assert log.count() == 2
    assert {r["step_name"] for r in log.collect()} == {"monitoring"}
    history = quality.read_row_counts(wh)
    assert history.count() == 22
    assert history.select("recorded_at").distinct().count() == 2


def test_monitoring_logs_warning_on_empty_warehouse(spark):
    wh = _warehouse(spark)
    from podium.plans.star import build_star
    from podium.sources.feed import RAW_SCHEMA

    star = build_star(wh, spark.createDataFrame([], RAW_SCHEMA))
    started = dt.datetime.now(dt.timezone.utc)
    result = jobs.monitoring_run(wh, star, run_id="0badf00d", started_at=started)
    row = result.run_log_row.first()
    assert row["status"] == "WARNING" and row["run_id"] == "0badf00d"
    assert row["rows_processed"] == 0 and row["error_message"] is None
    assert row["duration_secs"] >= 0
    failed = {r["check"] for r in result.report.where(~F.col("passed")).collect()}
    assert failed == {"Staging has data", "Fact event performance has data"}


def test_run_history_newest_first(spark):
    history = apps.run_history(spark, data_dir("odd")).collect()
    assert len(history) == 10
    starts = [r["started_at"] for r in history]
    assert starts == sorted(starts, reverse=True)


def test_run_ids_are_eight_hex_characters():
    for _ in range(20):
        rid = quality.new_run_id()
        assert len(rid) == 8 and all(c in "0123456789abcdef" for c in rid)

"""Every query with reference SQL returns the same rows as that SQL run in DuckDB.

Both sides read the same source tables; the SQL is an independent statement of
the query's result.  Ordered queries must also return the SQL's order.
"""

from __future__ import annotations

import duckdb
import pytest

from conftest import data_dir, rows_of, same_rows
from podium import apps
from podium.operators import staging
from podium.plans import histories, insights, quality, star
from podium.streaming import jobs as streams

CASES = {
    "stg_athlete_events": (apps.stg_athlete_events, staging.STAGING_SQL, False),
    "stg_athlete_events_script": (apps.stg_athlete_events_script, staging.SCRIPT_STAGING_SQL, False),
    "stg_load_once": (apps.stg_load_once, staging.STAGE_LOAD_ONCE_SQL, False),
    "repeated_load_report": (apps.repeated_load_report, staging.REPEATED_LOAD_REPORT_SQL, True),
    "cast_failure_report": (apps.cast_failure_report, staging.CAST_FAILURE_REPORT_SQL, False),
    "dim_athlete": (apps.dim_athlete, star.STAR_TABLE_SQL["dim_athlete"], False),
    "dim_country": (apps.dim_country, star.STAR_TABLE_SQL["dim_country"], False),
    "dim_coach": (apps.dim_coach, star.STAR_TABLE_SQL["dim_coach"], False),
    "dim_coach_script": (apps.dim_coach_script, star.SCRIPT_STAR_TABLE_SQL["dim_coach"], False),
    "dim_host": (apps.dim_host, star.STAR_TABLE_SQL["dim_host"], False),
    "dim_sport": (apps.dim_sport, star.STAR_TABLE_SQL["dim_sport"], False),
    "dim_medals": (apps.dim_medals, star.STAR_TABLE_SQL["dim_medals"], False),
    "dim_event": (apps.dim_event, star.STAR_TABLE_SQL["dim_event"], False),
    "fact_athlete_performance": (apps.fact_athlete_performance, star.STAR_TABLE_SQL["fact_athlete_performance"], False),
    "fact_athlete_performance_script": (
        apps.fact_athlete_performance_script,
        star.SCRIPT_STAR_TABLE_SQL["fact_athlete_performance"],
        False,
    ),
    "fact_country_performance": (apps.fact_country_performance, star.STAR_TABLE_SQL["fact_country_performance"], False),
    "fact_event_performance": (apps.fact_event_performance, star.STAR_TABLE_SQL["fact_event_performance"], False),
    "build_star": (apps.build_star_app, star.BUILD_STAR_SQL, False),
    "build_star_script": (apps.build_star_script_app, star.BUILD_STAR_SCRIPT_SQL, False),
    "computed_medal_table": (apps.computed_medal_table, insights.COMPUTED_MEDAL_TABLE_SQL, True),
    "games_medal_table": (apps.games_medal_table, insights.GAMES_MEDAL_TABLE_SQL, True),
    "host_summary": (apps.host_summary, insights.HOST_SUMMARY_SQL, False),
    "athlete_career_span": (apps.athlete_career_span, insights.ATHLETE_CAREER_SPAN_SQL, False),
    "athlete_total_mismatch": (apps.athlete_total_mismatch, insights.ATHLETE_TOTAL_MISMATCH_SQL, False),
    "country_name_conflicts": (apps.country_name_conflicts, insights.COUNTRY_NAME_CONFLICTS_SQL, False),
    "record_progression": (apps.record_progression, histories.RECORD_PROGRESSION_SQL, False),
    "country_medal_history": (apps.country_medal_history, histories.COUNTRY_MEDAL_HISTORY_SQL, False),
    "dim_athlete_history": (apps.dim_athlete_history, histories.ATHLETE_HISTORY_SQL, False),
    "medal_reconciliation": (apps.medal_reconciliation, insights.MEDAL_RECONCILIATION_SQL, True),
    "quality_report": (apps.quality_report, quality.QUALITY_REPORT_SQL, False),
    "quality_status": (apps.quality_status, quality.QUALITY_STATUS_SQL, False),
    "run_history": (apps.run_history, quality.RUN_HISTORY_SQL, True),
    "dimension_key_uniqueness": (apps.dimension_key_uniqueness, quality.DIMENSION_KEY_UNIQUENESS_SQL, False),
    "stream_load_counts": (apps.stream_load_counts, streams.LOAD_COUNTS_SQL, True),
    "stream_medal_table": (apps.stream_medal_table, insights.COMPUTED_MEDAL_TABLE_SQL, True),
    "stream_staging": (apps.stream_staging, staging.STAGING_SQL, False),
    "dim_athlete_upsert": (apps.dim_athlete_upsert, star.STAR_TABLE_SQL["dim_athlete"], False),
}

SOURCES = ("sf0.001", "odd")


def duckdb_rows(source: str, sql: str):
    con = duckdb.connect()
    for table in ("athlete_results", "feed_lines", "run_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir(source)}/{table}.parquet')")
    return rows_of(con.execute(sql).fetchall())


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, source):
    fn, sql, ordered = CASES[name]
    got = rows_of(fn(spark, data_dir(source)).collect())
    want = duckdb_rows(source, sql)
    assert len(got) == len(want)
    if ordered:
        assert got == want
    else:
        assert same_rows(got, want)

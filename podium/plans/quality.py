"""Data-quality checks, row-count history and the run log.

A check is a name, an observed count and an expectation.  Each table is
aggregated once, every check's count comes from that one pass, and the
results are combined with ``unionByName``.  A failing check never stops the
others.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.clean import MEDAL_VALUES
from podium.functions.keys import elapsed_seconds
from podium.functions.ordering import asc, desc
from podium.plans.star import Star, table_counts
from podium.sources.warehouse import Warehouse

MONITORING_LAYER = "monitoring"
RUN_LOG_TABLE = "pipeline_run_log"
ROW_COUNT_TABLE = "table_row_counts"

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("step_name", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("rows_processed", T.LongType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("completed_at", T.TimestampType(), True),
        T.StructField("duration_secs", T.DoubleType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)
ROW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("recorded_at", T.TimestampType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
    ]
)
REPORT_SCHEMA = "check string, passed boolean, actual bigint"

SUCCESS = "SUCCESS"
WARNING = "WARNING"


# ---- the four kinds of check -------------------------------------------------
def count_equals_zero(name: str, table: DataFrame, bad_row: Column) -> DataFrame:
    """Rows meeting ``bad_row`` must number 0."""
    actual = F.coalesce(F.count_if(bad_row), F.lit(0)).cast("bigint")
    return table.agg(actual.alias("actual")).select(
        F.lit(name).alias("check"), (F.col("actual") == 0).alias("passed"), "actual"
    )


def not_null(name: str, table: DataFrame, column: str) -> DataFrame:
    """The column holds no NULL."""
    return count_equals_zero(name, table, F.col(column).isNull())


def accepted_values(name: str, table: DataFrame, column: str, values) -> DataFrame:
    """Every non-NULL value is one of ``values`` (NULL is not counted, as with ``NOT IN``)."""
    c = F.col(column)
    return count_equals_zero(name, table, c.isNotNull() & ~c.isin(*values))


def minimum_rows(name: str, table: DataFrame, minimum: int = 1) -> DataFrame:
    """The table has at least ``minimum`` rows."""
    return table.agg(F.count(F.lit(1)).cast("bigint").alias("actual")).select(
        F.lit(name).alias("check"), (F.col("actual") >= minimum).alias("passed"), "actual"
    )


# ---- the warehouse's six checks -------------------------------------------------
CHECK_NAMES = (
    "No null athlete IDs in dim_athlete",
    "No null country codes in dim_country",
    "Valid medal values only",
    "Staging has data",
    "No orphaned athletes in fact",
    "Fact event performance has data",
)


def quality_report(star: Star) -> DataFrame:
    """The six checks as ``(check, passed, actual)`` rows."""
    checks = [
        not_null(CHECK_NAMES[0], star.dim_athlete, "athlete_id"),
        not_null(CHECK_NAMES[1], star.dim_country, "country_code"),
        accepted_values(CHECK_NAMES[2], star.dim_medals, "medal", MEDAL_VALUES),
        minimum_rows(CHECK_NAMES[3], star.stg_athlete_events, 1),
        not_null(CHECK_NAMES[4], star.fact_athlete_performance, "athlete_sk"),
        minimum_rows(CHECK_NAMES[5], star.fact_event_performance, 1),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def quality_status(report: DataFrame) -> DataFrame:
    """Passed and total checks, and ``SUCCESS`` only if every check passed."""
    return report.agg(
        F.count_if("passed").cast("bigint").alias("passed"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    ).select(
        "passed",
        "total",
        F.when(F.col("passed") == F.col("total"), F.lit(SUCCESS)).otherwise(F.lit(WARNING)).alias("status"),
    )


# ---- monitoring tables ------------------------------------------------------------
def create_monitoring_tables(warehouse: Warehouse) -> None:
    """Creates the run log and the row-count history if absent."""
    warehouse.create_if_absent(MONITORING_LAYER, RUN_LOG_TABLE, RUN_LOG_SCHEMA)
    warehouse.create_if_absent(MONITORING_LAYER, ROW_COUNT_TABLE, ROW_COUNT_SCHEMA)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_appended(MONITORING_LAYER, RUN_LOG_TABLE, RUN_LOG_SCHEMA)


def read_row_counts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_appended(MONITORING_LAYER, ROW_COUNT_TABLE, ROW_COUNT_SCHEMA)


def record_table_counts(warehouse: Warehouse, star: Star, recorded_at: dt.datetime | None = None) -> DataFrame:
    """Appends the eleven table counts with one shared timestamp; returns the appended rows.

    The counts are computed once, appended in one write, and the appended
    rows are read back by their timestamp.
    """
    recorded_at = recorded_at or utc_now()
    counts = table_counts(star).select(
        F.lit(recorded_at).cast("timestamp").alias("recorded_at"), "table_name", "row_count"
    )
    create_monitoring_tables(warehouse)
    warehouse.append(MONITORING_LAYER, ROW_COUNT_TABLE, counts.coalesce(1))
    return read_row_counts(warehouse).where(F.col("recorded_at") == F.lit(recorded_at).cast("timestamp"))


def new_run_id() -> str:
    """Eight lowercase hex characters, new for each run."""
    return secrets.token_hex(4)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def run_log_row(
    spark,
    run_id: str,
    step_name: str,
    status: str,
    rows_processed: int,
    started_at: dt.datetime,
    completed_at: dt.datetime | None = None,
    error_message: str | None = None,
) -> DataFrame:
    """One audit row; the duration is computed from the two timestamps."""
    completed_at = completed_at or max(utc_now(), started_at)
    row = spark.createDataFrame(
        [(run_id, step_name, status, int(rows_processed), started_at, completed_at, error_message)],
        "run_id string, step_name string, status string, rows_processed bigint, "
        "started_at timestamp, completed_at timestamp, error_message string",
    )
    return row.select(
        "run_id",
        "step_name",
        "status",
        "rows_processed",
        "started_at",
        "completed_at",
        elapsed_seconds("started_at", "completed_at").alias("duration_secs"),
        "error_message",
    )


def append_run_log(warehouse: Warehouse, row: DataFrame) -> None:
    """Appends audit rows to the run log, creating it if absent."""
    create_monitoring_tables(warehouse)
    warehouse.append(MONITORING_LAYER, RUN_LOG_TABLE, row.coalesce(1))


def run_history(run_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent run-log rows, newest first."""
    return (
        run_log.select("run_id", "step_name", "status", "rows_processed", "duration_secs", "started_at")
        .orderBy(
            desc("started_at"),
            asc("run_id"),
            asc("step_name"),
            asc("status"),
            asc("rows_processed"),
            asc("duration_secs"),
        )
        .limit(n)
    )


# ---- reference SQL (DuckDB) --------------------------------------------------------
def _reference_sql():
    from podium.plans.star import STAR_WITH_SQL

    return STAR_WITH_SQL


QUALITY_REPORT_SQL = _reference_sql() + """
, checks AS (
  SELECT 'No null athlete IDs in dim_athlete' AS "check",
         (SELECT count(*) FROM dim_athlete WHERE athlete_id IS NULL)::BIGINT AS actual, 0 AS expected, 0 AS minimum
  UNION ALL SELECT 'No null country codes in dim_country',
         (SELECT count(*) FROM dim_country WHERE country_code IS NULL)::BIGINT, 0, 0
  UNION ALL SELECT 'Valid medal values only',
         (SELECT count(*) FROM dim_medals WHERE medal NOT IN ('Gold', 'Silver', 'Bronze', 'No Medal'))::BIGINT, 0, 0
  UNION ALL SELECT 'Staging has data', (SELECT count(*) FROM stg_athlete_events)::BIGINT, NULL, 1
  UNION ALL SELECT 'No orphaned athletes in fact',
         (SELECT count(*) FROM fact_athlete_performance WHERE athlete_sk IS NULL)::BIGINT, 0, 0
  UNION ALL SELECT 'Fact event performance has data', (SELECT count(*) FROM fact_event_performance)::BIGINT, NULL, 1
)
SELECT "check", CASE WHEN expected IS NULL THEN actual >= minimum ELSE actual = expected END AS passed, actual
FROM checks"""

QUALITY_STATUS_SQL = (
    "SELECT count(*) FILTER (WHERE passed)::BIGINT AS passed, count(*)::BIGINT AS total, "
    "CASE WHEN count(*) FILTER (WHERE passed) = count(*) THEN 'SUCCESS' ELSE 'WARNING' END AS status "
    "FROM (" + QUALITY_REPORT_SQL + ")"
)

RUN_HISTORY_SQL = """
SELECT run_id, step_name, status, rows_processed, duration_secs, started_at
FROM run_log
ORDER BY started_at DESC NULLS FIRST, run_id NULLS LAST, step_name NULLS LAST, status NULLS LAST,
         rows_processed NULLS LAST, duration_secs NULLS LAST
LIMIT 10"""

DIMENSION_KEY_UNIQUENESS_SQL = _reference_sql() + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {sk} AS sk, count(*)::BIGINT AS rows FROM {t} "
    f"WHERE {sk} IS NOT NULL GROUP BY {sk} HAVING count(*) >= 2"
    for t, sk in (
        ("dim_athlete", "athlete_sk"),
        ("dim_country", "country_sk"),
        ("dim_coach", "coach_sk"),
        ("dim_host", "host_sk"),
        ("dim_sport", "sport_sk"),
        ("dim_medals", "medal_sk"),
        ("dim_event", "event_sk"),
    )
)

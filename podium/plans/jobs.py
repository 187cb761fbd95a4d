"""End-to-end jobs: ingesting delivered files, monitoring, and the scheduled refresh.

Each step is a Spark job over the warehouse's tables; the steps run in order
and an exception stops the steps after it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.staging import MODEL
from podium.plans import quality
from podium.plans.star import Star, build_star
from podium.sources.feed import RAW_SCHEMA, conform_feed, longest_value, MAX_VALUE_LENGTH
from podium.sources.feed_lines import load_plan
from podium.sources.warehouse import Warehouse

RAW_LAYER = "raw"
RAW_TABLE = "raw_athlete_events"


def create_raw_table(warehouse: Warehouse) -> None:
    """Creates the append-only raw table if absent."""
    warehouse.create_if_absent(RAW_LAYER, RAW_TABLE, RAW_SCHEMA)


def read_raw(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_appended(RAW_LAYER, RAW_TABLE, RAW_SCHEMA)


def ingest_feed_lines(warehouse: Warehouse, lines: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Appends the accepted delivered files to the raw table; returns the appended rows.

    Every accepted file is one load with its own ``loaded_at``; rejected files
    append nothing; earlier loads are not consulted, so the same files loaded
    twice are appended twice.
    """
    loaded_at = loaded_at or quality.utc_now()
    create_raw_table(warehouse)
    rows, times = load_plan(lines, loaded_at)
    warehouse.append(RAW_LAYER, RAW_TABLE, rows)
    return read_raw(warehouse).join(times.select("loaded_at"), "loaded_at", "left_semi").select(
        *RAW_SCHEMA.fieldNames()
    )


def ingest_csv(warehouse: Warehouse, csv: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Appends one CSV load (read with ``read_feed_csv``) to the raw table, stamped ``loaded_at``.

    A value longer than 500 characters fails the load before anything is
    appended.
    """
    loaded_at = loaded_at or quality.utc_now()
    conformed = conform_feed(csv)
    longest = conformed.agg(longest_value(conformed).alias("n")).first()["n"] or 0
    if longest > MAX_VALUE_LENGTH:
        raise ValueError(f"a value of {longest} characters exceeds the raw limit of {MAX_VALUE_LENGTH}")
    create_raw_table(warehouse)
    warehouse.append(RAW_LAYER, RAW_TABLE, conformed.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")))
    return read_raw(warehouse).where(F.col("loaded_at") == F.lit(loaded_at).cast("timestamp"))


@dataclass(frozen=True)
class MonitoringResult:
    row_counts: DataFrame
    report: DataFrame
    status: DataFrame
    run_log_row: DataFrame


def monitoring_run(
    warehouse: Warehouse, star: Star, run_id: str | None = None, started_at: dt.datetime | None = None
) -> MonitoringResult:
    """Records row counts, evaluates the checks and appends one run-log row with the status.

    A failed check gives ``WARNING`` and still logs a row; an exception
    appends no run-log row.  The report is collected once (six rows) so the
    logged status and the returned report agree.
    """
    spark = warehouse.spark
    run_id = run_id or quality.new_run_id()
    started_at = started_at or quality.utc_now()
    quality.create_monitoring_tables(warehouse)
    counts = quality.record_table_counts(warehouse, star)
    report_rows = quality.quality_report(star).collect()
    report = spark.createDataFrame(report_rows, quality.REPORT_SCHEMA)
    status_row = quality.quality_status(report).first()
    row = quality.run_log_row(spark, run_id, "monitoring", status_row["status"], 0, started_at)
    logged = row.collect()
    quality.append_run_log(warehouse, spark.createDataFrame(logged, quality.RUN_LOG_SCHEMA))
    log_row = quality.read_run_log(warehouse).where(
        (F.col("run_id") == F.lit(run_id)) & (F.col("started_at") == F.lit(started_at).cast("timestamp"))
    )
    return MonitoringResult(counts, report, quality.quality_status(report), log_row)


def refresh_warehouse(
    warehouse: Warehouse, lines: DataFrame, variant: str = MODEL, loaded_at: dt.datetime | None = None
) -> tuple[Star, MonitoringResult]:
    """The scheduled refresh: ingest the files, rebuild the star, count, check and log."""
    ingest_feed_lines(warehouse, lines, loaded_at)
    star = build_star(warehouse, read_raw(warehouse), variant)
    return star, monitoring_run(warehouse, star)

"""Warehouse storage: safe replacement, and a star built over a heavily skewed raw table."""

from __future__ import annotations

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of, same_rows
from podium import apps
from podium.plans.star import STAR_TABLE_SQL, build_star
from podium.sources.warehouse import Warehouse


def test_failed_rebuild_keeps_previous_contents(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = spark.range(1000).withColumn("v", F.col("id") * 2)
    wh.replace("analytics", "t", first)
    # A rebuild that fails part-way: some tasks write files before one raises.
    failing = spark.range(1000).repartition(8).withColumn(
        "v", F.when(F.col("id") == 997, F.raise_error(F.lit("interrupted"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception):
        wh.replace("analytics", "t", failing)
    kept = wh.read("analytics", "t")
    assert kept.count() == 1000 and kept.agg(F.sum("v")).first()[0] == 999 * 1000
    wh.replace("analytics", "t", spark.range(5))
    assert wh.read("analytics", "t").count() == 5


def test_star_over_a_hot_athlete_matches_reference_sql(spark):
    raw = apps.read_results(spark, data_dir("sf0.001"))
    # Made-up skew: one raw row repeated 30,000 times, far more than all other rows together.
    hot = raw.where(F.col("athlete_id").isNotNull()).limit(1)
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(30000))).alias("_copy")).drop("_copy")
    skewed = raw.unionByName(copies)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    star = build_star(wh, skewed)

    con = duckdb.connect()
    con.register("athlete_results_frame", skewed.toPandas())
    con.execute("CREATE VIEW athlete_results AS SELECT * FROM athlete_results_frame")
    for table in ("fact_athlete_performance", "fact_event_performance", "dim_athlete"):
        want = rows_of(con.execute(STAR_TABLE_SQL[table]).fetchall())
        got = rows_of(star.table(table).collect())
        assert same_rows(got, want), table


def test_the_build_committed_last_is_read(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # A slow build names its folder first and is committed after a quick one.
    names = iter(["b", "a"])
    monkeypatch.setattr("podium.sources.warehouse.new_version_id", lambda: next(names))
    wh.replace("analytics", "t", spark.range(3))
    wh.replace("analytics", "t", spark.range(7))
    assert wh.read("analytics", "t").count() == 7


def test_queries_see_new_source_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = apps.read_results(spark, data_dir("sf0.001")).limit(200)
    raw.write.parquet(f"{folder}/athlete_results.parquet")
    before = apps.stg_athlete_events(spark, folder).count()
    apps.read_results(spark, data_dir("sf0.001")).limit(200).write.mode("append").parquet(f"{folder}/athlete_results.parquet")
    assert apps.stg_athlete_events(spark, folder).count() == 2 * before

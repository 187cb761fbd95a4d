"""Incremental jobs equal their batch counterparts, across stops and restarts.

Each test lays the source results out as one Parquet file per load, runs the
stream over the first half, stops, adds the rest and runs again on the same
checkpoint; the final result must equal the batch job over all rows.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of, same_rows
from podium import apps
from podium.operators import dimensions, staging
from podium.plans import insights
from podium.sources.warehouse import Warehouse
from podium.streaming import jobs as streams


@pytest.fixture(scope="module")
def loads(spark):
    raw = apps.read_results(spark, data_dir("odd"))
    times = [r["loaded_at"] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    return raw, times


def _write_loads(raw, times, folder):
    for i, t in enumerate(times):
        raw.where(F.col("loaded_at") == F.lit(t)).coalesce(1).write.parquet(os.path.join(folder, f"load-{i:03d}"))


def _two_runs(spark, raw, times, start):
    """Runs ``start(source_glob)`` over the first half of the loads, then again over all of them."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "raw")
    half = max(1, len(times) // 2)
    _write_loads(raw, times[:half], src)
    start(src + "/*/*.parquet", root).awaitTermination()
    for i, t in enumerate(times[half:], start=half):
        raw.where(F.col("loaded_at") == F.lit(t)).coalesce(1).write.parquet(os.path.join(src, f"load-{i:03d}"))
    start(src + "/*/*.parquet", root).awaitTermination()
    return root


def test_stream_staging_equals_batch(spark, loads):
    raw, times = loads

    def start(src, root):
        return streams.start_stream_staging(spark, src, f"{root}/stg", f"{root}/ck", max_files_per_trigger=1)

    root = _two_runs(spark, raw, times, start)
    got = spark.read.schema(staging.STAGING_SCHEMA).parquet(f"{root}/stg")
    assert same_rows(rows_of(got.collect()), rows_of(staging.stage(raw).collect()))


def test_stream_medal_table_equals_batch(spark, loads):
    raw, times = loads
    holder = {}

    def start(src, root):
        wh = holder.setdefault("wh", Warehouse(spark, f"{root}/wh"))
        return streams.start_stream_medal_table(spark, src, wh, f"{root}/ck", max_files_per_trigger=1)

    _two_runs(spark, raw, times, start)
    got = streams.read_stream_medal_table(holder["wh"])
    want = insights.computed_medal_table(staging.stage(raw))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_stream_load_counts_equal_batch(spark, loads):
    raw, times = loads
    holder = {}

    def start(src, root):
        wh = holder.setdefault("wh", Warehouse(spark, f"{root}/wh"))
        return streams.start_stream_load_counts(spark, src, wh, f"{root}/ck", max_files_per_trigger=1)

    _two_runs(spark, raw, times, start)
    got = streams.read_stream_load_counts(holder["wh"])
    want = (
        raw.groupBy(F.to_date("loaded_at").alias("day"))
        .agg(F.count_distinct("loaded_at").alias("loads"), F.count(F.lit(1)).alias("rows"))
        .orderBy("day")
    )
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_dim_athlete_upsert_equals_rebuild(spark, loads):
    raw, times = loads
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "raw")
    _write_loads(raw, times, src)
    # The first load arrives a second time under another file name.
    raw.where(F.col("loaded_at") == F.lit(times[0])).coalesce(1).write.parquet(os.path.join(src, "again"))
    for _ in range(2):
        streams.start_dim_athlete_upsert(
            spark, src + "/*/*.parquet", f"{root}/dim", f"{root}/loads", f"{root}/ck", max_files_per_trigger=2
        ).awaitTermination()
    got = streams.read_upserted_dim(spark, f"{root}/dim")
    want = dimensions.dim_athlete(staging.stage(raw))
    assert got.count() == want.count()
    assert same_rows(rows_of(got.collect()), rows_of(want.collect()))


def test_load_once_ingest_loads_each_file_once(spark):
    lines = apps.read_feed_lines(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "lines")
    names = [r["file_name"] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    half = len(names) // 2
    lines.where(F.col("file_name").isin(names[:half])).repartition(2, "file_name").write.parquet(f"{src}/a")

    def run():
        streams.start_load_once_ingest(
            spark, src + "/*/*.parquet", f"{root}/raw", f"{root}/ledger", f"{root}/ck", max_files_per_trigger=1
        ).awaitTermination()

    run()
    lines.where(F.col("file_name").isin(names[half:])).repartition(2, "file_name").write.parquet(f"{src}/b")
    # The first half again, under the same names in a new landed file: already loaded, so skipped.
    lines.where(F.col("file_name").isin(names[:half])).coalesce(1).write.parquet(f"{src}/c")
    run()
    run()
    got = streams.read_ingested_raw(spark, f"{root}/raw", f"{root}/ledger").drop("loaded_at")
    wh = Warehouse(spark, f"{root}/batch")
    from podium.plans.jobs import ingest_feed_lines

    want = ingest_feed_lines(wh, lines).drop("loaded_at")
    assert same_rows(rows_of(got.collect()), rows_of(want.collect()))


def test_load_once_with_a_new_checkpoint_and_a_split_file(spark):
    # Made-up delivered files of one column.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "file_name string, line_no long, line string"

    def land(rows, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/lines/{name}")

    def run(checkpoint):
        streams.start_load_once_ingest(
            spark, f"{root}/lines/*/*.parquet", f"{root}/raw", f"{root}/ledger", f"{root}/{checkpoint}"
        ).awaitTermination()
        return streams.read_ingested_raw(spark, f"{root}/raw", f"{root}/ledger").count()

    land([("a", 1, "athlete_id"), ("a", 2, "A1"), ("b", 2, "A2")], "first")
    assert run("one") == 1  # file b lacks its header and waits
    assert run("two") == 1
    land([("a", 3, "A3")], "second")
    with pytest.raises(Exception, match="before all of its lines"):
        run("two")


def test_load_once_with_a_late_header_a_gap_and_a_stop(spark, monkeypatch):
    # Made-up delivered files of one column.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def land(rows, name):
        lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
        lines.coalesce(1).write.parquet(f"{root}/lines/{name}")

    def run(checkpoint):
        streams.start_load_once_ingest(
            spark, f"{root}/lines/*/*.parquet", f"{root}/raw", f"{root}/ledger", f"{root}/{checkpoint}"
        ).awaitTermination()
        rows = streams.read_ingested_raw(spark, f"{root}/raw", f"{root}/ledger").collect()
        return sorted(r["athlete_id"] for r in rows)

    land([("late", 2, "A1"), ("late", 3, "A2"), ("gap", 1, "athlete_id"), ("gap", 3, "B2"), ("all", 1, "athlete_id"), ("all", 2, "C1")], "a")
    assert run("one") == ["C1"]
    land([("late", 1, "athlete_id"), ("late", 3, "A2")], "b")
    assert run("one") == ["A1", "A2", "C1"]
    land([("gap", 2, "B1")], "c")

    write = streams._overwrite_batch

    def stopped(rows, path, name):
        if path.endswith("/ledger"):
            raise RuntimeError("stopped before the ledger was written")
        write(rows, path, name)

    with monkeypatch.context() as stop:
        stop.setattr(streams, "_overwrite_batch", stopped)
        with pytest.raises(Exception, match="stopped before"):
            run("one")
    assert run("two") == ["A1", "A2", "B1", "B2", "C1"]
    assert run("one") == ["A1", "A2", "B1", "B2", "C1"]

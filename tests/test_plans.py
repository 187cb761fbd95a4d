"""Plan shape and scale properties: no Python UDFs, no single-partition windows over
facts, filters reaching the scan, and numbering that survives a hot key.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from podium import apps
from podium.functions.ordering import asc
from podium.operators.numbering import number_rows
from podium.operators.staging import stage
from podium.plans import analytics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark):
    return apps.built_star(spark, data_dir("sf0.001"))


@pytest.mark.parametrize(
    "query",
    ["medal_table", "top_sports", "sport_summary", "athlete_search", "event_results", "medal_distribution", "top_athletes"],
)
def test_queries_stay_in_the_jvm(star, query):
    plan = _plan(getattr(analytics, query)(star) if query not in ("athlete_search",) else analytics.athlete_search(star, "o'"))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_staging_filter_reaches_the_scan(spark):
    raw = apps.read_results(spark, data_dir("sf0.001"))
    plan = _plan(stage(raw))
    assert "PushedFilters: [IsNotNull(athlete_id)]" in plan
    assert "Exchange" not in plan or "RoundRobinPartitioning" in plan


def test_medal_distribution_reduces_before_joining(star):
    plan = _plan(analytics.medal_distribution(star))
    # The fact is aggregated per medal key (partial aggregation) below the join.
    assert plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<medal_sk:string,_copies:bigint>" in plan


def test_numbering_survives_a_hot_key(spark):
    # Made-up rows: one key holds half of all rows, all identical.
    hot = spark.range(20000).select(F.lit("hot").alias("k"), F.lit(1).alias("v"))
    cold = spark.range(20000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("k"), F.col("id").alias("v"))
    df = hot.unionByName(cold)
    numbered = number_rows(df, [asc("k"), asc("v")], "n")
    # The only window runs over the per-partition counts on the broadcast side, not over the rows.
    plan = _plan(numbered)
    window_lines = [i for i, line in enumerate(plan.splitlines()) if "Window [" in line]
    broadcast_lines = [i for i, line in enumerate(plan.splitlines()) if "BroadcastExchange" in line]
    assert len(window_lines) == 1 and broadcast_lines and broadcast_lines[0] < window_lines[0]
    rows = numbered.orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(1, 40001))
    keys = [(r["k"], r["v"]) for r in rows]
    assert keys == sorted(keys)
    # With the salt as the last sort key, the range partitioner splits the hot block over
    # several sorted partitions (coalescing is off so the partitions are seen as planned).
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = df.withColumn("s", F.monotonically_increasing_id()).orderBy(asc("k"), asc("v"), asc("s"))
        parts = (
            ordered.select("k", F.spark_partition_id().alias("p"))
            .where(F.col("k") == "hot")
            .select("p")
            .distinct()
            .count()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts > 1


def test_numbering_ignores_partitioning(spark):
    base = spark.range(5000).select((F.col("id") % 7).alias("a"), (F.col("id") % 11).alias("b"))
    one = [tuple(r) for r in number_rows(base.coalesce(1), [asc("a"), asc("b")], "n").orderBy("n").collect()]
    many = [tuple(r) for r in number_rows(base.repartition(13), [asc("a"), asc("b")], "n").orderBy("n").collect()]
    assert one == many


def test_replicate_makes_exact_copies(spark):
    from podium.operators.replicate import replicate

    # Made-up counts around the chunk size, including one far above it.
    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 8), ("d", 9), ("e", 100)], "k string, n bigint")
    got = {r["k"]: r["count"] for r in replicate(df, "n", chunk=8).groupBy("k").count().collect()}
    assert got == {"a": 1, "b": 7, "c": 8, "d": 9, "e": 100}


def test_numbering_of_counted_rows_equals_numbering_their_copies(spark):
    from podium.operators.numbering import number_copies

    # Made-up counts, one of them above what a single task makes at once.
    rows = [("b", 2), ("a", 3), ("c", 25_001), (None, 1), ("b", 1), ("d", 0)]
    df = spark.createDataFrame(rows, "k string, copies bigint").repartition(3)
    got = number_copies(df, [asc("k")], "n", "copies")
    assert got.columns == ["n", "k"]
    want = ["a"] * 3 + ["b"] * 3 + ["c"] * 25_001 + [None]
    assert [tuple(r) for r in got.orderBy("n").collect()] == list(enumerate(want, 1))


def test_facts_are_sorted_before_equal_rows_are_repeated(spark, star, monkeypatch):
    from podium.operators import facts

    # Twenty profiles and countries under one key make 400 equal rows of each result.
    results = star.stg_athlete_events.where("athlete_id IS NOT NULL AND nationality IS NOT NULL").limit(5)
    times = spark.range(20).select()
    dims = star.dimensions()
    for name, key in (("dim_athlete", "athlete_sk"), ("dim_country", "country_sk")):
        dims[name] = dims[name].dropDuplicates([key]).crossJoin(times)
    sorted_rows = []
    number = facts.number_copies
    monkeypatch.setattr(facts, "number_copies", lambda df, *a: sorted_rows.append(df.count()) or number(df, *a))
    fact = facts.fact_event_performance(results, dims)
    assert sorted_rows == [5] and fact.count() == fact.select("event_performance_sk").distinct().count() >= 2000


def test_stored_facts_hold_equal_rows_once(spark, tmp_path):
    from podium.plans.star import StarOnDemand, read_star
    from podium.sources.feed import RAW_SCHEMA
    from podium.sources.warehouse import Warehouse

    # Made-up results of one athlete under four names: each of the four results matches all four profiles.
    values = {c: F.lit("1") for c in RAW_SCHEMA.fieldNames()}
    values |= {"athlete_name": F.col("id").cast("string"), "result_value": F.col("id").cast("string")}
    raw = spark.range(4).select(*[v.alias(c) for c, v in values.items() if c != "loaded_at"], F.now().alias("loaded_at"))
    warehouse = Warehouse(spark, str(tmp_path))
    lazy = StarOnDemand(warehouse, raw)
    lazy.build()
    for fact, number in (("fact_event_performance", "event_performance_sk"), ("fact_athlete_performance", "athlete_performance_sk")):
        version = warehouse.current_version("analytics", fact)
        assert spark.read.parquet(f"{tmp_path}/analytics/{fact}/v={version}").count() == lazy.counted(fact).count() == 4
        for table in (lazy.table(fact), warehouse.read("analytics", fact), read_star(warehouse).table(fact)):
            assert table.columns[0] == number and sorted(r[0] for r in table.collect()) == list(range(1, 17))
    # Every fact row meets the four profiles again, and results come in order.
    results = [r["result_value"] for r in analytics.athlete_events(lazy, "").collect()]
    assert results == [float(i) for i in range(4) for _ in range(16)]
    assert results == [r["result_value"] for r in analytics.athlete_events(read_star(warehouse), "").collect()]


def test_rows_repeated_after_a_sort_are_in_order(spark):
    from podium.operators.replicate import replicate_in_order

    # Made-up counts, one of them above what a single task makes at once.
    df = spark.createDataFrame([("c", 2), ("a", 25_001), ("b", 0), (None, 1)], "k string, n bigint").repartition(3)
    got = replicate_in_order(df, [asc("k")], "n")
    assert got.columns == ["k"] and [r["k"] for r in got.collect()] == ["a"] * 25_001 + ["c"] * 2 + [None]


def test_a_query_builds_only_the_tables_it_reads(spark, tmp_path):
    from podium.plans.star import StarOnDemand
    from podium.sources.warehouse import Warehouse

    warehouse = Warehouse(spark, str(tmp_path))
    lazy = StarOnDemand(warehouse, apps.read_results(spark, data_dir("sf0.001")))
    assert lazy.dim_coach.count() > 0
    assert warehouse.exists("staging", "stg_athlete_events") and warehouse.exists("analytics", "dim_coach")
    assert not warehouse.exists("analytics", "dim_athlete") and not warehouse.exists("analytics", "fact_event_performance")


def test_event_results_limit_before_joining_athletes(spark, star):
    from podium.functions.ordering import desc

    columns = analytics.EVENT_RESULT_COLUMNS
    order = [desc("year"), asc("sport"), asc("medal"), *[asc(c) for c in columns if c not in ("year", "sport", "medal")]]
    for limit in (1, 7, 500):
        want = analytics.medal_results(star).orderBy(*order).limit(limit).collect()
        got = analytics.event_results(star, limit=limit)
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want]
    # The athletes' names come after the results were counted and cut.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("athlete_name") < plan.index("GlobalLimit 500", plan.index("GlobalLimit 500") + 1)

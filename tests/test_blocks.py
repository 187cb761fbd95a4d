"""Filters, joins, aggregates and sorts on their own return what the same step in SQL returns."""

from __future__ import annotations

import duckdb
import pytest

from conftest import data_dir, rows_of, same_rows
from podium import blocks
from podium.operators.joins import lookup_repeated
from podium.plans.star import STAR_WITH_SQL

UNORDERED = {
    "filter_required": "SELECT * FROM athlete_results WHERE athlete_id IS NOT NULL",
    "filter_medalists": """
        SELECT * FROM fact_event_performance
        JOIN (SELECT medal_sk, medal FROM dim_medals WHERE medal <> 'No Medal') USING (medal_sk)""",
    "join_left_lookup": """
        SELECT athlete_id, nationality AS country_code, country_sk
        FROM stg_athlete_events LEFT JOIN dim_country ON nationality = dim_country.country_code""",
    "join_left_composite": """
        SELECT * FROM (SELECT athlete_id, year, host_city FROM stg_athlete_events)
        LEFT JOIN dim_host USING (year, host_city)""",
    "join_left_default": """
        SELECT * FROM (SELECT athlete_id, coalesce(coach_name, 'No Coach') AS coach_name FROM stg_athlete_events)
        LEFT JOIN dim_coach USING (coach_name)""",
    "join_star": """
        SELECT * FROM fact_event_performance JOIN dim_host USING (host_sk) JOIN dim_sport USING (sport_sk)
        JOIN dim_event USING (event_sk) JOIN dim_medals USING (medal_sk)""",
    "agg_distinct_rows": """
        SELECT DISTINCT nationality, country_total_gold, country_total_medals FROM stg_athlete_events""",
    "agg_count": """
        SELECT count(*) AS rows, count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS medal_rows
        FROM stg_athlete_events""",
    "agg_count_distinct": """
        SELECT count(DISTINCT athlete_id) AS athletes, count(DISTINCT sport) AS sports,
               count(DISTINCT nationality) AS countries
        FROM stg_athlete_events""",
    "agg_group_count": "SELECT medal, count(*) AS rows FROM stg_athlete_events GROUP BY medal",
    "agg_group_count_distinct": """
        SELECT sport, count(DISTINCT athlete_id) AS athletes, count(DISTINCT event) AS events
        FROM stg_athlete_events GROUP BY sport""",
    "agg_conditional_count": """
        SELECT games_type, count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS medal_rows
        FROM stg_athlete_events GROUP BY games_type""",
    "agg_group_dedupe": "SELECT DISTINCT athlete_name, country_name FROM stg_athlete_events",
}

#: Table or subquery, sort keys before all other columns, and how many rows are returned.
ORDERED = {
    "sort_rows": ("(SELECT DISTINCT sport FROM dim_sport)", ["sport"], None),
    "top_k": ("stg_athlete_events", ["total_medals_won DESC"], 10),
    "sort_multi_limit": ("stg_athlete_events", ["year DESC", "sport", "medal"], 500),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request):
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW athlete_results AS SELECT * FROM read_parquet('{data_dir(request.param)}/athlete_results.parquet')"
    )
    return data_dir(request.param), con


def in_sql(con, query: str, columns: list[str]) -> list[tuple]:
    names = ", ".join(f'"{c}"' for c in columns)
    return rows_of(con.execute(f"{STAR_WITH_SQL} SELECT {names} FROM ({query})").fetchall())


@pytest.mark.parametrize("name", UNORDERED)
def test_rows(spark, source, name):
    folder, con = source
    if name == "join_star" and folder == data_dir("odd"):
        pytest.skip("repeated keys make millions of rows")
    got = getattr(blocks, name)(spark, folder)
    assert len(set(got.columns)) == len(got.columns)
    rows = rows_of(got.collect())
    assert rows and same_rows(rows, in_sql(con, UNORDERED[name], got.columns))


@pytest.mark.parametrize("name", ORDERED)
def test_rows_and_their_order(spark, source, name):
    folder, con = source
    table, keys, limit = ORDERED[name]
    got = getattr(blocks, name)(spark, folder)
    leading = [k.split()[0] for k in keys]
    order = [f"{k} NULLS FIRST" if k.endswith("DESC") else f"{k} NULLS LAST" for k in keys]
    order += [f"{c} NULLS LAST" for c in got.columns if c not in leading]
    query = f"SELECT * FROM {table} ORDER BY {', '.join(order)}" + (f" LIMIT {limit}" if limit else "")
    rows = rows_of(got.collect())
    assert rows and rows == in_sql(con, query, got.columns)


def test_repeated_keys_are_looked_up_once(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, None, "x"), (4, "b", "x")], "n int, s string, t string")
    s = spark.createDataFrame([("a", 1), ("a", None), ("b", 3), (None, 4), ("c", 5)], "s string, u int")
    t = spark.createDataFrame([("x", 7), ("x", 8), ("x", 8)], "t string, v int")
    joined, plain = lookup_repeated(rows, {"s": s, "t": t}), rows.join(s, "s").join(t, "t")
    assert joined.columns == plain.columns
    assert same_rows(rows_of(joined.collect()), rows_of(plain.collect()))
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") > plan.index("Generate")

"""Seven hand-made raw rows with known results: padding, casing, failed casts,
repeated keys, NULL keys and a second load.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from podium.plans import analytics, quality
from podium.plans.star import build_star, table_counts
from podium.sources.feed import FEED_COLUMNS, RAW_SCHEMA
from podium.sources.warehouse import Warehouse

BASE = {
    "athlete_id": "A1", "athlete_name": " Ana Ruiz ", "gender": "Female", "age": "24",
    "date_of_birth": "1984-03-02", "nationality": " esp", "country_name": "Spain", "sport": "Swimming",
    "event": "100m Free", "games_type": "Summer", "year": "2008", "host_city": "Beijing",
    "team_or_individual": "Individual", "medal": " gold", "result_value": "53.1", "result_unit": "seconds",
    "total_olympics_attended": "2", "total_medals_won": "3", "gold_medals": "1", "silver_medals": "2",
    "bronze_medals": "0", "country_total_gold": "40", "country_total_medals": "150",
    "country_first_participation": "1900", "country_best_rank": "6", "is_record_holder": "No",
    "coach_name": "Lee", "height_cm": "175.5", "weight_kg": "64", "notes": "-",
}


def _rows():
    r1 = dict(BASE)
    r2 = {**r1, "age": "28", "year": "2012", "host_city": "London", "medal": "SILVER"}
    r3 = {**r1, "athlete_id": "A2", "athlete_name": "Bo O'Neil", "age": "23.0", "nationality": "IRL",
          "country_name": "Ireland", "sport": "Athletics", "event": "100m", "medal": "Bronze",
          "result_value": "10.9", "total_medals_won": "1", "country_total_gold": "10",
          "country_total_medals": "35", "is_record_holder": "-", "coach_name": "-"}
    r4 = {**r3, "event": "Long Jump", "result_unit": "metres", "result_value": "6.8", "medal": None}
    r5 = {**r1, "athlete_id": "A3", "athlete_name": "Cy Berg", "age": "unknown", "date_of_birth": "1990-02-30",
          "nationality": "NOR", "country_name": "Norway", "sport": "Biathlon", "event": "Relay",
          "games_type": "Winter", "host_city": "Oslo", "team_or_individual": "Team", "total_medals_won": None,
          "country_total_medals": None, "is_record_holder": None, "coach_name": None}
    r6 = {**r1, "athlete_id": "A4", "athlete_name": "Di Wu", "nationality": None, "year": "tbd",
          "team_or_individual": None, "result_value": "-"}
    r7 = {**r1, "athlete_id": None}
    return [r1, r2, r3, r4, r5, r6, r7]


def _raw(spark, loads=1):
    out = []
    for i in range(loads):
        stamp = dt.datetime(2026, 1, 1 + i, tzinfo=dt.timezone.utc)
        out += [tuple(r[c] for c in FEED_COLUMNS) + (stamp,) for r in _rows()]
    return spark.createDataFrame(out, RAW_SCHEMA)


@pytest.fixture(scope="module")
def one_load(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return build_star(wh, _raw(spark))


def _counts(star):
    return {r["table_name"].split(".")[1]: r["row_count"] for r in table_counts(star).collect()}


def test_table_counts(one_load):
    assert _counts(one_load) == {
        "stg_athlete_events": 6, "dim_athlete": 4, "dim_country": 3, "dim_coach": 3, "dim_host": 3,
        "dim_sport": 4, "dim_medals": 4, "dim_event": 5, "fact_athlete_performance": 6,
        "fact_country_performance": 3, "fact_event_performance": 8,
    }


def test_second_load_doubles_facts_only(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    counts = _counts(build_star(wh, _raw(spark, loads=2)))
    assert counts["stg_athlete_events"] == 12
    assert counts["fact_athlete_performance"] == 12
    assert counts["fact_event_performance"] == 16
    assert counts["dim_athlete"] == 4 and counts["fact_country_performance"] == 3


def test_script_variant_coach_default(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    star = build_star(wh, _raw(spark), variant="script")
    assert sorted(r[0] for r in star.dim_coach.select("coach_name").collect()) == ["Lee", "Unknown"]


def test_known_keys(one_load):
    hosts = {(r["year"], r["host_city"]): r["host_sk"] for r in one_load.dim_host.collect()}
    assert hosts[(2008, "Beijing")] == "57ff2159f8d51822ac8f8c7a807b4dbf"
    medals = {r["medal"]: r["medal_sk"] for r in one_load.dim_medals.collect()}
    assert medals["Gold"] == "9768feb3fdb1f267b06093bc572952dd"


def test_fact_numbers_are_gapless(one_load):
    for fact, sk in (
        ("fact_athlete_performance", "athlete_performance_sk"),
        ("fact_country_performance", "country_performance_sk"),
        ("fact_event_performance", "event_performance_sk"),
    ):
        numbers = sorted(r[0] for r in one_load.table(fact).select(sk).collect())
        assert numbers == list(range(1, len(numbers) + 1))


def test_overview(one_load):
    assert analytics.total_athletes(one_load).first()[0] == 4
    assert analytics.total_countries(one_load).first()[0] == 3
    assert analytics.total_sports(one_load).first()[0] == 3
    assert analytics.total_events(one_load).first()[0] == 5
    assert [tuple(r) for r in analytics.medal_distribution(one_load).collect()] == [
        ("Gold", 3), ("Bronze", 2), ("Silver", 1)
    ]
    assert [tuple(r) for r in analytics.top_sports(one_load).collect()] == [
        ("Swimming", 2), ("Athletics", 1), ("Biathlon", 1)
    ]


def test_medal_table_order(one_load):
    rows = [(r["country_name"], r["total_medals"], r["other_medals"]) for r in analytics.medal_table(one_load).collect()]
    assert rows == [("Norway", None, None), ("Spain", 150, 110), ("Ireland", 35, 25)]
    assert [tuple(r) for r in analytics.country_profile(one_load, "Spain").collect()] == [(40, 150, 6, 1900)]


def test_search(one_load):
    assert analytics.athlete_search(one_load, "ruiz").count() == 2
    assert analytics.athlete_search(one_load, "o'neil").count() == 1
    assert analytics.athlete_search(one_load, "wu").count() == 0
    assert analytics.athlete_events(one_load, "o'neil").count() == 8
    assert analytics.athlete_career(one_load, "o'neil").count() == 1
    assert analytics.athlete_career(one_load, "ruiz").count() == 0
    assert [r[0] for r in analytics.country_athletes(one_load, "Spain").collect()] == ["Ana Ruiz"]


def test_top_athletes(one_load):
    names = [r["athlete_name"] for r in analytics.top_athletes(one_load).collect()]
    assert names == ["Cy Berg", "Ana Ruiz", "Ana Ruiz", "Di Wu", "Bo O'Neil", "Bo O'Neil"]


def test_events_page(one_load):
    assert [r[0] for r in analytics.sport_list(one_load).collect()] == ["Athletics", "Biathlon", "Swimming"]
    assert [tuple(r) for r in analytics.host_list(one_load).collect()] == [
        (2012, "London"), (2008, "Beijing"), (2008, "Oslo")
    ]
    assert analytics.event_results(one_load).count() == 7
    assert analytics.event_results(one_load, year=2008).count() == 6
    assert analytics.event_results(one_load, sport="Athletics").count() == 4
    assert [tuple(r) for r in analytics.sport_summary(one_load).collect()] == [
        ("Athletics", "Summer", 1, 2, 4), ("Biathlon", "Winter", 1, 1, 1), ("Swimming", "Summer", 1, 1, 2)
    ]


def test_quality(one_load):
    report = {r["check"]: (r["passed"], r["actual"]) for r in quality.quality_report(one_load).collect()}
    assert [a for _, a in report.values()] == [0, 0, 0, 6, 0, 8]
    assert tuple(quality.quality_status(quality.quality_report(one_load)).first()) == (6, 6, "SUCCESS")


def test_failing_checks(spark, one_load):
    from dataclasses import replace

    empty = one_load.stg_athlete_events.limit(0)
    broken = replace(
        one_load,
        stg_athlete_events=empty,
        fact_event_performance=one_load.fact_event_performance.limit(0),
        dim_medals=spark.createDataFrame([("x", "Platinum")], "medal_sk string, medal string"),
        fact_athlete_performance=spark.createDataFrame([(1, None)], "athlete_performance_sk bigint, athlete_sk string"),
    )
    report = {r["check"]: (r["passed"], r["actual"]) for r in quality.quality_report(broken).collect()}
    assert report["Staging has data"] == (False, 0)
    assert report["Fact event performance has data"] == (False, 0)
    assert report["Valid medal values only"] == (False, 1)
    assert report["No orphaned athletes in fact"] == (False, 1)
    assert quality.quality_status(quality.quality_report(broken)).first()["status"] == "WARNING"

"""Names, placings, ratings, periods, corrections and forecasts against direct computations.

All athletes in rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from conftest import data_dir, rows_of, same_rows
from podium import apps
from podium.operators.staging import STAGING_SCHEMA
from podium.plans import contests, forecasts, names, periods
from podium.plans.corrected_medals import CorrectedMedals
from podium.sources.feed import FEED_COLUMNS, RAW_SCHEMA


@pytest.fixture(scope="module")
def staged(spark):
    return [r.asDict() for r in apps.stg_athlete_events(spark, data_dir("odd")).collect()]


def staging(spark, rows):
    return spark.createDataFrame([[r.get(f.name) for f in STAGING_SCHEMA] for r in rows], STAGING_SCHEMA)


def plain(name):
    return re.sub("[ \t\xa0]+", " ", (name or "").upper()).strip(" ")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rows):
    count = defaultdict(Counter)
    for r in rows:
        if r["nationality"] is not None and plain(r["athlete_name"]):
            count[r["nationality"]][plain(r["athlete_name"])] += 1
    found = []
    for country, n in count.items():
        best = {}
        for a, b in combinations(n, 2):
            if abs(len(a) - len(b)) <= 2 and n[a] != n[b] and (d := edits(a, b)) <= 2:
                few, many = sorted((a, b), key=n.get)
                best[few] = min(best.get(few, (9,)), (d, -n[many], many))
        found += [(country, name, b[2], b[0], n[name], -b[1]) for name, b in best.items()]
    return found


def test_misspelt_names(spark):
    spellings = {"Anna Berg": 5, "Ana Berg": 2, "Anna Burgh": 1, "anna  berg": 1, "Zoé Li": 3, "Zoe Li": 3, "Zo Li": 1}
    spellings |= {"A": 1, "Ab": 2, "": 4, "Hanna Berge": 1, "Anne Berger": 2, "X" * 60: 2, "X" * 58 + "yz": 1}
    rows = [{"nationality": c, "athlete_name": n} for c in ("AAA", None) for n, k in spellings.items() for _ in range(k)]
    rows.append({"nationality": "BBB", "athlete_name": "Ana Berg"})
    got = [tuple(r) for r in names.misspelt_names(staging(spark, rows)).collect()]
    assert len(got) > 5 and same_rows(got, misspelt(rows))


def test_misspelt_names_of_a_table(spark, staged):
    got = apps.misspelt_athlete_names(spark, data_dir("odd")).collect()
    assert same_rows([tuple(r) for r in got], misspelt(staged))


def test_results_have_one_valid_profile(spark, staged):
    history = defaultdict(list)
    for h in apps.dim_athlete_history(spark, data_dir("odd")).collect():
        history[h["athlete_id"]].append(h)
    want = []
    for r in staged:
        at = r["loaded_at"]
        (h,) = (h for h in history[r["athlete_id"]] if h["valid_from"] <= at and (h["valid_to"] is None or at < h["valid_to"]))
        profile = [h[c] for c in ("athlete_name", "gender", "date_of_birth", "is_record_holder", "valid_from")]
        own = [r[c] for c in ("nationality", "year", "games_type", "sport", "event", "medal", "result_value", "result_unit")]
        want.append((r["athlete_id"], *profile, *own, at))
    assert same_rows(rows_of(apps.results_with_valid_profile(spark, data_dir("odd")).collect()), rows_of(want))


def placings(rows):
    best = {}
    for r in rows:
        key = (r["year"], r["sport"], r["event"], r["result_unit"])
        if None in key or r["result_value"] is None or not np.isfinite(r["result_value"]):
            continue
        merit = r["result_value"] * (-1 if key[3] == "seconds" else 1)
        contest = best.setdefault(key, {})
        contest[r["athlete_id"]] = max(merit, contest.get(r["athlete_id"], merit))
    for key, contest in best.items():
        merits = np.sort(np.array(list(contest.values())))
        n = len(merits)
        for athlete, merit in contest.items():
            better, worse = n - np.searchsorted(merits, merit, "right"), np.searchsorted(merits, merit)
            value = abs(merit) if merit == 0 else merit * (-1 if key[3] == "seconds" else 1)
            yield (*key, athlete, float(value), int(better) + 1, n, worse / (n - 1) if n > 1 else None)


def test_placings(spark, staged):
    assert same_rows(rows_of(apps.event_placings(spark, data_dir("odd")).collect()), rows_of(placings(staged)))


def test_equal_results_share_a_place(spark):
    values = {"a": 9.5, "b": 9.9, "c": 9.9, "d": 12.0, "e": float("nan")}
    rows = [
        {"year": 2000, "sport": "Run", "event": "100m", "result_unit": "seconds", "athlete_id": i, "result_value": v}
        for i, v in values.items()
    ]
    got = {r["athlete_id"]: (r["place"], r["beaten_share"]) for r in contests.event_placings(staging(spark, rows * 2)).collect()}
    assert got == {"a": (1, 1.0), "b": (2, 1 / 3), "c": (2, 1 / 3), "d": (4, 0.0)}


def test_ratings_solve_their_rule(spark, staged, monkeypatch):
    monkeypatch.setattr(contests, "_BLOCK", 3)
    places = defaultdict(list)
    for *contest, athlete, _, place, _, _ in placings(staged):
        places[tuple(contest)].append((athlete, place))
    ids = sorted({a for entries in places.values() for a, _ in entries})
    at = {a: i for i, a in enumerate(ids)}
    beats = np.zeros((len(ids), len(ids)))
    for entries in places.values():
        for a, p in entries:
            for b, q in entries:
                beats[at[a], at[b]] += p < q
    defeats = beats.sum(0)
    given = np.where(defeats > 0, beats / np.maximum(defeats, 1), 1 / len(ids))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * given, np.full(len(ids), 0.15))
    got = {r["athlete_id"]: r["rating"] for r in apps.athlete_ratings(spark, data_dir("odd")).collect()}
    assert sorted(got) == ids
    assert np.allclose([got[a] for a in ids], want, rtol=1e-3, atol=0)


def test_ratings_need_few_passes(spark, monkeypatch):
    """Two groups of athletes with chance results, joined by one contest, settle after a few passes."""
    random, received, passes = np.random.default_rng(1), contests._received, []
    monkeypatch.setattr(contests, "_received", lambda *tables: passes.append(1) or received(*tables))
    rows = [
        {"year": year, "sport": "Run", "event": f"{group}", "result_unit": "m", "athlete_id": f"{group}{i}", "result_value": value}
        for group in "ab"
        for year in range(1990, 1996)
        for i, value in enumerate(random.random(30).tolist())
    ] + [
        {"year": 2000, "sport": "Run", "event": "c", "result_unit": "m", "athlete_id": i, "result_value": v}
        for i, v in (("a0", 1.0), ("b0", 2.0))
    ]
    ratings = [r["rating"] for r in contests.athlete_ratings(staging(spark, rows)).collect()]
    assert len(ratings) == 60 and abs(sum(ratings) / 60 - 1) < 1e-9
    assert len(passes) <= 20


def test_athletes_by_period(spark, staged):
    by_year = defaultdict(set)
    for r in staged:
        if r["year"] is not None:
            by_year[r["year"]].add(r["athlete_id"])
    years = sorted(by_year)
    want = {(a, b): len(set().union(*(by_year[y] for y in years if a <= y <= b))) for a in years for b in years if a <= b}
    got = {(r[0], r[1]): r[2] for r in apps.athletes_by_period(spark, data_dir("odd")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    assert periods.athletes_by_period(periods.yearly_athletes(staging(spark, []))).isEmpty()


def medal_counts(rows):
    results = defaultdict(list)
    order = ["Gold", "Silver", "Bronze", "No Medal"]
    for r in rows:
        key = (r["athlete_id"], r["year"], *((r[c] or "").lower() for c in ("games_type", "sport", "event")))
        if None not in (r["year"], r["games_type"], r["sport"], r["event"]):
            rank = (-r["loaded_at"].timestamp(), order.index(r["medal"]), r["nationality"] is None, r["nationality"] or "")
            results[key].append((rank, r["medal"], r["nationality"]))
    table = defaultdict(Counter)
    for (_, year, games_type, *_), found in results.items():
        _, medal, country = min(found)
        if country is not None and medal != "No Medal":
            table[year, games_type, country][medal] += 1
    return [(*k, n["Gold"], n["Silver"], n["Bronze"]) for k, n in table.items()]


def test_corrected_medals_in_any_order_and_after_a_stop(spark, staged, monkeypatch):
    raw = apps.read_results(spark, data_dir("odd")).cache()
    loads = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    medals = CorrectedMedals(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert medals.take_in(raw.where(raw.loaded_at == loads[-1]))
    # A run that stops before its last step changes nothing, and its load is taken in later.
    before = rows_of(medals.table().collect())
    with monkeypatch.context() as stop:
        stop.setattr(type(raw.write), "mode", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            medals.take_in(raw.where(raw.loaded_at == loads[0]))
    assert same_rows(rows_of(medals.table().collect()), before)
    assert medals.take_in(raw.where(raw.loaded_at.isin(loads[:2])))
    assert medals.take_in(raw)
    assert not medals.take_in(raw)
    assert same_rows(rows_of(medals.table().collect()), medal_counts(staged))


def test_missing_ids_are_traced_by_name_and_birth_date(spark, staged):
    people = {r["athlete_id"]: r["person_id"] for r in apps.athlete_id_crosswalk(spark, data_dir("odd")).collect()}
    known = {(r["date_of_birth"], plain(r["athlete_name"])): people[r["athlete_id"]] for r in staged}
    got = apps.recover_missing_athlete_ids(spark, data_dir("odd")).collect()
    raw = apps.read_results(spark, data_dir("odd"))
    assert len(got) == raw.where("athlete_id is null").count()
    for r in got:
        key = (r["date_of_birth"], plain(r["athlete_name"]))
        assert r["athlete_id"] == (known.get(key) if all(key) else None)
    assert any(r["athlete_id"] for r in got)


def test_load_profile(spark):
    raw = [r.asDict() for r in apps.read_results(spark, data_dir("odd")).collect()]
    want, seen = [], defaultdict(set)
    for load in sorted({r["loaded_at"] for r in raw}):
        rows = [r for r in raw if r["loaded_at"] == load]
        for c in FEED_COLUMNS:
            n = Counter(r[c] for r in rows)
            missing = n.pop(None, 0)
            new = n.keys() - seen[c]
            seen[c] |= new
            want.append((load, c, len(rows), missing, len(n), len(new), sum(n[v] for v in new)))
    assert same_rows(rows_of(apps.load_profile(spark, data_dir("odd")).collect()), rows_of(want))


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_forecast_beats_repeating_the_last_games(spark, folder):
    history = {}
    for r in apps.country_medal_history(spark, data_dir(folder)).collect():
        history[r["games_type"], r["year"], r["country_code"]] = r["gold"] + r["silver"] + r["bronze"]
    errors = defaultdict(lambda: [0.0, 0.0])
    held = {t: sorted({y for u, y, _ in history if u == t}) for t, _, _ in history}
    for r in apps.medal_forecast(spark, data_dir(folder)).collect():
        games_type, year, country, medals, forecast = r
        assert forecast >= 0
        if year > held[games_type][-1]:
            assert medals is None and year == held[games_type][-1] + 4
            continue
        assert medals == history.get((games_type, year, country), 0)
        last = held[games_type][held[games_type].index(year) - 1]
        naive = history.get((games_type, last, country), 0)
        errors[games_type, year][0] += (forecast - medals) ** 2
        errors[games_type, year][1] += (naive - medals) ** 2
    assert len(errors) == sum(len(y) - 1 for y in held.values())
    assert sum(ours < naive for ours, naive in errors.values()) > len(errors) / 2


def test_forecast_rests_on_earlier_games(spark):
    columns = "games_type string, year long, country_code string, gold long, silver long, bronze long"
    won = [("summer", 1900, "AAA", 2, 0, 0), ("summer", 1904, "BBB", 1, 1, 1), ("summer", 1908, "AAA", 0, 0, 4)]
    got = {(r[1], r[2]): (r[3], round(r[4], 6)) for r in forecasts.medal_forecast(spark.createDataFrame(won, columns)).collect()}
    assert got[1904, "AAA"] == (0, 2.0) and got[1908, "BBB"] == (0, 3.0) and got[1908, "AAA"] == (4, round(1.8 / 1.9, 6))
    assert got[1912, "AAA"] == (None, round((2 * 0.81 + 4) / 2.71, 6))


def test_raw_rows_of_new_questions_may_be_missing(spark):
    empty = staging(spark, [])
    assert contests.event_placings(empty).isEmpty() and contests.athlete_ratings(empty).isEmpty()
    assert names.misspelt_names(empty).isEmpty()
    lost = dict.fromkeys(f.name for f in RAW_SCHEMA) | {"loaded_at": dt.datetime(2026, 1, 1)}
    raw = spark.createDataFrame([[lost[f.name] for f in RAW_SCHEMA]], RAW_SCHEMA)
    assert [r["athlete_id"] for r in names.recover_missing_ids(raw, empty).collect()] == [None]


def test_spellings_are_compared_without_names_or_broadcast(spark, monkeypatch):
    # Made-up names; only numbers may travel with the many spellings of each.
    rows = spark.createDataFrame([("AAA", "Ann Lee"), ("AAA", "Ann Lee"), ("AAA", "Ann Le")], "nationality string, athlete_name string")
    found = names.misspelt_names(rows)
    assert [tuple(r) for r in found.collect()] == [("AAA", "ANN LE", "ANN LEE", 1, 1, 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert any("SortMergeJoin [key" in line for line in plan)
    assert not any("Project" in line and "key#" in line and "country_code#" in line for line in plan)
    # The spellings are shuffled once for both sides.
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()

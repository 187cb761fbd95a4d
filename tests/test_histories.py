"""Athlete ids, profiles, CSV folders and quarantined lines against direct computations.

All athletes and file lines below are made up for the tests.
"""

from __future__ import annotations

import re
import tempfile
from collections import Counter

from conftest import data_dir, rows_of, same_rows
from podium import apps
from podium.operators.components import smallest_in_component
from podium.plans import histories
from podium.sources.csv_files import scan_csv_files
from podium.sources.feed import FEED_COLUMNS
from podium.sources.feed_lines import feed_rows
from podium.sources.quarantine import judge_lines


def test_components_of_long_chains_and_stars(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    star = [("s000", f"s{i:03}") for i in range(1, 80)]
    odd = [("x", "x"), (None, "x"), ("y", None), *star[:5]]
    edges = spark.createDataFrame(chain + star + odd, "a string, b string")
    got = dict(map(tuple, smallest_in_component(edges).collect()))
    assert got == {f"c{i:03}": "c000" for i in range(1, 61)} | {f"s{i:03}": "s000" for i in range(1, 80)}


def test_crosswalk_matches_a_direct_search(spark):
    staged = apps.stg_athlete_events(spark, data_dir("odd")).select("athlete_id", "athlete_name", "date_of_birth")
    rows = [r for r in staged.collect()]
    count = Counter(r[0] for r in rows)
    group = {i: {i} for i in count}
    by_name = {}
    for athlete, name, born in rows:
        name = re.sub("[ \t\xa0]+", " ", (name or "").upper()).strip(" ")
        if name and born:
            other = group[by_name.setdefault((name, born), athlete)]
            if other is not group[athlete]:
                other |= group[athlete]
                for i in list(group[athlete]):
                    group[i] = other
    want = [(i, min(g, key=lambda x: (-count[x], x)), len(g)) for i, g in group.items()]
    assert same_rows(want, rows_of(histories.athlete_id_crosswalk(apps.stg_athlete_events(spark, data_dir("odd"))).collect()))


def test_profile_takes_the_most_frequent_values(spark):
    staged = apps.stg_athlete_events(spark, data_dir("sf0.001"))
    athlete = staged.groupBy("athlete_id").count().orderBy("count", ascending=False).first()[0]
    own = staged.where(staged.athlete_id == athlete).collect()
    got = histories.athlete_profile_by_id(staged, athlete).collect()
    assert len(got) == 1
    for c in histories.PROFILE_FIGURES:
        values = Counter(r[c] for r in own if r[c] is not None)
        assert got[0][c] == (min(values, key=lambda v: (-values[v], v)) if values else None)
    assert histories.athlete_profile_by_id(staged, "nobody").count() == 0


def test_csv_files_are_bound_by_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "a.csv": "athlete_id,notes,other\nA1,\"x, \"\"y\"\"\",z\n\nA1,007\n",
        "b.csv": "notes,athlete_id\r\n 24.0 ,A2\r\n" + "n" * 600 + ",NA\r\n",
        "c.csv": "athlete_id\nA3\nA4,too,many\n",
        "d.csv": "athlete_id,notes\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", newline="") as f:
            f.write(text)
    got = scan_csv_files(spark, folder).select("file_name", "athlete_id", "notes").collect()
    want = [("a.csv", "A1", 'x, "y"'), ("a.csv", "A1", "007"), ("b.csv", "A2", " 24.0 "), ("b.csv", None, "n" * 600)]
    assert same_rows(want, rows_of(got))


def test_bad_lines_are_set_aside_one_by_one(spark):
    text = ["athlete_id,notes,other", "A1,hello", "A2,a,b,c", f"A3,x,{'o' * 501}", f'A4,"{"q" * 500}"']
    lines = [("f", i + 1, t) for i, t in enumerate(text)] + [("no header", 2, "A9")]
    got = judge_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    want = [
        ("f", 2, None, None, "A1", "hello"),
        ("f", 3, "too_many_fields", text[2], None, None),
        ("f", 4, "value_too_long", text[3], None, None),
        ("f", 5, None, None, "A4", "q" * 500),
        ("no header", 2, "too_many_fields", "A9", None, None),
    ]
    assert same_rows(want, rows_of(got.select("file_name", "line_no", "reason", "bad_line", "athlete_id", "notes").collect()))


def test_accepted_files_load_the_same_lines_with_a_quarantine(spark):
    lines = apps.read_feed_lines(spark, data_dir("sf0.001"))
    plain = feed_rows(lines).select("file_name", *FEED_COLUMNS)
    judged = apps.quarantine_ingest(spark, data_dir("sf0.001"))
    assert judged.count() == lines.where("line_no > 1").count()
    accepted = judged.join(plain.select("file_name").distinct(), "file_name").select("file_name", *FEED_COLUMNS)
    assert same_rows(rows_of(plain.collect()), rows_of(accepted.collect()))

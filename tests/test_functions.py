"""Column expressions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from podium.functions import clean, keys
from podium.functions.text import name_matches
from podium.operators.staging import repeated_load_report, stage
from podium.session import apply_recommended_conf
from podium.sources.feed import RAW_SCHEMA


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_long(spark):
    got = _one(spark, ["23.0", "22.5", "-22.5", "1e2", " 7 ", "\t24", "1d", "unknown", None, "99999999999999999999", "1:02.35", "175,5"], clean.parse_long)
    assert got == [23, 23, -23, 100, 7, None, None, None, None, None, None, None]


def test_parse_double(spark):
    got = _one(spark, ["53.1", "1e2", "1d", "1f", "175,5", "nan", "-inf", "inf", " 2.5 ", "-", None], clean.parse_double)
    assert got[:2] == [53.1, 100.0] and got[2:5] == [None, None, None]
    assert math.isnan(got[5]) and got[6] == -math.inf and got[7] == math.inf
    assert got[8:] == [2.5, None, None]


def test_parse_date(spark):
    got = _one(spark, ["1984-03-02", "1990-2-3", "1990-02-30", "1990", "02/01/1990", " 1990-01-02 ", "1990-01-02 x"], clean.parse_date)
    assert got == [dt.date(1984, 3, 2), dt.date(1990, 2, 3), None, None, None, dt.date(1990, 1, 2), None]


def test_medal_and_defaults(spark):
    assert _one(spark, [" gold", "SILVER", "Bronze ", None, "DNF", "-"], clean.clean_medal) == [
        "Gold", "Silver", "Bronze", "No Medal", "No Medal", "No Medal"
    ]
    assert _one(spark, [None, " - ", "Lee "], lambda c: clean.trim_or_default(c, "No Coach")) == ["No Coach", "-", "Lee"]
    assert _one(spark, [None, " - ", "--"], clean.trim_sentinel_to_null) == [None, None, "--"]
    assert _one(spark, [None, "-", " note "], clean.clean_notes) == [None, "No Notes", "note"]


def test_keys(spark):
    df = spark.createDataFrame([(1984, "Sodra City"), (None, "X"), (2008, None)], "year bigint, city string")
    got = [r[0] for r in df.select(keys.md5_composite_key("year", "city")).collect()]
    assert got == ["5b6e56dcbfd86461268d0ae945662387", None, None]


def test_name_search_wildcards_and_quotes(spark):
    # Made-up names.
    names = ["Bo O'Neil", "Ana_Ruiz", "A%B", "back\\slash", "Anna"]

    def matches(term):
        return [n for n, m in zip(names, _one(spark, names, lambda c: name_matches(c, term))) if m]

    assert matches("o'n") == ["Bo O'Neil"]
    assert matches("a_r") == ["Ana_Ruiz"]
    assert matches("a%z") == ["Ana_Ruiz"]
    assert matches("\\s") == ["back\\slash"]
    assert matches("nn") == ["Anna"]


def test_only_whole_texts_are_numbers(spark):
    values = ["23\n", "23\r", "infinity", "+nan", "1e-30000000", "0.5", "-0.49"]
    assert _one(spark, values, clean.parse_long) == [None, None, None, None, 0, 1, 0]
    assert _one(spark, values, clean.parse_double)[:4] == [None] * 4


def test_dates_and_whole_numbers_of_any_length(spark):
    values = ["+5", "-0", "007", "999999999999999999", "9223372036854775807", "9223372036854775808", "5\n", "-", ""]
    expected = [5, 0, 7, 999999999999999999, 9223372036854775807, None, None, None, None]
    assert _one(spark, values, clean.parse_long) == expected
    dates = _one(spark, ["0001-1-1", "1582-10-04", "1900-02-29", "2001-02-03T00", "\t2001-02-03"], clean.parse_date)
    assert dates == [dt.date(1, 1, 1), dt.date(1582, 10, 4), None, None, None]


def test_staging_runs_no_method_too_long_for_the_compiler(spark, capsys, tmp_path):
    apply_recommended_conf(spark)
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{tmp_path}/results")
    stage(spark.read.parquet(f"{tmp_path}/results")).explain("codegen")
    sizes = [int(s) for s in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    limit = int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    assert sizes and all(size <= 8000 or size > limit for size in sizes)


def test_wide_rows_are_shuffled_once_to_find_repeated_loads(spark, capsys, tmp_path):
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{tmp_path}/results")
    repeated_load_report(spark.read.parquet(f"{tmp_path}/results")).explain()
    assert len(re.findall(r"Exchange hashpartitioning\(athlete_id", capsys.readouterr().out)) == 1

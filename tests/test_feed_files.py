"""Delivered files: the Spark parsing equals Python's csv module, file by file."""

from __future__ import annotations

import csv
import datetime as dt
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from conftest import data_dir, rows_of, same_rows
from podium import apps
from podium.plans import jobs
from podium.sources.feed import FEED_COLUMNS, MISSING_VALUE_TOKENS
from podium.sources.feed_lines import audit_feed_files, split_fields
from podium.sources.warehouse import Warehouse


def _python_files(lines):
    files = defaultdict(dict)
    for r in lines.collect():
        files[r["file_name"]][r["line_no"]] = r["line"]
    return files


def _python_audit(files):
    out = []
    for name, by_no in files.items():
        header = next(csv.reader([by_no[1]])) if 1 in by_no else []
        data = [next(csv.reader([by_no[n]])) for n in sorted(by_no) if n > 1]
        too_wide = any(len(f) > len(header) for f in data)
        too_long = any(len(v) > 500 for f in data + [header] for v in f)
        reason = "too_many_fields" if too_wide else ("value_too_long" if too_long else None)
        out.append((name, len(data), len(header), reason is None, reason))
    return out


def test_split_fields_matches_csv_module(spark):
    # Made-up lines covering quotes, doubled quotes, empty and edge fields.
    samples = ['a,"b,""c""",,d', ",a,", "a", "", '"x ""q"", y"', "a,,", '""', ',"",x']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    want = [next(csv.reader([s])) if s else [""] for s in samples]
    assert got == want


def test_audit_matches_csv_module(spark):
    for source in ("sf0.001", "odd"):
        lines = apps.read_feed_lines(spark, data_dir(source))
        got = rows_of(audit_feed_files(lines).collect())
        assert same_rows(got, _python_audit(_python_files(lines)))


def test_ingest_matches_csv_module(spark):
    lines = apps.read_feed_lines(spark, data_dir("sf0.001"))
    files = _python_files(lines)
    accepted = {a[0] for a in _python_audit(files) if a[3]}
    want = []
    for name in accepted:
        by_no = files[name]
        header = next(csv.reader([by_no[1]]))
        for n in sorted(by_no):
            if n == 1:
                continue
            fields = next(csv.reader([by_no[n]]))
            row = []
            for c in FEED_COLUMNS:
                v = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
                row.append(None if v is None or v in MISSING_VALUE_TOKENS else v)
            want.append(tuple(row))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stamp = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    got = jobs.ingest_feed_lines(wh, lines, stamp)
    assert same_rows(rows_of(got.drop("loaded_at").collect()), want)
    # One load time per accepted file, all distinct.
    per_file = got.select("loaded_at").distinct().count()
    assert per_file == len([n for n in accepted if len(files[n]) > 1])


def test_second_ingest_appends_again(spark):
    lines = apps.read_feed_lines(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = jobs.ingest_feed_lines(wh, lines, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).count()
    jobs.ingest_feed_lines(wh, lines, dt.datetime(2030, 1, 2, tzinfo=dt.timezone.utc))
    assert jobs.read_raw(wh).count() == 2 * first


def test_quotes_inside_fields_and_long_fields(spark):
    # Made-up lines: text after a closing quote, commas in a quoted part, a very long quoted field.
    long = "x,y" * 40_000
    samples = {'"abc"def,g': ["abcdef", "g"], 'a"b,c"d,e': ['a"b,c"d', "e"], f'1,"{long}",2': ["1", long, "2"]}
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    assert {r[0]: r[1] for r in df.select("line", split_fields(F.col("line"))).collect()} == samples

"""CSV feed files: columns bound by name, missing-value tokens, quoting and the length limit.

Every file here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from conftest import rows_of
from podium.plans import jobs
from podium.sources.feed import FEED_COLUMNS, read_feed_csv
from podium.sources.warehouse import Warehouse

STAMP = dt.datetime(2030, 5, 1, tzinfo=dt.timezone.utc)


def _values(**changes):
    row = {c: f"{c}-v" for c in FEED_COLUMNS}
    row.update(changes)
    return row


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "feed.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _csv(header, rows):
    lines = [",".join(header)]
    for r in rows:
        lines.append(",".join(r[c] for c in header))
    return "\n".join(lines) + "\n"


def _ingest(spark, path):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return wh, jobs.ingest_csv(wh, read_feed_csv(spark, path), STAMP)


def test_columns_bound_by_name_in_any_order(spark):
    row = _values()
    header = list(reversed(FEED_COLUMNS)) + ["source_ref"]
    _, got = _ingest(spark, _write(_csv(header, [{**row, "source_ref": "x"}])))
    got = got.collect()
    assert [got[0][c] for c in FEED_COLUMNS] == [row[c] for c in FEED_COLUMNS]
    assert "source_ref" not in got[0].asDict()


def test_missing_column_and_tokens_become_null(spark):
    row = _values(age="NA", height_cm="", weight_kg="n/a", medal="-", coach_name="null")
    header = [c for c in FEED_COLUMNS if c != "notes"]
    _, got = _ingest(spark, _write(_csv(header, [row])))
    r = got.first()
    assert r["notes"] is None and r["age"] is None and r["height_cm"] is None
    assert r["weight_kg"] is None and r["coach_name"] is None
    assert r["medal"] == "-"


def test_quoted_field_with_doubled_quotes(spark):
    row = _values(notes='"x ""q"", y"')
    _, got = _ingest(spark, _write(_csv(list(FEED_COLUMNS), [row])))
    assert got.first()["notes"] == 'x "q", y'


def test_over_long_value_fails_the_load(spark):
    row = _values(notes="n" * 501)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with pytest.raises(ValueError):
        jobs.ingest_csv(wh, read_feed_csv(spark, _write(_csv(list(FEED_COLUMNS), [row]))), STAMP)
    jobs.create_raw_table(wh)
    assert jobs.read_raw(wh).count() == 0


def test_header_only_file_loads_nothing(spark):
    wh, got = _ingest(spark, _write(",".join(FEED_COLUMNS) + "\n"))
    assert got.count() == 0


def test_text_is_kept_as_written(spark):
    row = _values(age=" 24.0", result_value="1e2", athlete_name="  Ana  ")
    _, got = _ingest(spark, _write(_csv(list(FEED_COLUMNS), [row])))
    r = got.first()
    assert (r["age"], r["result_value"], r["athlete_name"]) == (" 24.0", "1e2", "  Ana  ")
    assert rows_of([[r["loaded_at"]]]) == rows_of([[STAMP]])

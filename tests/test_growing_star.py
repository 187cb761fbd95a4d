"""A star that grows load by load equals one built from all loads at once."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of, same_rows
from podium import apps
from podium.operators.facts import FACTS
from podium.plans import growing_star
from podium.plans.growing_star import EVENT_RESULTS_SQL, GrowingStar
from podium.plans.star import STAR_TABLES


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_equals_a_full_build_after_stops_and_repeats(spark, source, tmp_path, monkeypatch):
    raw = apps.read_results(spark, data_dir(source))
    late = F.pmod(F.xxhash64("loaded_at"), F.lit(2)) == 0
    star = GrowingStar(spark, str(tmp_path))
    assert star.refresh(raw.where(~late))
    before = star.table("fact_event_performance").count()

    with monkeypatch.context() as broken:

        def stop(*_):
            raise RuntimeError("stopped")

        broken.setattr(growing_star.facts, "country_performance_rows", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            star.refresh(raw)
    assert star.table("fact_event_performance").count() == before

    assert star.refresh(raw)
    assert not star.refresh(raw.where(late))
    whole = apps.built_star(spark, data_dir(source))
    for name in STAR_TABLES:
        got, want = star.table(name), whole.table(name)
        if name in FACTS:
            number = want.columns[0]
            assert got.where(F.col(number).isNotNull()).select(number).distinct().count() == want.count()
            got, want = got.drop(number), want.drop(number)
        assert got.count() == want.count(), name
        assert got.exceptAll(want.select(got.columns)).isEmpty(), name

    con = duckdb.connect()
    con.execute(f"CREATE VIEW athlete_results AS SELECT * FROM read_parquet('{data_dir(source)}/athlete_results.parquet')")
    got = star.table("fact_event_performance").drop("event_performance_sk")
    assert same_rows(rows_of(got.collect()), rows_of(con.execute(EVENT_RESULTS_SQL).fetchall()))


def test_a_folder_without_loads_has_no_tables(spark, tmp_path):
    star = GrowingStar(spark, str(tmp_path))
    assert not star.refresh(apps.read_results(spark, data_dir("sf0.001")).where("false"))
    with pytest.raises(FileNotFoundError):
        star.table("dim_athlete")

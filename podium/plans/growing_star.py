"""A star that takes in new loads without being rebuilt.

A load is all raw rows with one ``loaded_at``.  Each run cleans only the loads not
taken in before and adds one part to every table.  Nothing stored is ever changed:
a dimension only gains rows, and every staged row already has its matches, so a new
dimension row can do no more to older facts than repeat them.  That happens where a
dimension holds several rows per lookup key (an athlete under another name, a country
with another first year, a sport with another unit).  Those extra rows are worked
out from the affected older results alone.

A run's parts count once the run is entered in the list of finished runs, its last
step.  The parts of a run that stopped earlier are never read, and the next run takes
the same loads in again.  Runs must not overlap in time.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import facts
from podium.operators.dimensions import build_dimensions
from podium.operators.staging import stage
from podium.plans.star import STAGING_TABLE, STAR_TABLE_SQL
from podium.sources.warehouse import new_version_id

LOADS = "taken_loads"
#: Dimensions that can hold several rows for one lookup key, with the staging columns looked up.
REPEATING = {
    "dim_athlete": {"athlete_id": "athlete_id"},
    "dim_country": {"nationality": "country_code"},
    "dim_sport": {"sport": "sport", "games_type": "games_type"},
}


def _without(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows that ``known`` does not hold; NULLs are equal."""
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(known[c]) for c in rows.columns])
    return rows.join(known, same, "left_anti")


class GrowingStar:
    """The eleven tables of the star and the list of loads taken in, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _finished_runs(self) -> list[str]:
        try:
            return [r["name"] for r in self.spark.read.schema("name string").parquet(f"{self.root}/finished_runs").collect()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def table(self, name: str) -> DataFrame:
        """The contents of a table after the last finished run."""
        runs = self._finished_runs()
        if not runs:
            raise FileNotFoundError(f"no load has been taken in at {self.root}")
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("run").isin(runs)).drop("run")

    def refresh(self, raw: DataFrame) -> bool:
        """Takes in the loads of ``raw`` that are new; returns whether there were any."""
        run, begun = new_version_id(), bool(self._finished_runs())

        def stored(name: str, like: DataFrame) -> DataFrame:
            return self.table(name) if begun else self.spark.createDataFrame([], like.schema)

        def add(name: str, rows: DataFrame) -> DataFrame:
            path = f"{self.root}/{name}/run={run}"
            rows.write.parquet(path)
            return self.spark.read.parquet(path)

        def add_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
            with ThreadPoolExecutor(len(tables)) as pool:
                return dict(zip(tables, pool.map(add, tables, tables.values())))

        offered = raw.select("loaded_at").distinct()
        loads = add(LOADS, _without(offered, stored(LOADS, offered)))
        time = F.unix_micros("loaded_at")
        n, first, last = loads.agg(F.count(F.lit(1)), F.min(time), F.max(time)).first()
        if not n:
            return False
        if first is not None:  # lets the scan skip files and row groups of other times
            span = F.col("loaded_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
            raw = raw.where(span | F.col("loaded_at").isNull())
        staged = add(STAGING_TABLE, stage(raw.join(loads, raw["loaded_at"].eqNullSafe(loads["loaded_at"]), "left_semi")))
        earlier = stored(STAGING_TABLE, staged)

        found = build_dimensions(staged)
        old = {name: stored(name, rows) for name, rows in found.items()}
        new = add_all({name: _without(rows, old[name]) for name, rows in found.items()})
        every = {name: old[name].unionByName(new[name]) for name in found}

        results = facts.event_performance_rows(staged, every)
        for affected, dims in _repeated(earlier, old, new, every):
            results = results.unionByName(facts.event_performance_rows(affected, dims))
        careers = facts.athlete_performance_rows(staged, every["dim_athlete"], every["dim_coach"]).unionByName(
            facts.athlete_performance_rows(_affected(earlier, new, "dim_athlete"), new["dim_athlete"], old["dim_coach"])
        )
        figures = facts.country_performance_rows(staged, every["dim_country"])
        if begun:
            known = self.table("fact_country_performance").select(figures.columns).distinct()
            figures = _without(figures, known).unionByName(
                known.join(new["dim_country"].select("country_sk"), "country_sk").select(figures.columns)
            )

        def numbered(name: str, rows: DataFrame, number: str) -> DataFrame:
            highest = self.table(name).agg(F.max(number)).first()[0] if begun else None
            return rows.select((F.monotonically_increasing_id() + F.lit((highest or 0) + 1)).alias(number), "*")

        add_all(
            {
                name: numbered(name, rows, name.removeprefix("fact_") + "_sk")
                for name, rows in zip(facts.FACTS, (careers, figures, results))
            }
        )
        self.spark.createDataFrame([(run,)], "name string").coalesce(1).write.mode("append").parquet(
            f"{self.root}/finished_runs"
        )
        return True


def _affected(earlier: DataFrame, new: dict[str, DataFrame], name: str) -> DataFrame:
    """Results staged earlier that a new row of one dimension matches."""
    keys = new[name].select([F.col(column).alias(key) for key, column in REPEATING[name].items()])
    return earlier.join(keys, list(REPEATING[name]), "left_semi")


def _repeated(
    earlier: DataFrame, old: dict[str, DataFrame], new: dict[str, DataFrame], every: dict[str, DataFrame]
) -> Iterator[tuple[DataFrame, dict[str, DataFrame]]]:
    """Earlier results and the dimension rows to join them with, so that each new combination occurs once.

    A combination belongs to the first dimension of which it holds a new row: those
    before it take part with their old rows, those after it with all.
    """
    names = list(REPEATING)
    for i, name in enumerate(names):
        yield _affected(earlier, new, name), old | {name: new[name]} | {n: every[n] for n in names[i + 1 :]}


# ---- reference SQL (DuckDB) --------------------------------------------------------
# The event results after the last load, whatever the order in which loads were taken in.
EVENT_RESULTS_SQL = f"SELECT * EXCLUDE (event_performance_sk) FROM ({STAR_TABLE_SQL['fact_event_performance']})"

"""The star schema: building it from the raw layer and reading it back.

Layers are written in order, and each is read back from storage before the
next is built, so staging is computed once for its ten readers and every
dimension once for the facts that join it.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators import dimensions as dimops
from podium.operators import facts as factops
from podium.operators.staging import MODEL, SCRIPT, stage
from podium.sources.warehouse import Warehouse, all_rows

STAGING_LAYER = "staging"
ANALYTICS_LAYER = "analytics"
STAGING_TABLE = "stg_athlete_events"
STAR_TABLES = (STAGING_TABLE,) + dimops.DIMENSIONS + factops.FACTS
#: The dimensions whose keys a fact holds.
FACT_DIMENSIONS = {
    "fact_athlete_performance": ("dim_athlete", "dim_coach"),
    "fact_country_performance": ("dim_country",),
    "fact_event_performance": ("dim_athlete", "dim_country", "dim_host", "dim_sport", "dim_event", "dim_medals"),
}


def qualified_name(table: str) -> str:
    """``staging.<table>`` for staging, ``analytics.<table>`` for the rest."""
    return f"{STAGING_LAYER if table == STAGING_TABLE else ANALYTICS_LAYER}.{table}"


@dataclass(frozen=True)
class Star:
    """The eleven warehouse tables as DataFrames."""

    stg_athlete_events: DataFrame
    dim_athlete: DataFrame
    dim_country: DataFrame
    dim_coach: DataFrame
    dim_host: DataFrame
    dim_sport: DataFrame
    dim_medals: DataFrame
    dim_event: DataFrame
    fact_athlete_performance: DataFrame
    fact_country_performance: DataFrame
    fact_event_performance: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def dimensions(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in dimops.DIMENSIONS}

    def counted(self, fact: str) -> DataFrame:
        """A fact without its row numbers, as rows that stand for ``COPIES`` equal ones."""
        return self.table(fact).drop(factops.FACT_NUMBERS[fact]).withColumn(factops.COPIES, F.lit(1).cast("bigint"))

    def register_views(self) -> None:
        """Registers every table as a temporary view so ``spark.sql`` can query it."""
        for n in STAR_TABLES:
            self.table(n).createOrReplaceTempView(n)


def _layer(table: str) -> str:
    return STAGING_LAYER if table == STAGING_TABLE else ANALYTICS_LAYER


def read_star(warehouse: Warehouse) -> Star:
    """Reads the current version of all eleven tables."""
    return Star(**{n: warehouse.read(_layer(n), n) for n in STAR_TABLES})


def _replace_all(warehouse: Warehouse, layer: str, builds: dict) -> dict[str, DataFrame]:
    """Writes independent tables of one layer concurrently; returns them as stored, equal rows of a fact once.

    Each table is its own Spark job, submitted from its own thread, so small
    tables do not wait for each other and a large cluster runs them side by
    side.  The first failure is raised after every submitted write has ended;
    tables already written stay committed, the failed one keeps its previous
    version.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = {
            name: pool.submit(lambda n=name, b=build: warehouse.store(layer, n, b())) for name, build in builds.items()
        }
        return {name: f.result() for name, f in futures.items()}


class StarOnDemand(Star):
    """A star over raw results that builds each table, and those it needs, when it is first read.

    ``variant='script'`` stands for the standalone script's warehouse: script
    staging and the ``Unknown`` coach default.
    """

    def __init__(self, warehouse: Warehouse, raw: DataFrame, variant: str = MODEL):
        if variant not in (MODEL, SCRIPT):
            raise ValueError(f"unknown variant {variant!r}")
        self.__dict__.update(_warehouse=warehouse, _raw=raw, _variant=variant, _lock=threading.Lock(), _stored={})

    def __getattr__(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise AttributeError(name)
        self.build([name])
        return self.__dict__[name]

    def dimensions(self) -> dict[str, DataFrame]:
        self.build(dimops.DIMENSIONS)
        return super().dimensions()

    def counted(self, fact: str) -> DataFrame:
        self.build([fact])
        stored = self._stored[fact]
        return stored.drop(factops.FACT_NUMBERS[fact]) if factops.COPIES in stored.columns else super().counted(fact)

    def build(self, tables: Iterable[str] = STAR_TABLES) -> None:
        """Builds those of the tables, and of the ones they need, that are not built yet.

        Tables of one layer depend only on the layers before, so they are written concurrently.
        """
        with self._lock:
            needed = {STAGING_TABLE, *tables}.union(*(FACT_DIMENSIONS.get(n, ()) for n in tables))
            for layer in ((STAGING_TABLE,), dimops.DIMENSIONS, factops.FACTS):
                missing = [n for n in layer if n in needed and n not in self.__dict__]
                if missing:
                    plans = {n: (lambda n=n: self._plan(n)) for n in missing}
                    stored = _replace_all(self._warehouse, _layer(missing[0]), plans)
                    self._stored.update(stored)
                    self.__dict__.update({n: all_rows(table) for n, table in stored.items()})

    def _plan(self, name: str) -> DataFrame:
        built, variant = self.__dict__, self._variant
        if name == STAGING_TABLE:
            return stage(self._raw, variant)
        stg = built[STAGING_TABLE]
        if name == "fact_athlete_performance":
            return factops.fact_athlete_performance(stg, built["dim_athlete"], built["dim_coach"], variant, repeat=False)
        if name == "fact_country_performance":
            return factops.fact_country_performance(stg, built["dim_country"])
        if name == "fact_event_performance":
            return factops.fact_event_performance(stg, built, repeat=False)
        return dimops.build_dimensions(stg, variant)[name]


def build_star(warehouse: Warehouse, raw: DataFrame, variant: str = MODEL) -> Star:
    """Rebuilds staging, then the dimensions, then the facts, each replacing its table."""
    star = StarOnDemand(warehouse, raw, variant)
    star.build()
    return Star(**{n: star.table(n) for n in STAR_TABLES})


def table_counts(star: Star) -> DataFrame:
    """One row per table: qualified name and row count, as one union of counts.

    Counting a stored Parquet table reads file footers, and the counts of a fact's rows.
    """
    parts = [
        star.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(qualified_name(n)).alias("table_name"), "row_count"
        )
        for n in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- reference SQL (DuckDB) --------------------------------------------------------
# The star as common table expressions over a view named ``athlete_results``:
# an independent statement of every table, used by the tests.  Fact numbers are
# a plain global ROW_NUMBER here.
def _star_with_sql(staging_sql: str, coach_default: str) -> str:
    return f"""WITH
stg_athlete_events AS (
{staging_sql}
),
dim_athlete AS (
  SELECT md5(athlete_id) AS athlete_sk, * FROM (
    SELECT DISTINCT athlete_id, athlete_name, gender, date_of_birth, is_record_holder
    FROM stg_athlete_events WHERE athlete_id IS NOT NULL)
),
dim_country AS (
  SELECT md5(country_code) AS country_sk, * FROM (
    SELECT DISTINCT country_name, nationality AS country_code, country_first_participation
    FROM stg_athlete_events WHERE nationality IS NOT NULL)
),
dim_coach AS (
  SELECT md5(coach_name) AS coach_sk, * FROM (
    SELECT DISTINCT coalesce(coach_name, '{coach_default}') AS coach_name FROM stg_athlete_events)
),
dim_host AS (
  SELECT md5(CAST(year AS VARCHAR) || '|' || host_city) AS host_sk, * FROM (
    SELECT DISTINCT year, host_city FROM stg_athlete_events
    WHERE year IS NOT NULL AND host_city IS NOT NULL)
),
dim_sport AS (
  SELECT md5(sport) AS sport_sk, * FROM (
    SELECT DISTINCT sport, games_type, result_unit FROM stg_athlete_events WHERE sport IS NOT NULL)
),
dim_medals AS (
  SELECT md5(medal) AS medal_sk, * FROM (
    SELECT DISTINCT medal FROM stg_athlete_events WHERE medal IS NOT NULL)
),
dim_event AS (
  SELECT md5(event || '|' || team_or_individual) AS event_sk, * FROM (
    SELECT DISTINCT event, team_or_individual FROM stg_athlete_events WHERE event IS NOT NULL)
),
fact_athlete_performance AS (
  SELECT ROW_NUMBER() OVER (ORDER BY athlete_sk NULLS LAST, age NULLS LAST, height_cm NULLS LAST,
           weight_kg NULLS LAST, total_olympics_attended NULLS LAST, total_medals_won NULLS LAST,
           gold_medals NULLS LAST, silver_medals NULLS LAST, bronze_medals NULLS LAST,
           coach_sk NULLS LAST) AS athlete_performance_sk, *
  FROM (
    SELECT a.athlete_sk, s.age, s.height_cm, s.weight_kg, s.total_olympics_attended, s.total_medals_won,
           s.gold_medals, s.silver_medals, s.bronze_medals, c.coach_sk
    FROM stg_athlete_events s
    LEFT JOIN dim_athlete a ON s.athlete_id = a.athlete_id
    LEFT JOIN dim_coach c ON coalesce(s.coach_name, '{coach_default}') = c.coach_name)
),
fact_country_performance AS (
  SELECT ROW_NUMBER() OVER (ORDER BY country_sk NULLS LAST, country_total_gold NULLS LAST,
           country_total_medals NULLS LAST, country_first_participation NULLS LAST,
           country_best_rank NULLS LAST) AS country_performance_sk, *
  FROM (
    SELECT c.country_sk, f.country_total_gold, f.country_total_medals, f.country_first_participation,
           f.country_best_rank
    FROM (SELECT DISTINCT nationality, country_total_gold, country_total_medals,
                 country_first_participation, country_best_rank
          FROM stg_athlete_events WHERE nationality IS NOT NULL) f
    LEFT JOIN dim_country c ON f.nationality = c.country_code)
),
fact_event_performance AS (
  SELECT ROW_NUMBER() OVER (ORDER BY athlete_sk NULLS LAST, event_sk NULLS LAST, host_sk NULLS LAST,
           country_sk NULLS LAST, sport_sk NULLS LAST, result_value NULLS LAST,
           medal_sk NULLS LAST) AS event_performance_sk, *
  FROM (
    SELECT a.athlete_sk, c.country_sk, h.host_sk, sp.sport_sk, e.event_sk, s.result_value, m.medal_sk
    FROM stg_athlete_events s
    LEFT JOIN dim_athlete a ON s.athlete_id = a.athlete_id
    LEFT JOIN dim_country c ON s.nationality = c.country_code
    LEFT JOIN dim_host h ON s.year = h.year AND s.host_city = h.host_city
    LEFT JOIN dim_sport sp ON s.sport = sp.sport AND s.games_type = sp.games_type
    LEFT JOIN dim_event e ON s.event = e.event AND s.team_or_individual = e.team_or_individual
    LEFT JOIN dim_medals m ON s.medal = m.medal)
)
"""


def _import_staging_sql():
    from podium.operators.staging import SCRIPT_STAGING_SQL, STAGING_SQL

    return STAGING_SQL, SCRIPT_STAGING_SQL


STAR_WITH_SQL = _star_with_sql(_import_staging_sql()[0], "No Coach")
SCRIPT_STAR_WITH_SQL = _star_with_sql(_import_staging_sql()[1], "Unknown")

STAR_TABLE_SQL = {n: STAR_WITH_SQL + f"SELECT * FROM {n}" for n in STAR_TABLES}
SCRIPT_STAR_TABLE_SQL = {n: SCRIPT_STAR_WITH_SQL + f"SELECT * FROM {n}" for n in STAR_TABLES}


def _table_counts_sql(with_sql: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{qualified_name(n)}' AS table_name, count(*)::BIGINT AS row_count FROM {n}" for n in STAR_TABLES
    )
    return with_sql + parts


BUILD_STAR_SQL = _table_counts_sql(STAR_WITH_SQL)
BUILD_STAR_SCRIPT_SQL = _table_counts_sql(SCRIPT_STAR_WITH_SQL)

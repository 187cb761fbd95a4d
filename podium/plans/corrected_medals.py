"""A medal table per games that later loads correct, without counting earlier loads again.

A result is an athlete in one event of one games.  A later load replaces it: a medal may
be withdrawn, upgraded or moved to another country.  Each run looks up only the
results its new loads touch, and changes the stored medal table by the difference: the
old row's medal is taken off, the new row's is added.

Which row of a result is valid depends on the rows alone, so the order in which loads
arrive makes no difference.  A run counts once it is entered in the list of finished
runs, its last step; what a stopped run wrote is never read, and its loads are taken in
by the next run.  Runs must not overlap in time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.staging import stage
from podium.sources.warehouse import new_version_id

RESULT = ["athlete_id", "year", "games_type", "sport", "event"]
GAMES = ["year", "games_type", "country_code"]
MEDALS = ["gold", "silver", "bronze"]


def _valid(rows: DataFrame) -> DataFrame:
    """The valid row of every result: the latest load's best medal, then the first country."""
    order = F.struct(
        (-F.unix_micros("loaded_at")).alias("age"),
        F.array_position(F.array(*map(F.lit, MEDALS)), F.lower("medal")).alias("medal_order"),
        F.col("country_code").isNull().alias("no_country"),
        "country_code",
        "medal",
        "loaded_at",
    )
    placed = F.when(order["medal_order"] == 0, 4).otherwise(order["medal_order"])
    best = rows.groupBy(*RESULT).agg(F.min(order.withField("medal_order", placed)).alias("best"))
    return best.select(*RESULT, "best.loaded_at", "best.medal", "best.country_code")


class CorrectedMedals:
    """The medal table and the valid results behind it, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _finished_runs(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("run string").parquet(f"{self.root}/finished_runs")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def table(self) -> DataFrame:
        """The medal table after the last finished run: games, country, gold, silver and bronze."""
        runs = self._finished_runs()
        if runs is None:
            raise FileNotFoundError(f"no load has been taken in at {self.root}")
        return self.spark.read.parquet(f"{self.root}/medals/run={runs.agg(F.max('run')).first()[0]}")

    def take_in(self, raw: DataFrame) -> bool:
        """Corrects the table by the loads of ``raw`` that are new; returns whether there were any."""
        run, runs = new_version_id(), self._finished_runs()

        def stored(name: str, like: DataFrame) -> DataFrame:
            if runs is None:
                return self.spark.createDataFrame([], like.schema)
            return self.spark.read.parquet(f"{self.root}/{name}").join(runs, "run", "left_semi").select(like.columns)

        def add(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{self.root}/{name}/run={run}")
            return self.spark.read.parquet(f"{self.root}/{name}/run={run}")

        offered = raw.select("loaded_at").distinct()
        loads = add("loads", offered.join(stored("loads", offered), "loaded_at", "left_anti"))
        if loads.isEmpty():
            return False
        rows = (
            stage(raw.join(loads, "loaded_at", "left_semi"))
            .dropna(subset=RESULT)
            .withColumns({c: F.lower(c) for c in ("games_type", "sport", "event")})
            .select(*RESULT, "loaded_at", "medal", F.col("nationality").alias("country_code"))
        )
        new = _valid(rows)
        # A result is stored again whenever it changes; the rule for valid rows picks the current one.
        old = _valid(stored("results", new).join(new, RESULT, "left_semi"))
        after = add("results", _valid(old.unionByName(new)))

        signed = after.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
        change = signed.where(F.col("country_code").isNotNull()).select(
            *GAMES, *[F.when(F.lower("medal") == m, F.col("sign")).otherwise(0).cast("long").alias(m) for m in MEDALS]
        )
        before = change.limit(0) if runs is None else self.table()
        medals = before.unionByName(change).groupBy(*GAMES).agg(*[F.sum(m).alias(m) for m in MEDALS])
        add("medals", medals.where(F.greatest(*MEDALS) > 0))
        self.spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{self.root}/finished_runs")
        return True

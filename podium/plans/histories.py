"""Questions over time and about single athletes, answered from staging.

Results are first reduced by grouped aggregates with map-side partial
aggregation, one row per medal, result or profile.  Windows then run over those
reduced rows only: the years of one event, the countries of one games or the
loads of one athlete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.clean import is_medal
from podium.functions.keys import md5_key
from podium.operators.components import smallest_in_component
from podium.plans.insights import _medal_counts
from podium.plans.star import STAR_WITH_SQL
from podium.session import materialize


# ---- records and medals over the years ---------------------------------------------
def record_progression(stg: DataFrame) -> DataFrame:
    """Every year in which the best result of an event was better than in all years before.

    Results are compared within one sport, event and unit.  Less is better for
    seconds, more for every other unit.  ``athletes`` shared the year's best result.
    """
    event = ["sport", "event", "result_unit"]
    value = F.col("result_value")
    rank = F.when(F.col("result_unit") == "seconds", 0.0 - value).otherwise(value)
    results = (
        stg.dropna(subset=[*event, "year"])
        .where(F.abs(value) < float("inf"))
        .groupBy(*event, "year", rank.alias("rank"))
        .agg(F.count_distinct("athlete_id").alias("athletes"))
    )
    years = results.groupBy(*event, "year").agg(F.max(F.struct("rank", "athletes")).alias("best"))
    earlier = Window.partitionBy(*event).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    compared = years.withColumn("previous", F.max("best.rank").over(earlier))

    def shown(c: str):
        return F.when(F.col("result_unit") == "seconds", 0.0 - F.col(c)).otherwise(F.col(c))

    return compared.where(F.col("previous").isNull() | (F.col("best.rank") > F.col("previous"))).select(
        *event,
        "year",
        shown("best.rank").alias("result_value"),
        shown("previous").alias("previous_value"),
        F.col("best.athletes").alias("athletes"),
    )


def country_medal_history(stg: DataFrame) -> DataFrame:
    """Medals per games and country, each counted once, with the rank there and the running total.

    A team's medal counts once, not per member, and repeated rows change nothing.
    """
    team = F.lower("team_or_individual")
    medals = (
        stg.dropna(subset=["year", "games_type", "nationality"])
        .where(is_medal("medal"))
        .select(
            F.lower("games_type").alias("games_type"),
            "year",
            F.col("nationality").alias("country_code"),
            "medal",
            F.lower("sport").alias("sport"),
            F.lower("event").alias("event"),
            team.alias("team"),
            F.when(team == "team", None).otherwise(F.col("athlete_id")).alias("winner"),
        )
        .distinct()
    )
    counts = medals.groupBy("games_type", "year", "country_code").agg(*_medal_counts())
    games = Window.partitionBy("games_type", "year").orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    so_far = Window.partitionBy("games_type", "country_code").orderBy("year")
    total = F.col("gold") + F.col("silver") + F.col("bronze")
    return counts.select(
        "*",
        F.rank().over(games).cast("bigint").alias("games_rank"),
        F.sum(total).over(so_far).alias("medals_to_date"),
    )


# ---- athletes -------------------------------------------------------------------------
PROFILE_FIGURES = (
    "athlete_name",
    "gender",
    "date_of_birth",
    "country_name",
    "gold_medals",
    "silver_medals",
    "bronze_medals",
    "total_medals_won",
    "total_olympics_attended",
    "height_cm",
    "weight_kg",
)


def athlete_profile_by_id(stg: DataFrame, athlete_id: str) -> DataFrame:
    """One athlete's profile: the most frequent value of each column, ties to the smallest.

    The values of all columns are counted in one aggregation over grouping sets, so
    an athlete with very many rows is reduced before anything is compared.
    """
    own = stg.where(F.col("athlete_id") == athlete_id)
    sets = [["athlete_id", c] for c in PROFILE_FIGURES]
    counts = own.groupingSets(sets, "athlete_id", *PROFILE_FIGURES).agg((-F.count(F.lit(1))).alias("rarity"))
    # A value that is null belongs to another column's count or is missing; neither is a candidate.
    best = [F.min(F.when(F.col(c).isNotNull(), F.struct("rarity", c)))[c].alias(c) for c in PROFILE_FIGURES]
    return counts.groupBy("athlete_id").agg(*best)


HISTORY_PROFILE = ("athlete_name", "gender", "date_of_birth", "is_record_holder")


def athlete_history(stg: DataFrame) -> DataFrame:
    """The profiles each athlete had, with the period from one change to the next.

    A load's profile is the one most of the athlete's rows carry, ties to the first
    in ascending order, nulls last.  Loads follow each other by time.
    """
    counted = stg.groupBy("athlete_id", "loaded_at", *HISTORY_PROFILE).agg((-F.count(F.lit(1))).alias("rarity"))
    ordered = [part for c in HISTORY_PROFILE for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    loads = counted.groupBy("athlete_id", "loaded_at").agg(F.min(F.struct("rarity", *ordered)).alias("top"))
    by_time = Window.partitionBy("athlete_id").orderBy("loaded_at")
    profile = F.struct(*[F.col(f"top.{c}") for c in HISTORY_PROFILE])
    changes = (
        loads.select("athlete_id", "loaded_at", profile.alias("profile"))
        .withColumn("last", F.lag("profile").over(by_time))
        .where(~F.col("profile").eqNullSafe(F.col("last")))
    )
    valid_to = F.lead("loaded_at").over(by_time)
    return changes.select(
        md5_key("athlete_id").alias("athlete_sk"),
        "athlete_id",
        "profile.*",
        F.col("loaded_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def results_with_valid_profile(stg: DataFrame, history: DataFrame) -> DataFrame:
    """Every result with the one profile its athlete had when it was loaded.

    A profile only changes with a load.  So the period that holds a load is found once per
    athlete and load, and results join on both: no range is searched per row, and an
    athlete with very many rows is spread over the loads they came with.
    """
    profile = F.struct(*HISTORY_PROFILE, "valid_from")
    changes = history.select("athlete_id", F.col("valid_from").alias("loaded_at"), profile.alias("profile"))
    so_far = Window.partitionBy("athlete_id").orderBy("loaded_at")
    loads = stg.select("athlete_id", "loaded_at").distinct().join(changes, ["athlete_id", "loaded_at"], "left")
    valid = loads.withColumn("profile", F.last("profile", ignorenulls=True).over(so_far))
    figures = ("year", "games_type", "sport", "event", "medal", "result_value", "result_unit")
    own = stg.select("athlete_id", "loaded_at", F.col("nationality").alias("country_code"), *figures)
    return own.join(valid, ["athlete_id", "loaded_at"]).select(
        "athlete_id", "profile.*", "country_code", *figures, "loaded_at"
    )


def comparable_name(column: str) -> Column:
    """A name in upper case with single spaces, as names are compared."""
    return F.trim(F.regexp_replace(F.upper(column), r"[ \t\x{A0}]+", " "))


def athlete_id_crosswalk(stg: DataFrame) -> DataFrame:
    """Maps every athlete id to one id per person.

    Ids that share a birth date and a name, ignoring case and spacing, belong to one
    person, also through other ids.  The id with the most rows stands for the person.
    """
    name = comparable_name("athlete_name")
    rows = stg.groupBy("athlete_id", "date_of_birth", name.alias("name")).agg(F.count(F.lit(1)).alias("n"))
    rows = materialize(rows, "athlete-names")
    named = rows.where(F.col("date_of_birth").isNotNull() & (F.col("name") != ""))
    first = named.groupBy("date_of_birth", "name").agg(F.min("athlete_id").alias("first"))
    links = named.join(first, ["date_of_birth", "name"]).select("athlete_id", "first")
    people = smallest_in_component(links).toDF("athlete_id", "person")
    ids = rows.groupBy("athlete_id").agg((-F.sum("n")).alias("rarity")).join(people, "athlete_id", "left")
    ids = ids.withColumn("person", F.coalesce("person", "athlete_id"))
    main = ids.groupBy("person").agg(
        F.min(F.struct("rarity", "athlete_id"))["athlete_id"].alias("person_id"), F.count(F.lit(1)).alias("ids")
    )
    return ids.join(main, "person").select("athlete_id", "person_id", "ids")


# ---- reference SQL (DuckDB) --------------------------------------------------------
RECORD_PROGRESSION_SQL = STAR_WITH_SQL + """
SELECT sport, event, result_unit, year, best AS result_value, previous_value,
       (SELECT count(DISTINCT athlete_id) FROM stg_athlete_events s
        WHERE s.sport = y.sport AND s.event = y.event AND s.result_unit = y.result_unit
          AND s.year = y.year AND s.result_value = y.best) AS athletes
FROM (SELECT *, CASE WHEN result_unit = 'seconds' THEN min(best) OVER earlier ELSE max(best) OVER earlier END AS previous_value
      FROM (SELECT sport, event, result_unit, year,
                   CASE WHEN result_unit = 'seconds' THEN min(result_value) ELSE max(result_value) END AS best
            FROM stg_athlete_events
            WHERE sport IS NOT NULL AND event IS NOT NULL AND result_unit IS NOT NULL AND year IS NOT NULL
              AND isfinite(result_value)
            GROUP BY sport, event, result_unit, year)
      WINDOW earlier AS (PARTITION BY sport, event, result_unit ORDER BY year
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) y
WHERE previous_value IS NULL OR CASE WHEN result_unit = 'seconds' THEN best < previous_value ELSE best > previous_value END"""

COUNTRY_MEDAL_HISTORY_SQL = STAR_WITH_SQL + """
SELECT *, rank() OVER (PARTITION BY games_type, year ORDER BY gold DESC, silver DESC, bronze DESC) AS games_rank,
       (sum(gold + silver + bronze) OVER (PARTITION BY games_type, country_code ORDER BY year))::BIGINT AS medals_to_date
FROM (SELECT games_type, year, country_code, count(*) FILTER (WHERE medal = 'Gold') AS gold,
             count(*) FILTER (WHERE medal = 'Silver') AS silver, count(*) FILTER (WHERE medal = 'Bronze') AS bronze
      FROM (SELECT DISTINCT lower(games_type) AS games_type, year, lower(sport), lower(event), lower(team_or_individual),
                   nationality AS country_code, medal,
                   CASE WHEN lower(team_or_individual) = 'team' THEN NULL ELSE athlete_id END
            FROM stg_athlete_events
            WHERE year IS NOT NULL AND games_type IS NOT NULL AND nationality IS NOT NULL
              AND medal IN ('Gold', 'Silver', 'Bronze'))
      GROUP BY ALL)"""

ATHLETE_HISTORY_SQL = STAR_WITH_SQL + """
SELECT md5(athlete_id) AS athlete_sk, athlete_id, p.a AS athlete_name, p.g AS gender, p.d AS date_of_birth,
       p.r AS is_record_holder, loaded_at AS valid_from, lead(loaded_at) OVER loads AS valid_to,
       lead(loaded_at) OVER loads IS NULL AS is_current
FROM (SELECT *, lag(p) OVER (PARTITION BY athlete_id ORDER BY loaded_at) AS last
      FROM (SELECT athlete_id, loaded_at, {'a': athlete_name, 'g': gender, 'd': date_of_birth, 'r': is_record_holder} AS p
            FROM stg_athlete_events GROUP BY athlete_id, loaded_at, athlete_name, gender, date_of_birth, is_record_holder
            QUALIFY row_number() OVER (PARTITION BY athlete_id, loaded_at ORDER BY count(*) DESC, athlete_name NULLS LAST,
                                       gender NULLS LAST, date_of_birth NULLS LAST, is_record_holder NULLS LAST) = 1))
WHERE p IS DISTINCT FROM last
WINDOW loads AS (PARTITION BY athlete_id ORDER BY loaded_at)"""

"""Fact builders.

Each fact left-joins staged rows to dimensions on natural keys, keeps the
dimension keys and copied measures, and numbers its rows without gaps.  Nothing
is summed: every measure is copied from the feed.  A dimension whose key
repeats multiplies the rows that match it; that is kept on purpose.

The rows so multiplied are equal, as a fact keeps nothing but keys of its
dimensions.  So joins only count them, and a row is repeated after the sort that
numbers the fact, or with ``repeat=False`` not at all: then each row has its count and the
number of its first copy, which is how a fact is stored.  Spark chooses each join by the sizes it finds
at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.ordering import asc
from podium.operators.joins import lookup
from podium.operators.numbering import number_copies, number_rows, number_runs
from podium.operators.replicate import replicate
from podium.operators.staging import COACH_DEFAULT, MODEL, SCRIPT

ATHLETE_MEASURES = (
    "age",
    "height_cm",
    "weight_kg",
    "total_olympics_attended",
    "total_medals_won",
    "gold_medals",
    "silver_medals",
    "bronze_medals",
)
COUNTRY_MEASURES = (
    "country_total_gold",
    "country_total_medals",
    "country_first_participation",
    "country_best_rank",
)
FACTS = ("fact_athlete_performance", "fact_country_performance", "fact_event_performance")
#: The number that a fact gives its rows.
FACT_NUMBERS = {name: name.removeprefix("fact_") + "_sk" for name in FACTS}
#: How many equal rows a counted row stands for.
COPIES = "_copies"


def _numbered(df: DataFrame, first_keys: tuple[str, ...], name: str, repeat: bool = True) -> DataFrame:
    order = [asc(c) for c in first_keys] + [asc(c) for c in df.columns if c not in (*first_keys, COPIES)]
    if COPIES not in df.columns:
        return number_rows(df, order, name)
    return (number_copies if repeat else number_runs)(df, order, name, COPIES)


def _matched(rows: DataFrame, dim: DataFrame, on: list[str], key: str) -> DataFrame:
    """Left-joins the dimension's ``key``; further matches with the same key only raise the row's copies."""
    keys = dim.groupBy(*on, key).agg(F.count(F.lit(1)).alias("_matches"))
    copies = F.col(COPIES) * F.coalesce("_matches", F.lit(1))
    return lookup(rows, keys, on).withColumn(COPIES, copies).drop("_matches")


def _counted_athlete_rows(stg: DataFrame, dim_athlete: DataFrame, dim_coach: DataFrame, variant: str) -> DataFrame:
    default = COACH_DEFAULT[SCRIPT if variant == SCRIPT else MODEL]
    s = stg.select(
        "athlete_id",
        F.coalesce(F.col("coach_name"), F.lit(default)).alias("_coach"),
        *ATHLETE_MEASURES,
        F.lit(1).cast("bigint").alias(COPIES),
    )
    j = _matched(s, dim_coach.withColumnRenamed("coach_name", "_coach"), ["_coach"], "coach_sk")
    j = _matched(j, dim_athlete, ["athlete_id"], "athlete_sk")
    return j.select("athlete_sk", *ATHLETE_MEASURES, "coach_sk", COPIES)


def athlete_performance_rows(
    stg: DataFrame, dim_athlete: DataFrame, dim_coach: DataFrame, variant: str = MODEL
) -> DataFrame:
    """The rows of the athlete performance fact, before numbering.

    One row per staged row and matching athlete profile; the coach key is
    found through the defaulted coach name.
    """
    return replicate(_counted_athlete_rows(stg, dim_athlete, dim_coach, variant), COPIES)


def fact_athlete_performance(
    stg: DataFrame, dim_athlete: DataFrame, dim_coach: DataFrame, variant: str = MODEL, repeat: bool = True
) -> DataFrame:
    """Athlete performance fact (the standalone script's variant with ``variant='script'``), numbered by ``athlete_sk`` first."""
    rows = _counted_athlete_rows(stg, dim_athlete, dim_coach, variant)
    return _numbered(rows, ("athlete_sk",), "athlete_performance_sk", repeat)


def country_performance_rows(stg: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Distinct copied country figures per code, with the country key (before numbering).

    The distinct comes before the join, so the join sees one row per figure
    tuple instead of one per result.
    """
    figures = (
        stg.where(F.col("nationality").isNotNull())
        .select(F.col("nationality").alias("country_code"), *COUNTRY_MEASURES)
        .distinct()
    )
    countries = dim_country.select("country_code", "country_sk")
    joined = lookup(figures, countries, ["country_code"], "left")
    return joined.select("country_sk", *COUNTRY_MEASURES)


def fact_country_performance(stg: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Country performance fact, numbered by ``country_sk`` first."""
    return _numbered(country_performance_rows(stg, dim_country), ("country_sk",), "country_performance_sk")


def _counted_event_rows(stg: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    s = stg.select(
        "athlete_id",
        F.col("nationality").alias("country_code"),
        "year",
        "host_city",
        "sport",
        "games_type",
        "event",
        "team_or_individual",
        "medal",
        "result_value",
        F.lit(1).cast("bigint").alias(COPIES),
    )
    j = _matched(s, dims["dim_athlete"], ["athlete_id"], "athlete_sk")
    j = _matched(j, dims["dim_country"], ["country_code"], "country_sk")
    j = _matched(j, dims["dim_host"], ["year", "host_city"], "host_sk")
    j = _matched(j, dims["dim_sport"], ["sport", "games_type"], "sport_sk")
    j = _matched(j, dims["dim_event"], ["event", "team_or_individual"], "event_sk")
    j = _matched(j, dims["dim_medals"], ["medal"], "medal_sk")
    return j.select("athlete_sk", "country_sk", "host_sk", "sport_sk", "event_sk", "result_value", "medal_sk", COPIES)


def event_performance_rows(stg: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each staged result with every matching dimension row's key (before numbering)."""
    return replicate(_counted_event_rows(stg, dims), COPIES)


def fact_event_performance(stg: DataFrame, dims: dict[str, DataFrame], repeat: bool = True) -> DataFrame:
    """Event performance fact, numbered by athlete, event and host keys first."""
    rows = _counted_event_rows(stg, dims)
    return _numbered(rows, ("athlete_sk", "event_sk", "host_sk"), "event_performance_sk", repeat)

"""Dimension builders.

Every dimension has one shape: keep rows whose required columns are present,
project, take the distinct rows over **all** projected columns (NULLs equal),
and add an MD5 surrogate key.  Several keys hash fewer columns than the
distinct set, so a key can repeat (an athlete under two names, a sport with two
units); that is the warehouse's defined behaviour and is kept.

``distinct`` runs as a hash aggregate with map-side partial aggregation, so the
hot country or athlete collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.keys import md5_composite_key, md5_key
from podium.operators.staging import COACH_DEFAULT, MODEL, SCRIPT

DIMENSIONS = (
    "dim_athlete",
    "dim_country",
    "dim_coach",
    "dim_host",
    "dim_sport",
    "dim_medals",
    "dim_event",
)
SURROGATE_KEYS = {
    "dim_athlete": "athlete_sk",
    "dim_country": "country_sk",
    "dim_coach": "coach_sk",
    "dim_host": "host_sk",
    "dim_sport": "sport_sk",
    "dim_medals": "medal_sk",
    "dim_event": "event_sk",
}


def dimension(
    stg: DataFrame,
    columns: Sequence[Column],
    required: Sequence[str],
    key_name: str,
    key: Column,
) -> DataFrame:
    """Distinct ``columns`` of rows where every ``required`` column is present, keyed by ``key``."""
    rows = stg
    for r in required:
        rows = rows.where(F.col(r).isNotNull())
    distinct = rows.select(*columns).distinct()
    return distinct.select(key.alias(key_name), *distinct.columns)


def dim_athlete(stg: DataFrame) -> DataFrame:
    """Athlete profiles; the key hashes ``athlete_id`` alone."""
    cols = [F.col(c) for c in ("athlete_id", "athlete_name", "gender", "date_of_birth", "is_record_holder")]
    return dimension(stg, cols, ["athlete_id"], "athlete_sk", md5_key("athlete_id"))


def dim_country(stg: DataFrame) -> DataFrame:
    """Countries by name, code and first participation; the key hashes the code."""
    cols = [F.col("country_name"), F.col("nationality").alias("country_code"), F.col("country_first_participation")]
    return dimension(stg, cols, ["nationality"], "country_sk", md5_key("country_code"))


def dim_coach(stg: DataFrame, variant: str = MODEL) -> DataFrame:
    """Coaches, with a default member for a missing coach (the standalone script's variant with ``variant='script'``)."""
    default = COACH_DEFAULT[SCRIPT if variant == SCRIPT else MODEL]
    cols = [F.coalesce(F.col("coach_name"), F.lit(default)).alias("coach_name")]
    return dimension(stg, cols, [], "coach_sk", md5_key("coach_name"))


def dim_host(stg: DataFrame) -> DataFrame:
    """Games year and host city pairs; both required."""
    cols = [F.col("year"), F.col("host_city")]
    return dimension(stg, cols, ["year", "host_city"], "host_sk", md5_composite_key("year", "host_city"))


def dim_sport(stg: DataFrame) -> DataFrame:
    """Sport, season and unit triples; the key hashes the sport alone."""
    cols = [F.col("sport"), F.col("games_type"), F.col("result_unit")]
    return dimension(stg, cols, ["sport"], "sport_sk", md5_key("sport"))


def dim_medals(stg: DataFrame) -> DataFrame:
    """The medal values present in staging."""
    return dimension(stg, [F.col("medal")], ["medal"], "medal_sk", md5_key("medal"))


def dim_event(stg: DataFrame) -> DataFrame:
    """Event and participation pairs; the key is NULL when participation is NULL."""
    cols = [F.col("event"), F.col("team_or_individual")]
    return dimension(stg, cols, ["event"], "event_sk", md5_composite_key("event", "team_or_individual"))


def build_dimensions(stg: DataFrame, variant: str = MODEL) -> dict[str, DataFrame]:
    """All seven dimensions of one staging table, by table name."""
    return {
        "dim_athlete": dim_athlete(stg),
        "dim_country": dim_country(stg),
        "dim_coach": dim_coach(stg, variant),
        "dim_host": dim_host(stg),
        "dim_sport": dim_sport(stg),
        "dim_medals": dim_medals(stg),
        "dim_event": dim_event(stg),
    }


def repeated_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Surrogate key values held by two or more rows of a dimension.

    One grouped count per dimension, combined with ``unionByName``.
    """
    parts = []
    for name in DIMENSIONS:
        sk = SURROGATE_KEYS[name]
        parts.append(
            dims[name]
            .where(F.col(sk).isNotNull())
            .groupBy(F.col(sk).alias("sk"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(name).alias("table_name"), "sk", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

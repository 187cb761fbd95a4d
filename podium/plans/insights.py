"""Questions answered straight from staging: counted medals, games, careers, data conflicts.

These count the individual results instead of trusting the totals the feed
copies onto every row, so they can be set against the copied figures.  Each is
one grouped aggregate with map-side partial aggregation; a country or athlete
holding a large share of the rows is collapsed per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.clean import is_medal
from podium.functions.ordering import asc, desc


def _medal_counts():
    gold = F.count_if(F.col("medal") == "Gold").cast("bigint")
    silver = F.count_if(F.col("medal") == "Silver").cast("bigint")
    bronze = F.count_if(F.col("medal") == "Bronze").cast("bigint")
    return [gold.alias("gold"), silver.alias("silver"), bronze.alias("bronze")]


def computed_medal_table(stg: DataFrame) -> DataFrame:
    """Gold, silver and bronze counted per country code from staged results.

    Every staged row counts once, so team members, repeated rows and repeated
    loads all count.  Codes without a medal are absent.
    """
    counts = (
        stg.where(F.col("nationality").isNotNull() & is_medal("medal"))
        .groupBy(F.col("nationality").alias("country_code"))
        .agg(*_medal_counts())
    )
    return counts.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")).orderBy(
        desc("gold"), desc("silver"), desc("bronze"), asc("country_code")
    )


def games_medal_table(stg: DataFrame) -> DataFrame:
    """Counted medals per games (year and season) and country code."""
    counts = (
        stg.where(
            F.col("year").isNotNull()
            & F.col("games_type").isNotNull()
            & F.col("nationality").isNotNull()
            & is_medal("medal")
        )
        .groupBy("year", "games_type", F.col("nationality").alias("country_code"))
        .agg(*_medal_counts())
    )
    return counts.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")).orderBy(
        desc("year"), asc("games_type"), desc("gold"), desc("silver"), desc("bronze"), asc("country_code")
    )


def host_summary(stg: DataFrame) -> DataFrame:
    """Per games year and host city: athletes, countries, events, results and medal rows."""
    event_pair = F.when(
        F.col("sport").isNotNull() & F.col("event").isNotNull(), F.struct("sport", "event")
    )
    return (
        stg.where(F.col("year").isNotNull() & F.col("host_city").isNotNull())
        .groupBy("year", "host_city")
        .agg(
            F.count_distinct("athlete_id").cast("bigint").alias("athletes"),
            F.count_distinct("nationality").cast("bigint").alias("countries"),
            F.count_distinct(event_pair).cast("bigint").alias("events"),
            F.count(F.lit(1)).cast("bigint").alias("results"),
            F.count_if(is_medal("medal")).cast("bigint").alias("medal_rows"),
        )
    )


def athlete_career_span(stg: DataFrame) -> DataFrame:
    """Per athlete id: first and last games year, distinct games, results and medal rows."""
    games = F.when(F.col("year").isNotNull() & F.col("games_type").isNotNull(), F.struct("year", "games_type"))
    return stg.groupBy("athlete_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct(games).cast("bigint").alias("games"),
        F.count(F.lit(1)).cast("bigint").alias("results"),
        F.count_if(is_medal("medal")).cast("bigint").alias("medal_rows"),
    )


def athlete_total_mismatch(stg: DataFrame) -> DataFrame:
    """Copied career totals that differ from the sum of the copied gold, silver and bronze."""
    figures = ("total_medals_won", "gold_medals", "silver_medals", "bronze_medals")
    present = F.col("athlete_id").isNotNull()
    for c in figures:
        present = present & F.col(c).isNotNull()
    differs = F.col("total_medals_won") != (F.col("gold_medals") + F.col("silver_medals") + F.col("bronze_medals"))
    return (
        stg.where(present & differs)
        .groupBy("athlete_id", *figures)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def country_name_conflicts(stg: DataFrame) -> DataFrame:
    """Country codes staged with two or more names, with the row count of each name.

    Rows are counted per (code, name) first; the per-code name count is then a
    second aggregate over those few rows, joined back on the code.
    """
    pairs = (
        stg.where(F.col("nationality").isNotNull() & F.col("country_name").isNotNull())
        .groupBy(F.col("nationality").alias("country_code"), "country_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    conflicted = pairs.groupBy("country_code").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") >= 2)
    return pairs.join(conflicted.select("country_code"), "country_code", "left_semi")


def medal_reconciliation(stg: DataFrame) -> DataFrame:
    """Per country code: medals counted from results against the totals the feed copies.

    ``copied_gold`` and ``copied_total`` are the largest copied figures seen
    for the code, ``copied_versions`` the number of distinct (gold, total)
    pairs copied for it (more than one means the feed disagrees with itself),
    and the gaps are copied minus counted.  Every staged code is listed, with
    zero counts when it has no medal.  One grouped aggregate.
    """
    copied_pair = F.when(
        F.col("country_total_gold").isNotNull() | F.col("country_total_medals").isNotNull(),
        F.struct("country_total_gold", "country_total_medals"),
    )
    per_code = stg.where(F.col("nationality").isNotNull()).groupBy(F.col("nationality").alias("country_code")).agg(
        F.count_if(F.col("medal") == "Gold").cast("bigint").alias("counted_gold"),
        F.count_if(is_medal("medal")).cast("bigint").alias("counted_total"),
        F.max("country_total_gold").alias("copied_gold"),
        F.max("country_total_medals").alias("copied_total"),
        F.count_distinct(copied_pair).cast("bigint").alias("copied_versions"),
    )
    gold_gap = (F.col("copied_gold") - F.col("counted_gold")).alias("gold_gap")
    total_gap = (F.col("copied_total") - F.col("counted_total")).alias("total_gap")
    return per_code.select("*", gold_gap, total_gap).orderBy(
        F.abs(F.col("total_gap")).desc_nulls_first(), asc("country_code")
    )


# ---- reference SQL (DuckDB) --------------------------------------------------------
def _reference_sql():
    from podium.plans.star import STAR_WITH_SQL

    return STAR_WITH_SQL


_W = _reference_sql()
_MEDALS = "medal IN ('Gold', 'Silver', 'Bronze')"
_COUNTS = (
    "count(*) FILTER (WHERE medal = 'Gold')::BIGINT AS gold, "
    "count(*) FILTER (WHERE medal = 'Silver')::BIGINT AS silver, "
    "count(*) FILTER (WHERE medal = 'Bronze')::BIGINT AS bronze, "
    f"count(*) FILTER (WHERE {_MEDALS})::BIGINT AS total"
)

COMPUTED_MEDAL_TABLE_SQL = _W + f"""
SELECT nationality AS country_code, {_COUNTS}
FROM stg_athlete_events WHERE nationality IS NOT NULL AND {_MEDALS}
GROUP BY nationality
ORDER BY gold DESC, silver DESC, bronze DESC, country_code"""

GAMES_MEDAL_TABLE_SQL = _W + f"""
SELECT year, games_type, nationality AS country_code, {_COUNTS}
FROM stg_athlete_events
WHERE year IS NOT NULL AND games_type IS NOT NULL AND nationality IS NOT NULL AND {_MEDALS}
GROUP BY year, games_type, nationality
ORDER BY year DESC, games_type, gold DESC, silver DESC, bronze DESC, country_code"""

HOST_SUMMARY_SQL = _W + f"""
SELECT year, host_city, count(DISTINCT athlete_id)::BIGINT AS athletes,
       count(DISTINCT nationality)::BIGINT AS countries,
       count(DISTINCT CASE WHEN sport IS NOT NULL AND event IS NOT NULL THEN (sport, event) END)::BIGINT AS events,
       count(*)::BIGINT AS results,
       count(*) FILTER (WHERE {_MEDALS})::BIGINT AS medal_rows
FROM stg_athlete_events WHERE year IS NOT NULL AND host_city IS NOT NULL
GROUP BY year, host_city"""

ATHLETE_CAREER_SPAN_SQL = _W + f"""
SELECT athlete_id, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT CASE WHEN year IS NOT NULL AND games_type IS NOT NULL THEN (year, games_type) END)::BIGINT AS games,
       count(*)::BIGINT AS results,
       count(*) FILTER (WHERE {_MEDALS})::BIGINT AS medal_rows
FROM stg_athlete_events GROUP BY athlete_id"""

ATHLETE_TOTAL_MISMATCH_SQL = _W + """
SELECT athlete_id, total_medals_won, gold_medals, silver_medals, bronze_medals, count(*)::BIGINT AS rows
FROM stg_athlete_events
WHERE athlete_id IS NOT NULL AND total_medals_won IS NOT NULL AND gold_medals IS NOT NULL
  AND silver_medals IS NOT NULL AND bronze_medals IS NOT NULL
  AND total_medals_won <> gold_medals + silver_medals + bronze_medals
GROUP BY ALL"""

COUNTRY_NAME_CONFLICTS_SQL = _W + """
SELECT nationality AS country_code, country_name, count(*)::BIGINT AS rows
FROM stg_athlete_events
WHERE nationality IS NOT NULL AND country_name IS NOT NULL
  AND nationality IN (SELECT nationality FROM stg_athlete_events
                      WHERE nationality IS NOT NULL AND country_name IS NOT NULL
                      GROUP BY nationality HAVING count(DISTINCT country_name) >= 2)
GROUP BY nationality, country_name"""

MEDAL_RECONCILIATION_SQL = _W + f"""
SELECT nationality AS country_code,
       count(*) FILTER (WHERE medal = 'Gold')::BIGINT AS counted_gold,
       count(*) FILTER (WHERE {_MEDALS})::BIGINT AS counted_total,
       max(country_total_gold) AS copied_gold,
       max(country_total_medals) AS copied_total,
       count(DISTINCT CASE WHEN country_total_gold IS NOT NULL OR country_total_medals IS NOT NULL
                           THEN (country_total_gold, country_total_medals) END)::BIGINT AS copied_versions,
       max(country_total_gold) - count(*) FILTER (WHERE medal = 'Gold') AS gold_gap,
       max(country_total_medals) - count(*) FILTER (WHERE {_MEDALS}) AS total_gap
FROM stg_athlete_events WHERE nationality IS NOT NULL
GROUP BY nationality
ORDER BY abs(total_gap) DESC NULLS FIRST, country_code"""

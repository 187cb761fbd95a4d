"""The warehouse's analytical queries: overview figures and charts, and the country, athlete and events pages.

Every function takes the star (or the tables it needs) and returns a lazy
``DataFrame``; user arguments become column literals, never SQL text.  Joins
from a fact to a dimension are inner joins on surrogate keys, and a key that
repeats in a dimension multiplies the fact rows that match it.

Where a query only needs a few keys of a fact, the fact is reduced first
(distinct keys or per-key counts, with map-side partial aggregation) and the
small dimensions are joined afterwards, so the full fact never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.keys import host_label, label_year, medal_difference
from podium.functions.ordering import asc, desc, order_spec
from podium.functions.text import name_matches
from podium.operators.facts import COPIES
from podium.operators.replicate import replicate_in_order
from podium.plans.star import Star

NO_MEDAL = "No Medal"
TOP_LIST_SIZE = 10
EVENT_RESULTS_LIMIT = 500


# ---- overview figures ----------------------------------------------
def total_athletes(star: Star) -> DataFrame:
    """Distinct athlete ids in the athlete dimension."""
    return star.dim_athlete.agg(F.count_distinct("athlete_id").cast("bigint").alias("total_athletes"))


def total_countries(star: Star) -> DataFrame:
    """Rows of the country dimension, not distinct codes."""
    return star.dim_country.agg(F.count(F.lit(1)).cast("bigint").alias("total_countries"))


def total_sports(star: Star) -> DataFrame:
    """Distinct sport names in the sport dimension."""
    return star.dim_sport.agg(F.count_distinct("sport").cast("bigint").alias("total_sports"))


def total_events(star: Star) -> DataFrame:
    """Rows of the event dimension, those with a NULL key included."""
    return star.dim_event.agg(F.count(F.lit(1)).cast("bigint").alias("total_events"))


def approx_total_athletes(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct athlete ids; relative error about ``rsd``."""
    return star.dim_athlete.agg(
        F.approx_count_distinct("athlete_id", rsd).cast("double").alias("approx_athletes")
    )


# ---- overview charts -----------------------------------------------
def medal_distribution(star: Star) -> DataFrame:
    """Event-fact rows per medal won, without 'No Medal'.

    The fact is reduced to one count per medal key before it meets the
    dimension, so only a handful of rows cross the shuffle.
    """
    per_key = (
        star.counted("fact_event_performance").where(F.col("medal_sk").isNotNull())
        .groupBy("medal_sk")
        .agg(F.sum(COPIES).alias("_n"))
    )
    medals = star.dim_medals.where(F.col("medal") != NO_MEDAL).select("medal_sk", "medal")
    return (
        per_key.join(F.broadcast(medals), "medal_sk")
        .groupBy("medal")
        .agg(F.sum("_n").cast("bigint").alias("total"))
        .orderBy(desc("total"), asc("medal"))
    )


def top_countries(star: Star, k: int = TOP_LIST_SIZE) -> DataFrame:
    """The ten countries with the largest copied medal totals."""
    rows = star.fact_country_performance.join(star.dim_country, "country_sk").select(
        "country_name",
        F.col("country_total_gold").alias("gold"),
        F.col("country_total_medals").alias("total_medals"),
    )
    return rows.orderBy(desc("total_medals"), asc("country_name"), asc("gold")).limit(k)


def _sport_athletes(star: Star) -> DataFrame:
    """Distinct (sport, athlete key) pairs of the event fact joined to the sport dimension."""
    pairs = (
        star.counted("fact_event_performance").where(F.col("sport_sk").isNotNull() & F.col("athlete_sk").isNotNull())
        .select("sport_sk", "athlete_sk")
        .distinct()
    )
    sports = star.dim_sport.select("sport_sk", "sport").distinct()
    return pairs.join(sports, "sport_sk").select("sport", "athlete_sk")


def top_sports(star: Star, k: int = TOP_LIST_SIZE) -> DataFrame:
    """The ten sports with the most distinct athletes in the event fact."""
    counts = _sport_athletes(star).groupBy("sport").agg(
        F.count_distinct("athlete_sk").cast("bigint").alias("total_athletes")
    )
    return counts.orderBy(desc("total_athletes"), asc("sport")).limit(k)


def approx_sport_athletes(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct athletes per sport, every sport with a fact row.

    One HyperLogLog++ sketch per sport key is built with partial aggregation,
    so the fact is never shuffled row by row.
    """
    per_key = (
        star.fact_event_performance.where(F.col("sport_sk").isNotNull())
        .groupBy("sport_sk")
        .agg(F.approx_count_distinct("athlete_sk", rsd).alias("_approx"))
    )
    sports = star.dim_sport.select("sport_sk", "sport").distinct()
    return (
        per_key.join(sports, "sport_sk")
        .groupBy("sport")
        .agg(F.max("_approx").cast("double").alias("approx_athletes"))
    )


# ---- countries page --------------------------------------------
MEDAL_TABLE_COLUMNS = ("country_name", "gold", "other_medals", "total_medals", "best_rank", "first_participation")


def medal_table(star: Star) -> DataFrame:
    """Full medal table from the copied country figures.

    First participation comes from the country dimension, not the fact.
    """
    f = star.fact_country_performance.alias("f")
    c = star.dim_country.alias("c")
    rows = f.join(c, F.col("f.country_sk") == F.col("c.country_sk")).select(
        F.col("c.country_name").alias("country_name"),
        F.col("f.country_total_gold").alias("gold"),
        medal_difference("f.country_total_medals", "f.country_total_gold").alias("other_medals"),
        F.col("f.country_total_medals").alias("total_medals"),
        F.col("f.country_best_rank").alias("best_rank"),
        F.col("c.country_first_participation").alias("first_participation"),
    )
    return rows.orderBy(*order_spec(MEDAL_TABLE_COLUMNS, descending=["total_medals"], leading=["total_medals"]))


def country_profile(star: Star, country_name: str) -> DataFrame:
    """Headline figures of one country: the first medal-table row with that name."""
    return (
        medal_table(star)
        .where(F.col("country_name") == F.lit(country_name))
        .limit(1)
        .select("gold", "total_medals", "best_rank", "first_participation")
    )


COUNTRY_ATHLETE_COLUMNS = (
    "athlete_name",
    "gender",
    "date_of_birth",
    "is_record_holder",
    "total_medals_won",
    "gold_medals",
    "total_olympics_attended",
)


def country_athletes(star: Star, country_name: str) -> DataFrame:
    """Athletes with an event result for the named country, with their career figures.

    The country filter becomes two semi-joins: country keys with that name,
    then athlete keys with an event row for one of them.
    """
    countries = star.dim_country.where(F.col("country_name") == F.lit(country_name)).select("country_sk").distinct()
    athletes = (
        star.counted("fact_event_performance").where(F.col("athlete_sk").isNotNull())
        .join(countries, "country_sk", "left_semi")
        .select("athlete_sk")
        .distinct()
    )
    profiles = star.dim_athlete.join(athletes, "athlete_sk", "left_semi")
    careers = (
        star.counted("fact_athlete_performance").join(athletes, "athlete_sk", "left_semi")
        .select("athlete_sk", "total_medals_won", "gold_medals", "total_olympics_attended")
        .distinct()
    )
    rows = profiles.join(careers, "athlete_sk").select(*COUNTRY_ATHLETE_COLUMNS).distinct()
    return rows.orderBy(
        *order_spec(COUNTRY_ATHLETE_COLUMNS, descending=["total_medals_won"], leading=["total_medals_won"])
    )


# ---- athletes page ----------------------------------------------
ATHLETE_SEARCH_COLUMNS = (
    "athlete_name",
    "gender",
    "date_of_birth",
    "is_record_holder",
    "country_name",
    "age",
    "height_cm",
    "weight_kg",
    "total_olympics_attended",
    "total_medals_won",
    "gold_medals",
    "silver_medals",
    "bronze_medals",
    "coach_name",
)


def _matching_profiles(star: Star, term: str) -> DataFrame:
    return star.dim_athlete.where(name_matches("athlete_name", term))


def athlete_search(star: Star, term: str) -> DataFrame:
    """Distinct profiles of athletes whose name contains ``term``.

    Both facts are reduced to their distinct projections per athlete key before
    they meet, so an athlete with many rows in both facts never produces the
    product of those rows; the final distinct makes the result the same.
    """
    profiles = _matching_profiles(star, term).select(
        "athlete_sk", "athlete_name", "gender", "date_of_birth", "is_record_holder"
    )
    keys = profiles.select("athlete_sk").distinct()
    coaches = star.dim_coach.select("coach_sk", "coach_name")
    careers = (
        star.counted("fact_athlete_performance").join(keys, "athlete_sk", "left_semi")
        .join(coaches, "coach_sk", "left")
        .select(
            "athlete_sk",
            "age",
            "height_cm",
            "weight_kg",
            "total_olympics_attended",
            "total_medals_won",
            "gold_medals",
            "silver_medals",
            "bronze_medals",
            "coach_name",
        )
        .distinct()
    )
    countries = (
        star.counted("fact_event_performance").join(keys, "athlete_sk", "left_semi")
        .select("athlete_sk", "country_sk")
        .distinct()
        .join(star.dim_country.select("country_sk", "country_name"), "country_sk")
        .select("athlete_sk", "country_name")
        .distinct()
    )
    rows = profiles.join(careers, "athlete_sk").join(countries, "athlete_sk").select(*ATHLETE_SEARCH_COLUMNS).distinct()
    return rows.orderBy(
        *order_spec(ATHLETE_SEARCH_COLUMNS, descending=["total_medals_won"], leading=["total_medals_won"])
    )


ATHLETE_CAREER_COLUMNS = ("athlete_name", "gold_medals", "total_medals_won", "total_olympics_attended", "height_cm")


def athlete_career(star: Star, term: str) -> DataFrame:
    """Career figures, only when the name search returns exactly one row.

    At most two search rows are looked at; the count is a window over those.
    """
    first_two = athlete_search(star, term).limit(2)
    counted = first_two.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    return counted.where(F.col("_rows") == 1).select(*ATHLETE_CAREER_COLUMNS)


ATHLETE_EVENT_COLUMNS = ("year", "host_city", "sport", "event", "medal", "result_value", "result_unit")


def athlete_events(star: Star, term: str) -> DataFrame:
    """Every event result of athletes whose name matches ``term``, newest games first.

    Equal results are counted through all joins and the sort, and repeated after it.
    """
    rows = star.counted("fact_event_performance")
    for key, dim in {
        "athlete_sk": _matching_profiles(star, term).select("athlete_sk"),
        "host_sk": star.dim_host.select("host_sk", "year", "host_city"),
        "sport_sk": star.dim_sport.select("sport_sk", "sport", "result_unit"),
        "event_sk": star.dim_event.select("event_sk", "event"),
        "medal_sk": star.dim_medals.select("medal_sk", "medal"),
    }.items():
        matches = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("_matches"))
        rows = rows.join(matches, key).withColumn(COPIES, F.col(COPIES) * F.col("_matches")).drop("_matches")
    order = order_spec(ATHLETE_EVENT_COLUMNS, descending=["year"], leading=["year"])
    return replicate_in_order(rows.select(*ATHLETE_EVENT_COLUMNS, COPIES), order, COPIES)


TOP_ATHLETE_COLUMNS = (
    "athlete_name",
    "total_medals",
    "gold_medals",
    "silver_medals",
    "bronze_medals",
    "total_olympics_attended",
)


def top_athletes(star: Star, k: int = TOP_LIST_SIZE) -> DataFrame:
    """The ten athlete-fact rows with the most copied career medals.

    The sort with its limit keeps k rows per task, so nothing is sorted in full.
    """
    rows = (
        star.fact_athlete_performance.select(
            "athlete_sk",
            F.col("total_medals_won").alias("total_medals"),
            "gold_medals",
            "silver_medals",
            "bronze_medals",
            "total_olympics_attended",
        )
        .join(star.dim_athlete.select("athlete_sk", "athlete_name"), "athlete_sk")
        .select(*TOP_ATHLETE_COLUMNS)
    )
    return rows.orderBy(*order_spec(TOP_ATHLETE_COLUMNS, descending=["total_medals"], leading=["total_medals"])).limit(k)


# ---- events page ---------------------------------------------------
def sport_list(star: Star) -> DataFrame:
    """Distinct sports in code-point order."""
    return star.dim_sport.select("sport").distinct().orderBy(asc("sport"))


def host_list(star: Star) -> DataFrame:
    """Distinct games, newest year first."""
    return star.dim_host.select("year", "host_city").distinct().orderBy(desc("year"), asc("host_city"))


def host_labels(star: Star) -> DataFrame:
    """Games filter labels ``'<year> - <city>'`` and the year read back from each."""
    hosts = star.dim_host.select("year", "host_city").distinct()
    labelled = hosts.select("year", "host_city", host_label("year", "host_city").alias("label"))
    return labelled.orderBy(desc("year"), asc("host_city")).select("label", label_year("label").alias("label_year"))


EVENT_RESULT_COLUMNS = (
    "year",
    "host_city",
    "sport",
    "games_type",
    "event",
    "team_or_individual",
    "athlete_name",
    "country_name",
    "medal",
    "result_value",
    "result_unit",
)


#: What the order of event results looks at before athlete and country: all of it comes from small dimensions.
_LEADING_COLUMNS = ("year", "sport", "medal", "host_city", "games_type", "event", "team_or_individual")


def _small_dimensions(star: Star, sport: str | None, year: int | None) -> dict[str, DataFrame]:
    """Medals, sports, games and events that pass the filters, by key; medals first since they remove most rows."""
    sports = star.dim_sport.select("sport_sk", "sport", "games_type", "result_unit")
    if sport is not None:
        sports = sports.where(F.col("sport") == F.lit(sport))
    hosts = star.dim_host.select("host_sk", "year", "host_city")
    if year is not None:
        hosts = hosts.where(F.col("year") == F.lit(int(year)))
    return {
        "medal_sk": star.dim_medals.where(F.col("medal") != NO_MEDAL).select("medal_sk", "medal"),
        "sport_sk": sports,
        "host_sk": hosts,
        "event_sk": star.dim_event.select("event_sk", "event", "team_or_individual"),
    }


def _with_names(star: Star, rows: DataFrame) -> DataFrame:
    return (
        rows.join(star.dim_country.select("country_sk", "country_name"), "country_sk")
        .join(star.dim_athlete.select("athlete_sk", "athlete_name"), "athlete_sk")
        .select(*EVENT_RESULT_COLUMNS)
    )


def medal_results(star: Star, sport: str | None = None, year: int | None = None) -> DataFrame:
    """Medal results with their dimensions."""
    rows = star.fact_event_performance
    for key, dim in _small_dimensions(star, sport, year).items():
        rows = rows.join(dim, key)
    return _with_names(star, rows)


def event_results(star: Star, sport: str | None = None, year: int | None = None, limit: int = EVENT_RESULTS_LIMIT) -> DataFrame:
    """Medal results with games, sport, event, athlete and country; first 500 rows.

    ``sport`` and ``year`` filter when given; the year filter ignores the
    city, so two games in one year both match.  Medals sort as text.

    Results are counted by what the order looks at first.  Each counted result gives at
    least one row, so whatever comes behind ``limit`` of them is never joined to athletes.
    """
    dims = _small_dimensions(star, sport, year)
    fact = star.fact_event_performance
    known = fact
    for key, dim in dims.items():
        known = known.join(dim, key, "left_semi")
    found = (
        known.join(star.dim_country, "country_sk", "left_semi")
        .groupBy(*dims, "athlete_sk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(star.dim_athlete, "athlete_sk", "left_semi")
        .groupBy(*dims)
        .agg(F.sum("_n").alias("_n"))
    )
    for key, dim in dims.items():
        found = found.join(dim, key)
    leading = [desc("year"), *[asc(c) for c in _LEADING_COLUMNS[1:]]]
    # At most ``limit`` rows reach this window.
    before = Window.orderBy(*leading).rowsBetween(Window.unboundedPreceding, -1)
    first = (
        found.groupBy(*_LEADING_COLUMNS)
        .agg(F.sum("_n").alias("_n"))
        .orderBy(*leading)
        .limit(limit)
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .where(F.col("_before") < limit)
        .select(*[F.col(c).alias(f"_{c}") for c in _LEADING_COLUMNS])
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _LEADING_COLUMNS]
    reaching = found.drop("_n").join(first, same, "left_semi")
    rows = _with_names(star, fact.join(reaching, list(dims)))
    keys = [desc("year"), asc("sport"), asc("medal")]
    order = keys + [asc(c) for c in EVENT_RESULT_COLUMNS if c not in ("year", "sport", "medal")]
    return rows.orderBy(*order).limit(limit)


def sport_summary(star: Star) -> DataFrame:
    """Per sport and season: distinct athletes, distinct events and medal rows.

    The fact is first reduced to counts per (sport, event, medal, athlete)
    key with partial aggregation; the dimensions are then joined to those
    counts.  Rows with a NULL event key drop out through the event join.
    """
    reduced = (
        star.fact_event_performance.where(
            F.col("sport_sk").isNotNull() & F.col("event_sk").isNotNull() & F.col("medal_sk").isNotNull()
        )
        .groupBy("sport_sk", "event_sk", "medal_sk", "athlete_sk")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rows = (
        reduced.join(star.dim_sport.select("sport_sk", "sport", "games_type"), "sport_sk")
        .join(star.dim_event.select("event_sk"), "event_sk")
        .join(F.broadcast(star.dim_medals.select("medal_sk", "medal")), "medal_sk")
    )
    out = rows.groupBy("sport", "games_type").agg(
        F.count_distinct("athlete_sk").cast("bigint").alias("total_athletes"),
        F.count_distinct("event_sk").cast("bigint").alias("total_events"),
        F.coalesce(F.sum(F.when(F.col("medal") != NO_MEDAL, F.col("_n"))), F.lit(0)).cast("bigint").alias("total_medals"),
    )
    return out.orderBy(desc("total_athletes"), asc("sport"), asc("games_type"))


def event_results_filtered(star: Star, sport: str | None, year: int) -> DataFrame:
    """All medal results of one games year, of one sport or of all; without a limit."""
    rows = medal_results(star, sport, year)
    return rows.orderBy(asc("sport"), asc("medal"), *[asc(c) for c in EVENT_RESULT_COLUMNS if c not in ("sport", "medal")])

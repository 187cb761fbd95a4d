"""The warehouse's building blocks, each applied on its own to the source tables.

Every function takes a ``SparkSession`` and the folder of source tables and
returns the result of one operator over the real results, staging or star:
a cleaning rule over the raw columns, one kind of join, aggregate, sort or
key, or one quality check.  They show each operator's behaviour in isolation
and let it be checked and timed separately from the queries built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import apps
from podium.functions import clean, keys
from podium.functions.ordering import asc, desc
from podium.functions.text import name_matches
from podium.operators.joins import lookup, lookup_repeated
from podium.operators.numbering import number_rows
from podium.operators.staging import COACH_DEFAULT, INTEGER_COLUMNS, DOUBLE_COLUMNS, MODEL, TRIMMED_COLUMNS
from podium.plans import quality
from podium.sources.feed_lines import feed_rows

SEARCH_TERM = apps.DEFAULT_SEARCH_TERM
COUNTRY = apps.DEFAULT_COUNTRY


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return apps.read_results(spark, source_dir)


def _star(spark, source_dir):
    return apps.built_star(spark, source_dir)


# ---- sources -------------------------------------------------------------
def raw_conform(spark, source_dir):
    """Delivered lines bound to the 30 feed columns by header name, tokens made NULL."""
    return feed_rows(apps.read_feed_lines(spark, source_dir)).drop("file_name")


def table_scan(spark, source_dir):
    """The stored staging table read back from its current version."""
    return _star(spark, source_dir).stg_athlete_events


# ---- cleaning rules ----------------------------------------------
def clean_trim(spark, source_dir):
    """The nine trimmed columns of every raw row."""
    return _raw(spark, source_dir).select(*[clean.trim_spaces(c).alias(c) for c in TRIMMED_COLUMNS])


def clean_code(spark, source_dir):
    """Raw country codes trimmed and upper-cased."""
    return _raw(spark, source_dir).select("nationality", clean.country_code("nationality").alias("country_code"))


def clean_int(spark, source_dir):
    """The eleven integer columns parsed from raw text."""
    return _raw(spark, source_dir).select(*[clean.parse_long(c).alias(c) for c in INTEGER_COLUMNS])


def clean_double(spark, source_dir):
    """Result, height and weight parsed from raw text."""
    return _raw(spark, source_dir).select(*[clean.parse_double(c).alias(c) for c in DOUBLE_COLUMNS])


def clean_date(spark, source_dir):
    """Dates of birth parsed from raw text."""
    return _raw(spark, source_dir).select("date_of_birth", clean.parse_date("date_of_birth").alias("parsed"))


def clean_medal(spark, source_dir):
    """Raw medal texts mapped to Gold, Silver, Bronze or No Medal."""
    return _raw(spark, source_dir).select("medal", clean.clean_medal("medal").alias("clean_medal"))


def clean_defaults(spark, source_dir):
    """Record-holder and coach texts trimmed with NULL filled by the defaults."""
    return _raw(spark, source_dir).select(
        clean.trim_or_default("is_record_holder", "No").alias("is_record_holder"),
        clean.trim_or_default("coach_name", COACH_DEFAULT[MODEL]).alias("coach_name"),
    )


def clean_sentinel(spark, source_dir):
    """Record-holder and coach texts trimmed with '-' turned into NULL."""
    return _raw(spark, source_dir).select(
        clean.trim_sentinel_to_null("is_record_holder").alias("is_record_holder"),
        clean.trim_sentinel_to_null("coach_name").alias("coach_name"),
    )


def clean_notes(spark, source_dir):
    """Notes trimmed, '-' becoming 'No Notes'."""
    return _raw(spark, source_dir).select(clean.clean_notes("notes").alias("notes"))


def filter_required(spark, source_dir):
    """Raw rows with an athlete id."""
    return _raw(spark, source_dir).where(F.col("athlete_id").isNotNull())


def filter_medalists(spark, source_dir):
    """Event-fact rows whose medal is not 'No Medal'."""
    s = _star(spark, source_dir)
    medals = s.dim_medals.where(F.col("medal") != "No Medal").select("medal_sk", "medal")
    return s.fact_event_performance.join(F.broadcast(medals), "medal_sk")


def filter_name_like(spark, source_dir):
    """Athlete profiles whose name contains the search term, wildcards included."""
    return _star(spark, source_dir).dim_athlete.where(name_matches("athlete_name", SEARCH_TERM))


def filter_optional(spark, source_dir):
    """Event results filtered to the first sport of the sport list, any year."""
    s = _star(spark, source_dir)
    first = s.dim_sport.select("sport").orderBy(asc("sport")).first()
    from podium.plans.analytics import event_results

    return event_results(s, sport=None if first is None else first["sport"])


# ---- joins -----------------------------------------------------------------
def join_left_lookup(spark, source_dir):
    """Staged rows left-joined to the country dimension on the code."""
    s = _star(spark, source_dir)
    stg = s.stg_athlete_events.select("athlete_id", F.col("nationality").alias("country_code"))
    return lookup(stg, s.dim_country.select("country_code", "country_sk"), ["country_code"], "left")


def join_left_composite(spark, source_dir):
    """Staged rows left-joined to the host dimension on year and city; NULL parts never match."""
    s = _star(spark, source_dir)
    stg = s.stg_athlete_events.select("athlete_id", "year", "host_city")
    return lookup(stg, s.dim_host, ["year", "host_city"], "left")


def join_left_default(spark, source_dir):
    """Staged rows joined to the coach dimension through the defaulted coach name."""
    s = _star(spark, source_dir)
    stg = s.stg_athlete_events.select(
        "athlete_id", F.coalesce(F.col("coach_name"), F.lit(COACH_DEFAULT[MODEL])).alias("coach_name")
    )
    return lookup(stg, s.dim_coach, ["coach_name"], "left")


def join_star(spark, source_dir):
    """Event facts inner-joined to the host, sport, event and medal dimensions."""
    s = _star(spark, source_dir)
    dims = {"host_sk": s.dim_host, "sport_sk": s.dim_sport, "event_sk": s.dim_event, "medal_sk": s.dim_medals}
    return lookup_repeated(s.fact_event_performance, dims)


def join_drill_across(spark, source_dir):
    """Athlete profiles joined to both facts, each deduplicated per athlete first."""
    from podium.plans.analytics import athlete_search

    return athlete_search(_star(spark, source_dir), "%")


def join_membership(spark, source_dir):
    """Athletes with an event row for the named country, as two semi-joins."""
    from podium.plans.analytics import country_athletes

    return country_athletes(_star(spark, source_dir), COUNTRY)


# ---- aggregates ----------------------------------------------------------------
def agg_distinct_rows(spark, source_dir):
    """Distinct copied country figures per code, NULLs equal."""
    return (
        _star(spark, source_dir)
        .stg_athlete_events.select("nationality", "country_total_gold", "country_total_medals")
        .distinct()
    )


def agg_count(spark, source_dir):
    """Staged rows, and those with a medal."""
    return _star(spark, source_dir).stg_athlete_events.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(clean.is_medal("medal")).alias("medal_rows")
    )


def agg_count_distinct(spark, source_dir):
    """Distinct athlete ids, sports and codes in staging."""
    return _star(spark, source_dir).stg_athlete_events.agg(
        F.count_distinct("athlete_id").alias("athletes"),
        F.count_distinct("sport").alias("sports"),
        F.count_distinct("nationality").alias("countries"),
    )


def agg_group_count(spark, source_dir):
    """Staged rows per medal."""
    return _star(spark, source_dir).stg_athlete_events.groupBy("medal").agg(F.count(F.lit(1)).alias("rows"))


def agg_group_count_distinct(spark, source_dir):
    """Per sport: distinct athletes and distinct events in staging."""
    return (
        _star(spark, source_dir)
        .stg_athlete_events.groupBy("sport")
        .agg(F.count_distinct("athlete_id").alias("athletes"), F.count_distinct("event").alias("events"))
    )


def agg_conditional_count(spark, source_dir):
    """Per season: staged rows with a medal."""
    return (
        _star(spark, source_dir)
        .stg_athlete_events.groupBy("games_type")
        .agg(F.count_if(clean.is_medal("medal")).alias("medal_rows"))
    )


def agg_group_dedupe(spark, source_dir):
    """Distinct (athlete name, country name) pairs of staging."""
    return _star(spark, source_dir).stg_athlete_events.select("athlete_name", "country_name").distinct()


# ---- numbering, sorts and keys ------------------------------------------
def global_row_number(spark, source_dir):
    """Staged rows numbered 1..N by athlete id, then every column, without a single-partition window."""
    stg = _star(spark, source_dir).stg_athlete_events
    return number_rows(stg, [asc(c) for c in stg.columns], "row_number")


def sort_rows(spark, source_dir):
    """Distinct sports in ascending order."""
    return _star(spark, source_dir).dim_sport.select("sport").distinct().orderBy(asc("sport"))


def top_k(spark, source_dir):
    """The ten staged rows with the largest copied career totals."""
    stg = _star(spark, source_dir).stg_athlete_events
    return stg.orderBy(desc("total_medals_won"), *[asc(c) for c in stg.columns if c != "total_medals_won"]).limit(10)


def sort_multi_limit(spark, source_dir):
    """Staged rows by year descending, sport and medal ascending; first 500."""
    stg = _star(spark, source_dir).stg_athlete_events
    lead = ["year", "sport", "medal"]
    order = [desc("year"), asc("sport"), asc("medal")] + [asc(c) for c in stg.columns if c not in lead]
    return stg.orderBy(*order).limit(500)


def key_md5(spark, source_dir):
    """MD5 keys of the staged athlete ids."""
    return _star(spark, source_dir).stg_athlete_events.select("athlete_id", keys.md5_key("athlete_id").alias("key"))


def key_md5_composite(spark, source_dir):
    """MD5 keys of staged (year, host city) pairs; a NULL part gives NULL."""
    return _star(spark, source_dir).stg_athlete_events.select(
        "year", "host_city", keys.md5_composite_key("year", "host_city").alias("key")
    )


def measure_difference(spark, source_dir):
    """Copied country medals other than gold."""
    return _star(spark, source_dir).fact_country_performance.select(
        "country_sk", keys.medal_difference("country_total_medals", "country_total_gold").alias("other_medals")
    )


def elapsed_seconds(spark, source_dir):
    """Seconds between start and completion of every run-log entry."""
    log = apps.read_run_log(spark, source_dir)
    return log.select("run_id", keys.elapsed_seconds("started_at", "completed_at").alias("elapsed_secs"))


# ---- single checks and the run-log append -----------------------------------
def check_athlete_id(spark, source_dir):
    return quality.not_null(quality.CHECK_NAMES[0], _star(spark, source_dir).dim_athlete, "athlete_id")


def check_country_code(spark, source_dir):
    return quality.not_null(quality.CHECK_NAMES[1], _star(spark, source_dir).dim_country, "country_code")


def check_medal_values(spark, source_dir):
    return quality.accepted_values(
        quality.CHECK_NAMES[2], _star(spark, source_dir).dim_medals, "medal", clean.MEDAL_VALUES
    )


def check_staging_rows(spark, source_dir):
    return quality.minimum_rows(quality.CHECK_NAMES[3], _star(spark, source_dir).stg_athlete_events, 1)


def check_orphan_athletes(spark, source_dir):
    return quality.not_null(quality.CHECK_NAMES[4], _star(spark, source_dir).fact_athlete_performance, "athlete_sk")


def check_event_rows(spark, source_dir):
    return quality.minimum_rows(quality.CHECK_NAMES[5], _star(spark, source_dir).fact_event_performance, 1)


def run_log_append(spark, source_dir):
    """Appends one monitoring row to a copy of the source run log; returns the whole log."""
    from podium.plans.jobs import monitoring_run

    apps.apply_recommended_conf(spark)
    warehouse = apps.new_warehouse(spark, "run-log")
    quality.create_monitoring_tables(warehouse)
    quality.append_run_log(warehouse, apps.read_run_log(spark, source_dir))
    monitoring_run(warehouse, _star(spark, source_dir))
    return quality.read_run_log(warehouse)

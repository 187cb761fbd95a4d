"""Ready-to-run applications over a folder of source tables.

Each function takes a ``SparkSession`` and the folder holding the source
tables as Parquet (``athlete_results.parquet``, ``feed_lines.parquet``,
``run_log.parquet``), runs one job or query end to end, and returns its
result as a ``DataFrame``.

Warehouses are written under the shared folder named by
``spark.checkpoint.dir`` (see ``podium.session``).  Within one Spark
application the tables built from a source folder are reused by every query that
reads them until the folder's files change, and a query builds only those it needs; jobs that change a warehouse (ingestion, refresh, monitoring,
streaming) always work on a new one.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from podium.operators import dimensions as dimops
from podium.operators import staging as stgops
from podium.plans import analytics, contests, forecasts, histories, insights, jobs, names, periods, quality
from podium.plans.star import ANALYTICS_LAYER, STAGING_LAYER, STAGING_TABLE, Star, StarOnDemand, build_star, table_counts
from podium.session import apply_recommended_conf, checkpoint_root, materialize
from podium.sources.feed import RAW_SCHEMA
from podium.sources.feed_lines import audit_feed_files
from podium.sources.quarantine import ingest_with_quarantine
from podium.sources.warehouse import Warehouse

# Arguments of the parameterised queries when run as applications: a country
# name and a name fragment with an apostrophe, which must be matched as text.
DEFAULT_COUNTRY = "Valdoria"
DEFAULT_SEARCH_TERM = "o'"
DEFAULT_SPORT, DEFAULT_YEAR = "Curling", 1932
DEFAULT_ATHLETE_ID = "A000000000"

_BUILT: dict[tuple, tuple[list, Star]] = {}
_LOCK = threading.Lock()


# ---- source tables ---------------------------------------------------------------
def read_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw results table of a source folder, with the raw layer's schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{source_dir.rstrip('/')}/athlete_results.parquet")


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered files of a source folder, one row per physical line."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/feed_lines.parquet").select("file_name", "line_no", "line")


def read_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monitoring run history of a source folder, with the run log's schema."""
    return spark.read.schema(quality.RUN_LOG_SCHEMA).parquet(f"{source_dir.rstrip('/')}/run_log.parquet")


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty warehouse in a new folder under the shared checkpoint folder."""
    return Warehouse(spark, f"{checkpoint_root(spark)}/podium-warehouse/{purpose}-{uuid.uuid4().hex}")


def source_files(spark: SparkSession, source_dir: str) -> list[tuple]:
    """Path, time of change and size of the files that hold the results; contents are not read."""
    files = spark.read.format("binaryFile").load(f"{source_dir.rstrip('/')}/athlete_results.parquet")
    return sorted(tuple(f) for f in files.select("path", "modificationTime", "length").collect())


def built_star(spark: SparkSession, source_dir: str, variant: str = stgops.MODEL) -> Star:
    """The star of a source folder's results: tables are built when first read, anew once the folder's files have changed."""
    apply_recommended_conf(spark)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), variant)
    with _LOCK:
        files = source_files(spark, source_dir)
        known, star = _BUILT.get(key, (None, None))
        if known != files:
            digest = hashlib.sha1(key[1].encode()).hexdigest()[:10]
            warehouse = new_warehouse(spark, f"star-{variant}-{digest}")
            star = StarOnDemand(warehouse, read_results(spark, source_dir), variant)
            _BUILT[key] = files, star
    return star


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging table of the star built from a source folder."""
    return built_star(spark, source_dir).stg_athlete_events


# ---- warehouse tables --------------------------------------------------------------
def stg_athlete_events(spark, source_dir):
    """The staging table: raw results with an athlete id, cleaned and typed."""
    return _staged(spark, source_dir)


def stg_athlete_events_script(spark, source_dir):
    """Staging as the standalone script builds it: '-' coach and record texts become NULL, no defaults."""
    return built_star(spark, source_dir, stgops.SCRIPT).stg_athlete_events


def _table(name, variant=stgops.MODEL):
    def run(spark, source_dir):
        return built_star(spark, source_dir, variant).table(name)

    run.__name__ = name
    run.__doc__ = f"The warehouse table {name}, built from the source folder's results."
    return run


dim_athlete = _table("dim_athlete")
dim_country = _table("dim_country")
dim_coach = _table("dim_coach")
dim_coach_script = _table("dim_coach", stgops.SCRIPT)
dim_host = _table("dim_host")
dim_sport = _table("dim_sport")
dim_medals = _table("dim_medals")
dim_event = _table("dim_event")
fact_athlete_performance = _table("fact_athlete_performance")
fact_athlete_performance_script = _table("fact_athlete_performance", stgops.SCRIPT)
fact_country_performance = _table("fact_country_performance")
fact_event_performance = _table("fact_event_performance")


def build_star_app(spark, source_dir, variant=stgops.MODEL):
    """Rebuilds all eleven tables into a new warehouse; returns each table's row count."""
    apply_recommended_conf(spark)
    warehouse = new_warehouse(spark, f"build-{variant}")
    star = build_star(warehouse, read_results(spark, source_dir), variant)
    return table_counts(star)


def build_star_script_app(spark, source_dir):
    """Rebuilds the standalone script's warehouse into a new folder; returns each table's row count."""
    return build_star_app(spark, source_dir, stgops.SCRIPT)


# ---- analytical queries ----------------------------------------------------------------
def _q(fn, *args):
    def run(spark, source_dir):
        return fn(built_star(spark, source_dir), *args)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


total_athletes = _q(analytics.total_athletes)
total_countries = _q(analytics.total_countries)
total_sports = _q(analytics.total_sports)
total_events = _q(analytics.total_events)
approx_total_athletes = _q(analytics.approx_total_athletes)
medal_distribution = _q(analytics.medal_distribution)
top_countries = _q(analytics.top_countries)
top_sports = _q(analytics.top_sports)
approx_sport_athletes = _q(analytics.approx_sport_athletes)
medal_table = _q(analytics.medal_table)
country_profile = _q(analytics.country_profile, DEFAULT_COUNTRY)
country_athletes = _q(analytics.country_athletes, DEFAULT_COUNTRY)
athlete_search = _q(analytics.athlete_search, DEFAULT_SEARCH_TERM)
athlete_events = _q(analytics.athlete_events, DEFAULT_SEARCH_TERM)
athlete_career = _q(analytics.athlete_career, DEFAULT_SEARCH_TERM)
top_athletes = _q(analytics.top_athletes)
sport_list = _q(analytics.sport_list)
host_list = _q(analytics.host_list)
host_labels = _q(analytics.host_labels)
event_results = _q(analytics.event_results)
event_results_filtered = _q(analytics.event_results_filtered, DEFAULT_SPORT, DEFAULT_YEAR)
sport_summary = _q(analytics.sport_summary)


def dimension_key_uniqueness(spark, source_dir):
    """Surrogate keys held by more than one row of a dimension."""
    return dimops.repeated_keys(built_star(spark, source_dir).dimensions())


# ---- questions answered from staging ------------------------------------------------------
def _s(fn):
    def run(spark, source_dir):
        return fn(_staged(spark, source_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


computed_medal_table = _s(insights.computed_medal_table)
games_medal_table = _s(insights.games_medal_table)
host_summary = _s(insights.host_summary)
athlete_career_span = _s(insights.athlete_career_span)
athlete_total_mismatch = _s(insights.athlete_total_mismatch)
country_name_conflicts = _s(insights.country_name_conflicts)
medal_reconciliation = _s(insights.medal_reconciliation)
record_progression = _s(histories.record_progression)
country_medal_history = _s(histories.country_medal_history)
athlete_id_crosswalk = _s(histories.athlete_id_crosswalk)
misspelt_athlete_names = _s(names.misspelt_names)
event_placings = _s(contests.event_placings)
athlete_ratings = _s(contests.athlete_ratings)


def athlete_profile_by_id(spark, source_dir, athlete_id=DEFAULT_ATHLETE_ID):
    """One athlete's profile and career figures by exact id."""
    return histories.athlete_profile_by_id(_staged(spark, source_dir), athlete_id)


def dim_athlete_history(spark, source_dir):
    """Builds the athlete dimension with validity periods in a new warehouse; returns the stored table."""
    history = histories.athlete_history(_staged(spark, source_dir))
    return new_warehouse(spark, "athlete-history").replace(ANALYTICS_LAYER, "dim_athlete_history", history)


def results_with_valid_profile(spark, source_dir):
    """Every result with the athlete profile valid when it was loaded."""
    return histories.results_with_valid_profile(_staged(spark, source_dir), dim_athlete_history(spark, source_dir))


def recover_missing_athlete_ids(spark, source_dir):
    """Traces results without an athlete id and adds those found to staging in a new warehouse; returns all of them."""
    stg = _staged(spark, source_dir)
    traced = materialize(names.recover_missing_ids(read_results(spark, source_dir), stg), "traced-results")
    whole = stg.unionByName(traced.where("athlete_id IS NOT NULL"))
    new_warehouse(spark, "recovered-ids").replace(STAGING_LAYER, STAGING_TABLE, whole)
    return traced


def athletes_by_period(spark, source_dir):
    """Stores a summary of the athletes per games year, then answers every span of years from those."""
    summaries = periods.yearly_athletes(_staged(spark, source_dir))
    return periods.athletes_by_period(new_warehouse(spark, "periods").replace(ANALYTICS_LAYER, "yearly_athletes", summaries))


def medal_forecast(spark, source_dir):
    """Expected medals per country at past games and the next ones."""
    return forecasts.medal_forecast(country_medal_history(spark, source_dir))


def load_profile(spark, source_dir):
    """Missing, distinct and new values of every column in every load."""
    apply_recommended_conf(spark)
    return stgops.load_profile(read_results(spark, source_dir))


# ---- raw-layer reports ----------------------------------------------------------------------
def stg_load_once(spark, source_dir):
    """Staging without the copies that later loads repeat."""
    apply_recommended_conf(spark)
    return stgops.stage_load_once(read_results(spark, source_dir))


def repeated_load_report(spark, source_dir):
    """Per load: rows, and rows repeating content loaded earlier."""
    apply_recommended_conf(spark)
    return stgops.repeated_load_report(read_results(spark, source_dir))


def cast_failure_report(spark, source_dir):
    """Per parsed column: raw values present and values staging cannot parse."""
    return stgops.cast_failure_report(read_results(spark, source_dir))


# ---- delivered files ------------------------------------------------------------------------
def feed_file_audit(spark, source_dir):
    """Per delivered file: data rows, header width and whether a load accepts it."""
    return audit_feed_files(read_feed_lines(spark, source_dir))


def ingest_feed_files(spark, source_dir):
    """Loads the delivered files into a new warehouse's raw table; returns the appended rows."""
    apply_recommended_conf(spark)
    warehouse = new_warehouse(spark, "ingest")
    return jobs.ingest_feed_lines(warehouse, read_feed_lines(spark, source_dir))


def quarantine_ingest(spark, source_dir):
    """Loads the good lines of the delivered files into a new warehouse; returns every line as judged."""
    apply_recommended_conf(spark)
    warehouse = new_warehouse(spark, "quarantine")
    jobs.create_raw_table(warehouse)
    lines = read_feed_lines(spark, source_dir)
    return ingest_with_quarantine(warehouse, lines, quality.utc_now(), jobs.RAW_LAYER, jobs.RAW_TABLE)


# ---- monitoring ------------------------------------------------------------------------------
def quality_report(spark, source_dir):
    """The six data-quality checks over the star built from a source folder."""
    return quality.quality_report(built_star(spark, source_dir))


def quality_status(spark, source_dir):
    """Passed and total checks and the overall SUCCESS or WARNING status."""
    return quality.quality_status(quality.quality_report(built_star(spark, source_dir)))


def run_history(spark, source_dir):
    """The ten most recent entries of the source folder's run log."""
    return quality.run_history(read_run_log(spark, source_dir))


def _monitored_warehouse(spark, source_dir, purpose):
    """A new warehouse whose run log starts as the source folder's."""
    warehouse = new_warehouse(spark, purpose)
    quality.create_monitoring_tables(warehouse)
    quality.append_run_log(warehouse, read_run_log(spark, source_dir))
    return warehouse


def table_row_counts(spark, source_dir):
    """Appends the eleven table counts to a new warehouse's history; returns the appended rows."""
    apply_recommended_conf(spark)
    warehouse = _monitored_warehouse(spark, source_dir, "row-counts")
    star = build_star(warehouse, read_results(spark, source_dir))
    return quality.record_table_counts(warehouse, star)


def monitoring_run(spark, source_dir):
    """Runs monitoring over a star built from the source folder; returns the logged row."""
    apply_recommended_conf(spark)
    warehouse = _monitored_warehouse(spark, source_dir, "monitoring")
    star = build_star(warehouse, read_results(spark, source_dir))
    return jobs.monitoring_run(warehouse, star).run_log_row


def refresh_warehouse(spark, source_dir):
    """The scheduled refresh over the source folder's files, raw table and run log; returns the checks."""
    apply_recommended_conf(spark)
    warehouse = _monitored_warehouse(spark, source_dir, "refresh")
    jobs.create_raw_table(warehouse)
    warehouse.append(jobs.RAW_LAYER, jobs.RAW_TABLE, read_results(spark, source_dir))
    _, result = jobs.refresh_warehouse(warehouse, read_feed_lines(spark, source_dir))
    return result.report


def entry_medal_table(spark, source_dir):
    """The flagship query: the medal table of the star built from the source folder."""
    return analytics.medal_table(built_star(spark, source_dir))




# ---- incremental jobs --------------------------------------------------------------------------
def table_stream_path(source_dir: str, table: str) -> str:
    """A path pattern matching exactly one source table, usable as a file-stream source."""
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def _stream_paths(spark, purpose):
    warehouse = new_warehouse(spark, purpose)
    return warehouse, warehouse.root


def stream_staging(spark, source_dir):
    """Stages the source results incrementally; returns the staging table the stream wrote."""
    from podium.streaming import jobs as streams

    apply_recommended_conf(spark)
    warehouse, root = _stream_paths(spark, "stream-staging")
    query = streams.start_stream_staging(
        spark, table_stream_path(source_dir, "athlete_results"), f"{root}/staging", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return spark.read.schema(stage_schema()).parquet(f"{root}/staging")


def stage_schema():
    """The staging table's schema."""
    from podium.operators.staging import STAGING_SCHEMA

    return STAGING_SCHEMA


def stream_medal_table(spark, source_dir):
    """The counted medal table kept up to date by a stream over the source results."""
    from podium.streaming import jobs as streams

    apply_recommended_conf(spark)
    warehouse, root = _stream_paths(spark, "stream-medals")
    query = streams.start_stream_medal_table(
        spark, table_stream_path(source_dir, "athlete_results"), warehouse, f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return streams.read_stream_medal_table(warehouse)


def stream_load_counts(spark, source_dir):
    """Rows and loads per UTC day of load time, kept by a stream over the source results."""
    from podium.streaming import jobs as streams

    apply_recommended_conf(spark)
    warehouse, root = _stream_paths(spark, "stream-loads")
    query = streams.start_stream_load_counts(
        spark, table_stream_path(source_dir, "athlete_results"), warehouse, f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return streams.read_stream_load_counts(warehouse)


def load_once_ingest(spark, source_dir):
    """Ingests the delivered files through a checkpointed stream; returns the raw rows loaded."""
    from podium.streaming import jobs as streams

    apply_recommended_conf(spark)
    _, root = _stream_paths(spark, "load-once")
    query = streams.start_load_once_ingest(
        spark, table_stream_path(source_dir, "feed_lines"), f"{root}/raw", f"{root}/loaded_files", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return streams.read_ingested_raw(spark, f"{root}/raw", f"{root}/loaded_files")


def dim_athlete_upsert(spark, source_dir):
    """The athlete dimension kept current by merging each new batch of raw rows."""
    from podium.streaming import jobs as streams

    apply_recommended_conf(spark)
    _, root = _stream_paths(spark, "dim-upsert")
    query = streams.start_dim_athlete_upsert(
        spark, table_stream_path(source_dir, "athlete_results"), f"{root}/dim_athlete", f"{root}/merged_loads", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return streams.read_upserted_dim(spark, f"{root}/dim_athlete")

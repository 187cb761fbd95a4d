"""Staging: the raw feed cleaned and typed, one narrow pass with no shuffle.

Two variants exist.  ``model`` (the default) keeps ``-`` in the record-holder
and coach columns and fills NULL with ``No`` and ``No Coach``.  ``script``
turns a trimmed ``-`` into NULL and fills nothing.  All other rules are shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import clean
from podium.sources.feed import FEED_COLUMNS

TRIMMED_COLUMNS = (
    "athlete_name",
    "gender",
    "country_name",
    "sport",
    "event",
    "games_type",
    "host_city",
    "team_or_individual",
    "result_unit",
)
INTEGER_COLUMNS = (
    "age",
    "year",
    "total_olympics_attended",
    "total_medals_won",
    "gold_medals",
    "silver_medals",
    "bronze_medals",
    "country_total_gold",
    "country_total_medals",
    "country_first_participation",
    "country_best_rank",
)
DOUBLE_COLUMNS = ("result_value", "height_cm", "weight_kg")
DATE_COLUMNS = ("date_of_birth",)
PARSED_COLUMNS = INTEGER_COLUMNS + DOUBLE_COLUMNS + DATE_COLUMNS

MODEL = "model"
SCRIPT = "script"
RECORD_DEFAULT = "No"
COACH_DEFAULT = {MODEL: "No Coach", SCRIPT: "Unknown"}

STAGING_COLUMNS = FEED_COLUMNS + ("loaded_at",)


def staged_column(name: str, variant: str = MODEL):
    """The cleaning expression for one feed column."""
    c = F.col(name)
    if name == "athlete_id":
        return c
    if name in TRIMMED_COLUMNS:
        return clean.trim_spaces(c)
    if name == "nationality":
        return clean.country_code(c)
    if name in INTEGER_COLUMNS:
        return clean.parse_long(c)
    if name in DOUBLE_COLUMNS:
        return clean.parse_double(c)
    if name in DATE_COLUMNS:
        return clean.parse_date(c)
    if name == "medal":
        return clean.clean_medal(c)
    if name == "notes":
        return clean.clean_notes(c)
    if name in ("is_record_holder", "coach_name"):
        if variant == SCRIPT:
            return clean.trim_sentinel_to_null(c)
        return clean.trim_or_default(c, RECORD_DEFAULT if name == "is_record_holder" else COACH_DEFAULT[MODEL])
    raise KeyError(name)


def clean_rows(raw: DataFrame, variant: str = MODEL) -> DataFrame:
    """Cleans every raw row, without the athlete-id filter."""
    if variant not in (MODEL, SCRIPT):
        raise ValueError(f"unknown staging variant {variant!r}")
    return raw.select(*[staged_column(c, variant).alias(c) for c in FEED_COLUMNS], F.col("loaded_at"))


def stage(raw: DataFrame, variant: str = MODEL) -> DataFrame:
    """Staging: rows with an athlete id, cleaned; repeated rows kept.

    The filter is on the untouched ``athlete_id`` column, so Catalyst pushes it
    into the Parquet scan.
    """
    return clean_rows(raw.where(F.col("athlete_id").isNotNull()), variant)


def _rows_per_load(raw: DataFrame) -> DataFrame:
    """Rows counted per (feed content, load).

    Rows are dealt by content alone, which also serves the search for each content's
    earliest load: the wide rows are shuffled once for both.
    """
    return raw.repartition(*FEED_COLUMNS).groupBy(*FEED_COLUMNS, "loaded_at").agg(F.count(F.lit(1)).alias("_n"))


def _with_first_load(per_load: DataFrame) -> DataFrame:
    """Adds the earliest load holding each content: a window over at most one row per load."""
    return per_load.withColumn("_first", F.min("loaded_at").over(Window.partitionBy(*FEED_COLUMNS)))


def stage_load_once(raw: DataFrame, variant: str = MODEL) -> DataFrame:
    """Staging without the copies that a later load repeats (stg_load_once).

    A raw row is kept when no row with an earlier ``loaded_at`` has the same
    30 feed values; copies inside the earliest load are kept.  The raw table
    is never joined: rows are counted per (content, load), each content keeps
    its earliest load, and the counted copies are cleaned once and then
    re-expanded in bounded chunks.
    """
    from podium.operators.replicate import replicate

    per_load = _with_first_load(_rows_per_load(raw.where(F.col("athlete_id").isNotNull())))
    kept = per_load.where(F.col("loaded_at") == F.col("_first")).drop("_first")
    staged = kept.select(*[staged_column(c, variant).alias(c) for c in FEED_COLUMNS], "loaded_at", "_n")
    return replicate(staged, "_n")


def repeated_load_report(raw: DataFrame) -> DataFrame:
    """Per load: its rows and how many repeat content loaded earlier.

    Rows are first counted per (content, load); the earliest load per content is
    a window over those few rows per content.
    """
    marked = _with_first_load(_rows_per_load(raw))
    return (
        marked.groupBy("loaded_at")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("loaded_at") > F.col("_first"), F.col("_n"))), F.lit(0))
            .cast("bigint")
            .alias("repeated_rows"),
        )
        .orderBy(F.col("loaded_at").asc_nulls_last())
    )


def load_profile(raw: DataFrame) -> DataFrame:
    """Per load and column: missing values, distinct values, and those no earlier load had.

    Values are counted per load before anything is compared, so each task sends a common
    value once.  Text is compared exactly as delivered.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FEED_COLUMNS]))
    counted = raw.select("loaded_at", values.alias("v")).groupBy("loaded_at", "v.column_name", "v.value").agg(
        F.count(F.lit(1)).alias("n")
    )
    first = F.min("loaded_at").over(Window.partitionBy("column_name", "value"))
    present = F.col("value").isNotNull()
    new = present & (F.col("loaded_at") == F.col("first_load"))
    return (
        counted.withColumn("first_load", first)
        .groupBy("loaded_at", "column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("missing"),
            F.count_if(present).alias("distinct_values"),
            F.count_if(new).alias("new_values"),
            F.coalesce(F.sum(F.when(new, F.col("n"))), F.lit(0)).alias("new_value_rows"),
        )
    )


def cast_failure_report(raw: DataFrame) -> DataFrame:
    """Per parsed column: raw values present, and those that staging turns into NULL.

    One aggregate pass over the rows with an athlete id; the 15 pairs of counts
    are then unpivoted into rows.
    """
    rows = raw.where(F.col("athlete_id").isNotNull())
    aggs = []
    for c in PARSED_COLUMNS:
        present = F.col(c).isNotNull()
        aggs.append(F.count_if(present).alias(f"{c}__present"))
        aggs.append(F.count_if(present & staged_column(c).isNull()).alias(f"{c}__failed"))
    totals = rows.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__present").cast("bigint").alias("present"),
                F.col(f"{c}__failed").cast("bigint").alias("failed"),
            )
            for c in PARSED_COLUMNS
        ]
    )
    return totals.select(F.inline(pairs))


# ---- reference SQL (DuckDB) --------------------------------------------------------
# Independent statements of what staging returns, over a view named
# ``athlete_results``; the tests compare the DataFrame plans with them.
def _sql_trim(c: str) -> str:
    return f"trim({c}, ' ')"


def _sql_long(c: str) -> str:
    t = _sql_trim(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '{clean.DECIMAL_PATTERN[1:-2]}') "
        f"THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(38,0)) AS BIGINT) END"
    )


def _sql_double(c: str) -> str:
    t = _sql_trim(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '{clean.DECIMAL_PATTERN[1:-2]}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), 'nan') THEN 'nan'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '[+]?inf') THEN 'inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '-inf') THEN '-inf'::DOUBLE END"
    )


def _sql_date(c: str) -> str:
    t = _sql_trim(c)
    return f"CASE WHEN regexp_full_match({t}, '{clean.ISO_DATE_PATTERN[1:-2]}') THEN TRY_CAST({t} AS DATE) END"


def _sql_column(c: str, variant: str) -> str:
    if c == "athlete_id":
        return c
    if c in TRIMMED_COLUMNS:
        return _sql_trim(c)
    if c == "nationality":
        return f"upper({_sql_trim(c)})"
    if c in INTEGER_COLUMNS:
        return _sql_long(c)
    if c in DOUBLE_COLUMNS:
        return _sql_double(c)
    if c in DATE_COLUMNS:
        return _sql_date(c)
    if c == "medal":
        u = f"upper({_sql_trim(c)})"
        return f"CASE WHEN {u} = 'GOLD' THEN 'Gold' WHEN {u} = 'SILVER' THEN 'Silver' WHEN {u} = 'BRONZE' THEN 'Bronze' ELSE 'No Medal' END"
    if c == "notes":
        return f"CASE WHEN {_sql_trim(c)} = '-' THEN 'No Notes' ELSE {_sql_trim(c)} END"
    if variant == SCRIPT:
        return f"nullif({_sql_trim(c)}, '-')"
    default = RECORD_DEFAULT if c == "is_record_holder" else COACH_DEFAULT[MODEL]
    return f"coalesce({_sql_trim(c)}, '{default}')"


def _staging_sql(variant: str, source: str = "athlete_results") -> str:
    cols = ",\n  ".join(f"{_sql_column(c, variant)} AS {c}" for c in FEED_COLUMNS)
    return f"SELECT\n  {cols},\n  loaded_at\nFROM {source}\nWHERE athlete_id IS NOT NULL"


STAGING_SQL = _staging_sql(MODEL)
SCRIPT_STAGING_SQL = _staging_sql(SCRIPT)

_CONTENT = ", ".join(FEED_COLUMNS)
_CONTENT_EQUAL = " AND ".join(f"r.{c} IS NOT DISTINCT FROM f.{c}" for c in FEED_COLUMNS)

STAGE_LOAD_ONCE_SQL = _staging_sql(
    MODEL,
    source=(
        "(SELECT r.* FROM athlete_results r JOIN "
        f"(SELECT {_CONTENT}, min(loaded_at) AS first_loaded_at FROM athlete_results "
        f"WHERE athlete_id IS NOT NULL GROUP BY ALL) f ON {_CONTENT_EQUAL} "
        "AND r.loaded_at = f.first_loaded_at)"
    ),
)

REPEATED_LOAD_REPORT_SQL = f"""
SELECT r.loaded_at,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE r.loaded_at > f.first_loaded_at)::BIGINT AS repeated_rows
FROM athlete_results r
JOIN (SELECT {_CONTENT}, min(loaded_at) AS first_loaded_at FROM athlete_results GROUP BY ALL) f
  ON {_CONTENT_EQUAL}
GROUP BY r.loaded_at
ORDER BY r.loaded_at
"""

_STAGED_BY_COLUMN = {c: _sql_column(c, MODEL) for c in PARSED_COLUMNS}
CAST_FAILURE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS present, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_STAGED_BY_COLUMN[c]}) IS NULL)::BIGINT AS failed "
    "FROM athlete_results WHERE athlete_id IS NOT NULL"
    for c in PARSED_COLUMNS
)


def _staging_schema():
    from pyspark.sql import types as T

    fields = []
    for c in STAGING_COLUMNS:
        if c in INTEGER_COLUMNS:
            t = T.LongType()
        elif c in DOUBLE_COLUMNS:
            t = T.DoubleType()
        elif c in DATE_COLUMNS:
            t = T.DateType()
        elif c == "loaded_at":
            t = T.TimestampType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t, True))
    return T.StructType(fields)


STAGING_SCHEMA = _staging_schema()

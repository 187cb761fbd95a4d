"""The results feed: its columns, CSV reading and the raw layer's schema.

The feed has 30 text columns.  The raw layer stores them exactly as
delivered, plus the time of the load (``loaded_at``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 30 columns of the results feed, in their delivered order.
FEED_COLUMNS = (
    "athlete_id",
    "athlete_name",
    "gender",
    "age",
    "date_of_birth",
    "nationality",
    "country_name",
    "sport",
    "event",
    "games_type",
    "year",
    "host_city",
    "team_or_individual",
    "medal",
    "result_value",
    "result_unit",
    "total_olympics_attended",
    "total_medals_won",
    "gold_medals",
    "silver_medals",
    "bronze_medals",
    "country_total_gold",
    "country_total_medals",
    "country_first_participation",
    "country_best_rank",
    "is_record_holder",
    "coach_name",
    "height_cm",
    "weight_kg",
    "notes",
)

# Field texts that stand for a missing value: the default missing-value list of
# pandas' CSV reader, which the feed's producers rely on.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Longest value, in characters, a raw column holds.
MAX_VALUE_LENGTH = 500

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType(), True)]
)


def missing_to_null(c: Column) -> Column:
    """NULL for a missing-value token; any other text unchanged, spaces and case included."""
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)


def read_feed_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Reads delivered CSV files as text columns named by their header.

    No schema is applied and nothing is inferred, so every value stays text as
    written.  A doubled quote inside a quoted field stands for one quote.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("enforceSchema", False)
        .csv(path)
    )


def conform_feed(df: DataFrame) -> DataFrame:
    """Picks the 30 feed columns by name.

    An absent column or a missing-value token becomes NULL; other columns
    are dropped.
    """
    present = set(df.columns)
    cols = []
    for c in FEED_COLUMNS:
        if c in present:
            cols.append(missing_to_null(F.col(c).cast("string")).alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return df.select(*cols)


def longest_value(df: DataFrame) -> Column:
    """An aggregate: the longest value, in characters, over the feed columns of ``df``."""
    return F.max(F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in FEED_COLUMNS]))

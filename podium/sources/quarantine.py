"""Loading the good lines of delivered files and setting the bad ones aside.

Unlike a plain load, which rejects a file with one bad line, this one judges every
line on its own.  Lines are parsed once; the judged rows are written to the shared
checkpoint folder and feed both the raw table and the quarantine table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.session import materialize
from podium.sources.feed import FEED_COLUMNS, MAX_VALUE_LENGTH, missing_to_null
from podium.sources.feed_lines import TOO_MANY_FIELDS, VALUE_TOO_LONG, load_times, parsed_lines, split_fields
from podium.sources.warehouse import Warehouse

QUARANTINE_LAYER, QUARANTINE_TABLE = "raw", "quarantined_lines"
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("bad_line", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its 30 feed columns, or with the reason why it is bad.

    A line is bad when it has more fields than its file's header or a field of more
    than 500 characters.  A file without a header has no columns, so its lines are bad.
    """
    first = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.max("line").alias("_first"))
    header = split_fields(F.col("_first"))
    places = [F.array_position(header, F.lit(c)).cast("int").alias(f"_pos_{c}") for c in FEED_COLUMNS]
    headers = first.select("file_name", F.size(header).alias("_width"), *places)
    data = parsed_lines(lines.where(F.col("line_no") > 1)).join(headers, "file_name", "left")
    reason = F.when(F.size("fields") > F.coalesce("_width", F.lit(0)), TOO_MANY_FIELDS).when(
        F.exists("fields", lambda f: F.length(f) > MAX_VALUE_LENGTH), VALUE_TOO_LONG
    )
    judged = data.withColumn("reason", reason)
    good = F.col("reason").isNull()
    values = [
        missing_to_null(F.when(good & (F.col(f"_pos_{c}") > 0), F.try_element_at("fields", F.col(f"_pos_{c}")))).alias(c)
        for c in FEED_COLUMNS
    ]
    return judged.select("file_name", "line_no", "reason", F.when(~good, F.col("line")).alias("bad_line"), *values)


def ingest_with_quarantine(
    warehouse: Warehouse, lines: DataFrame, loaded_at: dt.datetime, raw_layer: str, raw_table: str
) -> DataFrame:
    """Appends good lines to the raw table, one load per file, and bad ones to the quarantine table.

    Returns all judged lines.
    """
    judged = materialize(judge_lines(lines), "judged-lines")
    good, bad = judged.where("reason IS NULL"), judged.where("reason IS NOT NULL")
    files = good.select("file_name").distinct().withColumn("accepted", F.lit(True))
    times = materialize(load_times(files, loaded_at), "load-times")
    warehouse.append(raw_layer, raw_table, good.join(times, "file_name").select(*FEED_COLUMNS, "loaded_at"))
    aside = bad.select("file_name", "line_no", "reason", "bad_line", F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
    warehouse.create_if_absent(QUARANTINE_LAYER, QUARANTINE_TABLE, QUARANTINE_SCHEMA)
    warehouse.append(QUARANTINE_LAYER, QUARANTINE_TABLE, aside)
    return judged

"""Incremental jobs on Structured Streaming.

Each job reads an append-only table as a file stream and keeps its progress
in a checkpoint folder, so a stopped job resumes where it left off and no
input file is processed twice.  Sinks are exactly-once:

* staged rows go to a Parquet file sink, which commits each micro-batch once;
* running aggregates keep their state in the checkpoint and publish the full
  table after every micro-batch as a new version of a replaced table;
* merges (file ingestion, the athlete dimension) write each micro-batch into
  its own partition with dynamic overwrite, so a micro-batch replayed after a
  failure replaces its own earlier output instead of adding to it.

The partition is named by the stream's own id and the batch number, so a stream that
starts anew with another checkpoint adds to what earlier ones stored and consults it.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podium.functions.clean import is_medal
from podium.functions.keys import md5_key
from podium.functions.ordering import asc, desc
from podium.operators.staging import stage
from podium.sources.feed import FEED_COLUMNS, RAW_SCHEMA
from podium.sources.feed_lines import raw_rows_from_lines
from podium.sources.warehouse import Warehouse

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
BATCH_COLUMN = "_micro_batch"
PROFILE_COLUMNS = ("athlete_id", "athlete_name", "gender", "date_of_birth", "is_record_holder")


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only Parquet table (folder or glob) as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that repeats only when the same stream replays it."""
    stream = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    return f"{stream}-{batch_id}"


def _overwrite_batch(df: DataFrame, path: str, batch: str) -> None:
    """Writes ``df`` as one micro-batch's partition, replacing an earlier attempt."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.withColumn(BATCH_COLUMN, F.lit(batch)).write.partitionBy(BATCH_COLUMN).mode(
            "overwrite"
        ).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _other_batches(spark: SparkSession, path: str, schema: T.StructType, batch: str) -> DataFrame:
    """Rows stored by any other micro-batch (empty before the first write)."""
    full = T.StructType([*schema, T.StructField(BATCH_COLUMN, T.StringType(), True)])
    try:
        return spark.read.schema(full).parquet(path).where(F.col(BATCH_COLUMN) != batch)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


# ---- staging ------------------------------------------------------------------------
def start_stream_staging(
    spark: SparkSession, raw_path: str, staging_path: str, checkpoint: str, once: bool = True, max_files_per_trigger=None
) -> StreamingQuery:
    """Cleans each new raw row once and appends it to the staging table."""
    staged = stage(read_stream(spark, raw_path, RAW_SCHEMA, max_files_per_trigger))
    writer = staged.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", staging_path)
    return _run(writer.outputMode("append"), once)


# ---- running aggregates -------------------------------------------------------------
def start_stream_medal_table(
    spark: SparkSession, raw_path: str, warehouse: Warehouse, checkpoint: str, once: bool = True, max_files_per_trigger=None
) -> StreamingQuery:
    """Keeps the counted medal table per country code, republished after each micro-batch."""
    staged = stage(read_stream(spark, raw_path, RAW_SCHEMA, max_files_per_trigger))
    counts = (
        staged.where(F.col("nationality").isNotNull() & is_medal("medal"))
        .groupBy(F.col("nationality").alias("country_code"))
        .agg(
            F.count_if(F.col("medal") == "Gold").cast("bigint").alias("gold"),
            F.count_if(F.col("medal") == "Silver").cast("bigint").alias("silver"),
            F.count_if(F.col("medal") == "Bronze").cast("bigint").alias("bronze"),
        )
        .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace("streaming", "medal_table", batch)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, once)


def read_stream_medal_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("streaming", "medal_table").orderBy(
        desc("gold"), desc("silver"), desc("bronze"), asc("country_code")
    )


def start_stream_load_counts(
    spark: SparkSession, raw_path: str, warehouse: Warehouse, checkpoint: str, once: bool = True, max_files_per_trigger=None
) -> StreamingQuery:
    """Keeps rows and loads per UTC day of ``loaded_at``; late loads count in their own day.

    The streaming state holds one count per load time (no watermark, so
    nothing is dropped for arriving late); each micro-batch folds those into
    one row per day.
    """
    raw = read_stream(spark, raw_path, RAW_SCHEMA, max_files_per_trigger)
    per_load = raw.groupBy(F.to_date("loaded_at").alias("day"), "loaded_at").agg(
        F.count(F.lit(1)).alias("rows")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_day = batch.groupBy("day").agg(
            F.count(F.lit(1)).cast("bigint").alias("loads"), F.sum("rows").cast("bigint").alias("rows")
        )
        warehouse.replace("streaming", "load_counts", per_day)

    writer = per_load.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, once)


def read_stream_load_counts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("streaming", "load_counts").orderBy(asc("day"))


# ---- merges ---------------------------------------------------------------------------
def start_load_once_ingest(
    spark: SparkSession,
    lines_path: str,
    raw_path: str,
    ledger_path: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_trigger=None,
    clock=None,
) -> StreamingQuery:
    """Loads each delivered file name at most once, across reruns and restarts.

    The ledger of loaded names is a table written after the raw rows, one
    partition per micro-batch; a file name that another micro-batch has entered is
    skipped, and a replayed micro-batch overwrites its own partitions.  Raw rows count
    once the ledger names their micro-batch, so those of a stop in between are never read.

    A file may arrive in parts.  While its first lines are missing, or there is a gap,
    its lines wait in a table beside the ledger, and it is judged again when more
    arrive.  If lines arrive beyond the end of a loaded file, the stream stops with an
    error, since part of that file is missing.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    lines = read_stream(spark, lines_path, LINES_SCHEMA, max_files_per_trigger)
    ledger_schema = T.StructType(
        [T.StructField("file_name", T.StringType(), True), T.StructField("lines", T.LongType(), True)]
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        name = _batch_name(spark, checkpoint, batch_id)
        seen = _other_batches(spark, ledger_path, ledger_schema, name).select("file_name", "lines")
        waiting_path, place = f"{ledger_path.rstrip('/')}-waiting", ["file_name", "line_no"]
        waiting = _other_batches(spark, waiting_path, LINES_SCHEMA, name).select(batch.columns)
        waiting = waiting.join(batch.select("file_name").distinct(), "file_name", "left_semi").dropDuplicates(place)
        lines = batch.unionByName(waiting.join(batch.select(place), place, "left_anti"))
        files = lines.groupBy("file_name").agg(
            F.max("line_no").alias("last"), F.count_distinct("line_no").alias("present")
        )
        longer = files.join(seen, "file_name").where("last > lines").select("file_name").first()
        if longer is not None:
            raise ValueError(f"{longer[0]} was loaded before all of its lines had arrived")
        whole = files.where("last = present").join(seen, "file_name", "left_anti")
        fresh = lines.join(whole.select("file_name"), "file_name", "left_semi")
        held = files.where("last <> present").join(seen, "file_name", "left_anti")
        _overwrite_batch(batch.join(held.select("file_name"), "file_name", "left_semi"), waiting_path, name)
        _overwrite_batch(raw_rows_from_lines(fresh, clock()), raw_path, name)
        _overwrite_batch(whole.select("file_name", F.col("last").alias("lines")), ledger_path, name)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return _run(writer, once)


def read_ingested_raw(spark: SparkSession, raw_path: str, ledger_path: str) -> DataFrame:
    """The raw rows of all micro-batches that the ledger of loaded files names."""
    full = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField(BATCH_COLUMN, T.StringType(), True)])
    finished = spark.read.schema(f"file_name string, {BATCH_COLUMN} string").parquet(ledger_path).select(BATCH_COLUMN)
    raw = spark.read.schema(full).parquet(raw_path)
    return raw.join(finished.distinct(), BATCH_COLUMN, "left_semi").select(*FEED_COLUMNS, "loaded_at")


def start_dim_athlete_upsert(
    spark: SparkSession,
    raw_path: str,
    dim_path: str,
    loads_path: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_trigger=None,
) -> StreamingQuery:
    """Merges the athlete profiles of newly arrived raw rows into the athlete dimension.

    Only tuples the dimension does not yet hold (NULLs equal) are inserted;
    existing rows are never changed.  The loads merged by each micro-batch are
    recorded beside the dimension.
    """
    raw = read_stream(spark, raw_path, RAW_SCHEMA, max_files_per_trigger)
    dim_schema = T.StructType(
        [T.StructField("athlete_sk", T.StringType(), True)]
        + [
            T.StructField(c, T.DateType() if c == "date_of_birth" else T.StringType(), True)
            for c in PROFILE_COLUMNS
        ]
    )
    loads_schema = T.StructType([T.StructField("loaded_at", T.TimestampType(), True)])

    def merge(batch: DataFrame, batch_id: int) -> None:
        profiles = stage(batch).select(*PROFILE_COLUMNS).distinct()
        name = _batch_name(spark, checkpoint, batch_id)
        existing = _other_batches(spark, dim_path, dim_schema, name).select(*PROFILE_COLUMNS)
        cond = None
        for c in PROFILE_COLUMNS:
            e = profiles[c].eqNullSafe(existing[c])
            cond = e if cond is None else cond & e
        new = profiles.join(existing, cond, "left_anti")
        _overwrite_batch(new.select(md5_key("athlete_id").alias("athlete_sk"), *PROFILE_COLUMNS), dim_path, name)
        _overwrite_batch(batch.select("loaded_at").distinct(), loads_path, name)

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, once)


def read_upserted_dim(spark: SparkSession, dim_path: str) -> DataFrame:
    full = T.StructType(
        [T.StructField("athlete_sk", T.StringType(), True)]
        + [
            T.StructField(c, T.DateType() if c == "date_of_birth" else T.StringType(), True)
            for c in PROFILE_COLUMNS
        ]
        + [T.StructField(BATCH_COLUMN, T.StringType(), True)]
    )
    return spark.read.schema(full).parquet(dim_path).select("athlete_sk", *PROFILE_COLUMNS)


# ---- reference SQL (DuckDB) --------------------------------------------------------
# What the streamed load counts equal once the whole raw table has been read.
LOAD_COUNTS_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day,
       count(DISTINCT loaded_at)::BIGINT AS loads,
       count(*)::BIGINT AS rows
FROM athlete_results
GROUP BY 1
ORDER BY 1"""

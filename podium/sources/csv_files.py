"""Reading a folder of delivered CSV files whose headers may differ.

Spark's own CSV reader binds all files of a folder by one header.  Here each file is
bound by its own: files are read as lines, so that large ones are split over tasks,
and the first line of each is its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import materialize
from podium.sources.feed import FEED_COLUMNS
from podium.sources.feed_lines import TOO_MANY_FIELDS, feed_rows, file_summaries


def read_lines(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """The lines of all files in a folder: file_name, line_no (1 for a header, else 2) and line.

    Files are told apart by their names, or by the partition column ``name_column``
    of a folder that holds one file per partition.
    """
    schema = "value string" + f", {name_column} string" * bool(name_column)
    text = spark.read.schema(schema).option("lineSep", "\n").text(path)
    # Positions must not change between uses, so the numbered lines are written once.
    numbered = materialize(
        text.select(
            F.col(name_column or "_metadata.file_name").alias("file_name"),
            F.monotonically_increasing_id().alias("place"),
            (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        ),
        "csv-lines",
    )
    headers = numbered.where("in_first_block").groupBy("file_name").agg(F.min("place").alias("header"))
    line_no = F.when(F.col("place") == F.col("header"), 1).otherwise(2)
    return numbered.join(headers, "file_name").select("file_name", line_no.cast("long").alias("line_no"), "line")


def scan_csv_files(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """One row per data line of all readable files: file_name and the 30 feed columns as text.

    Blank lines give no rows.  A file with a line of more fields than its header
    cannot be read and gives no rows; the others are not affected.
    """
    lines = read_lines(spark, path, name_column).where((F.col("line_no") == 1) | ~F.col("line").rlike(r"^[ \t]*\z"))
    files = file_summaries(lines)
    readable = F.col("reason").isNull() | (F.col("reason") != TOO_MANY_FIELDS)
    return feed_rows(lines, files.withColumn("accepted", readable)).select("file_name", *FEED_COLUMNS)

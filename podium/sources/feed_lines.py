"""Delivered CSV files held as a table of lines: auditing and loading them.

The input has one row per physical line: ``file_name``, ``line_no`` (1-based;
line 1 is the header) and ``line``.  Fields are split on commas outside double
quotes and a doubled quote inside a quoted field stands for one quote.  All
parsing runs as JVM-side expressions: a linear regular expression lists the
fields of a line, and a higher-order ``transform`` unquotes them.

A file is one load.  It is rejected whole when a data line has more fields
than its header or any field is longer than 500 characters.  Per-file facts
(header positions, widths, acceptance) are gathered with one partially
aggregated pass, then joined back to the lines on ``file_name``: that per-file
table has one small row per file, so it is far smaller than the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.ordering import asc
from podium.operators.numbering import number_rows
from podium.session import materialize
from podium.sources.feed import FEED_COLUMNS, MAX_VALUE_LENGTH, missing_to_null

# One field after its separating comma: runs without commas or quotes, and quoted
# runs in which commas count as text.  The line is prefixed with a comma, so every
# field, the first and empty ones included, has one and every match is non-empty.
# Possessive repeats never go back, so a field may have any length.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'
# The opening quoted part of a field (doubled quotes allowed) and what follows it.
QUOTED_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"?([\s\S]*+)'

TOO_MANY_FIELDS = "too_many_fields"
VALUE_TOO_LONG = "value_too_long"


def split_fields(line: Column) -> Column:
    """The unquoted fields of one CSV line, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.replace(F.regexp_extract(f, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
        rest = F.regexp_extract(f, QUOTED_PATTERN, 2)
        return F.when(f.startswith('"'), F.concat(inner, rest)).otherwise(f)

    return F.transform(raw, unquote)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their field arrays: ``file_name, line_no, line, fields``."""
    return lines.select("file_name", "line_no", "line", split_fields(F.col("line")).alias("fields"))


def file_summaries(lines: DataFrame) -> DataFrame:
    """One row per file: header fields, data rows, widths and whether a load accepts it.

    Columns: ``file_name, header, data_rows, header_columns, accepted, reason``.
    Every aggregate is hash-based with map-side partial aggregation: the
    header text is kept with ``collect_set`` (one element per file), and only
    that one text per file is split after the aggregation.
    """
    parsed = parsed_lines(lines)
    width = F.size("fields")
    longest = F.aggregate(F.col("fields"), F.lit(0), lambda acc, f: F.greatest(acc, F.length(f)))
    per_file = parsed.groupBy("file_name").agg(
        F.array_max(F.collect_set(F.when(F.col("line_no") == 1, F.col("line")))).alias("_header_line"),
        F.count_if(F.col("line_no") > 1).cast("bigint").alias("data_rows"),
        F.max(F.when(F.col("line_no") > 1, width)).alias("_widest"),
        F.max(longest).alias("_longest"),
    )
    header = F.when(F.col("_header_line").isNotNull(), split_fields(F.col("_header_line")))
    per_file = per_file.withColumn("header", header)
    header_columns = F.coalesce(F.size("header"), F.lit(0)).cast("bigint")
    too_wide = F.coalesce(F.col("_widest") > header_columns, F.lit(False))
    too_long = F.coalesce(F.col("_longest") > MAX_VALUE_LENGTH, F.lit(False))
    reason = F.when(too_wide, F.lit(TOO_MANY_FIELDS)).when(too_long, F.lit(VALUE_TOO_LONG))
    return per_file.select(
        "file_name",
        "header",
        "data_rows",
        header_columns.alias("header_columns"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def audit_feed_files(lines: DataFrame) -> DataFrame:
    """Per delivered file: data rows, header width, and acceptance with a reason."""
    return file_summaries(lines).select("file_name", "data_rows", "header_columns", "accepted", "reason")


def feed_rows(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The data lines of accepted files bound to the 30 feed columns by header name.

    A column the header lacks, or a missing trailing field, is NULL; a
    missing-value token becomes NULL; other text is kept exactly.  Returns the
    30 feed columns plus ``file_name``, and ``loaded_at`` if ``files`` has it.
    """
    files = files if files is not None else file_summaries(lines)
    extra = ["loaded_at"] if "loaded_at" in files.columns else []
    positions = files.where("accepted").select(
        "file_name",
        *extra,
        *[F.array_position(F.col("header"), F.lit(c)).cast("int").alias(f"_pos_{c}") for c in FEED_COLUMNS],
    )
    data = parsed_lines(lines.where(F.col("line_no") > 1))
    bound = data.join(positions, "file_name", "inner")

    def field(c: str) -> Column:
        pos = F.col(f"_pos_{c}")
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        return missing_to_null(value).alias(c)

    return bound.select(*[field(c) for c in FEED_COLUMNS], "file_name", *extra)


def load_times(files: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """A distinct load time per accepted file: ``loaded_at`` plus the file's rank in microseconds.

    Files are ranked by name with the distributed gapless numbering, so no
    single task sees every file.
    """
    accepted = files.where("accepted").select("file_name")
    ranked = number_rows(accepted, [asc("file_name")], "_file_rank")
    base = F.lit(loaded_at).cast("timestamp")
    return ranked.select(
        "file_name",
        F.timestamp_micros(F.unix_micros(base) + F.col("_file_rank") - F.lit(1)).alias("loaded_at"),
    )


def load_plan(lines: DataFrame, loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The rows a load of these delivered files appends, and the load time of each accepted file.

    The per-file summary (one small row per file) is written once to the
    shared checkpoint folder, so the lines are scanned twice in all: once for
    the summary and once for the rows.
    """
    files = materialize(file_summaries(lines), "feed-files")
    times = load_times(files, loaded_at)
    rows = feed_rows(lines, files.join(times, "file_name")).select(*FEED_COLUMNS, "loaded_at")
    return rows, times


def raw_rows_from_lines(lines: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The raw-table rows a load of these delivered files appends: 30 texts and ``loaded_at``."""
    return load_plan(lines, loaded_at)[0]

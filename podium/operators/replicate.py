"""Rows repeated a counted number of times, without one huge row or task.

``explode(sequence(1, n))`` makes every copy in the task that holds the row, which
breaks when a single row stands for a large share of a table.  Only such rows are
treated apart: they become ceil(n / chunk) chunk rows, which are spread over the
cluster before each becomes at most ``chunk`` copies.  All other rows are repeated
where they are, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 10_000


def in_chunks(df: DataFrame, count_column: str, chunk: int = CHUNK) -> DataFrame:
    """Splits rows that stand for more than ``chunk`` equal ones; ``_chunk`` numbers the parts of a row."""
    n = F.col(count_column).cast("bigint")
    parts = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))
    split = df.where(n > 0).select("*", F.explode(parts).alias("_chunk"))
    return split.withColumn(count_column, F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk))


def replicate_in_order(df: DataFrame, order: Sequence[Column], count_column: str) -> DataFrame:
    """As ``replicate``, sorted by ``order``: rows are sorted while they are few and repeated where they then are."""
    columns = [c for c in df.columns if c != count_column]
    # The chunk comes last in the order, so that many copies of one row can be sorted by several tasks.
    ordered = in_chunks(df, count_column).orderBy(*order, F.col("_chunk").asc())
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(count_column)))
    return ordered.select(*columns, copies.alias("_copy")).drop("_copy")


def replicate(df: DataFrame, count_column: str, chunk: int = CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``count_column`` times; the count column is dropped."""
    columns = [c for c in df.columns if c != count_column]
    n = F.col(count_column).cast("bigint")

    def repeat(rows: DataFrame, times: Column) -> DataFrame:
        return rows.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), times)).alias("_copy")).drop("_copy")

    chunks = df.where(n > chunk).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))).alias("_chunk")
    )
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)
    return repeat(df.where(n.between(1, chunk)), n).unionByName(repeat(chunks.repartition("_chunk"), size))

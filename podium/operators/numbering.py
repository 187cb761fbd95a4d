"""Gapless global row numbers without funnelling a table through one task.

``row_number()`` over a window with no partition moves every row into one
partition.  Here the rows are range-partitioned and sorted by the requested
order instead, so every task sorts one slice:

1. A per-row salt is appended as the last sort key.  Rows tied on every
   requested key are identical, so the salt changes no result; it only lets
   the range partitioner split a block of identical rows (one hot key holding a
   large share of the table) over several tasks.
2. After the sort each row gets its position inside its partition from
   ``monotonically_increasing_id`` (partition index in the upper bits).
3. The sorted rows are written once to the shared checkpoint folder.  Both the
   per-partition counts and the final numbers are read from that written copy,
   so a lost executor cannot make the two passes disagree.
4. Per-partition counts (one row per partition, a number bounded by the
   shuffle partition count) give each partition's offset; the offsets are
   broadcast and added to the in-partition position.

Rows that stand for several equal ones are sorted and written once, with their
count.  ``number_runs`` leaves them so, each with the number of its first copy;
``repeat_runs`` gives every copy its own row and number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.replicate import in_chunks
from podium.session import scratch_path

_SALT = "_podium_salt"
_POS = "_podium_pos"
_PART = "_podium_part"
_OFFSET = "_podium_offset"
_IN_PART_MASK = (1 << 33) - 1
#: Bits of a position inside a block; the copies before a row are summed block by block.
_BLOCK_BITS = 16


def _written_in_order(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` sorted and written once, each row with its position."""
    ordered = (
        df.withColumn(_SALT, F.monotonically_increasing_id())
        .orderBy(*order, F.col(_SALT).asc())
        .withColumn(_POS, F.monotonically_increasing_id())
        .drop(_SALT)
    )
    path = scratch_path(df.sparkSession, f"number-{name}")
    ordered.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_offsets(written: DataFrame, part: Column, size: Column) -> DataFrame:
    """Adds to each row the total size of all parts before its own."""
    counts = written.groupBy(part.alias(_PART)).agg(size.alias("_n"))
    # One row per part: a window over it is small by construction.
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    return written.withColumn(_PART, part).join(F.broadcast(offsets), _PART, "inner")


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Returns ``df`` with a first column ``name`` numbering the rows 1..N in ``order``."""
    columns = df.columns
    written = _written_in_order(df, order, name)
    numbered = _with_offsets(written, F.shiftright(F.col(_POS), 33), F.count(F.lit(1)))
    number = (F.col(_OFFSET) + F.col(_POS).bitwiseAND(F.lit(_IN_PART_MASK)) + F.lit(1)).cast("bigint")
    return numbered.select(number.alias(name), *columns)


def number_runs(df: DataFrame, order: Sequence[Column], name: str, copies: str) -> DataFrame:
    """Each row once, with the number ``name`` of the first of its ``copies``; the others follow it.

    A row with very many copies is split before, so that no task has to make all of them.
    """
    columns = [c for c in df.columns if c != copies]
    written = _written_in_order(in_chunks(df, copies).drop("_chunk"), order, name)

    blocks = _with_offsets(written, F.shiftright(F.col(_POS), _BLOCK_BITS), F.sum(copies))
    before = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col(_OFFSET) + F.coalesce(F.sum(copies).over(before), F.lit(0)) + 1
    return blocks.select(first.cast("bigint").alias(name), *columns, copies)


def repeat_runs(runs: DataFrame, name: str, copies: str) -> DataFrame:
    """Every copy of the rows of ``number_runs``, with its own number; the column ``copies`` is dropped."""
    numbers = F.explode(F.sequence(F.col(name), F.col(name) + F.col(copies) - 1)).alias("_number")
    columns = [c for c in runs.columns if c not in (name, copies)]
    return runs.select(numbers, *columns).withColumnRenamed("_number", name)


def number_copies(df: DataFrame, order: Sequence[Column], name: str, copies: str) -> DataFrame:
    """As ``number_rows`` after repeating each row ``copies`` times; the column ``copies`` is dropped."""
    return repeat_runs(number_runs(df, order, name, copies), name, copies)

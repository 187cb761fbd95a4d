"""Lookup joins from a large table to a dimension.

No join is hinted: adaptive execution knows the real size of both sides at run
time, broadcasts a small dimension, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(left: DataFrame, dim: DataFrame, on: Sequence[str] | Column, how: str = "left") -> DataFrame:
    """Joins ``left`` to ``dim``; NULL keys never match.

    ``on`` is a list of column names present on both sides (equality, not
    null-safe) or a join condition.
    """
    return left.join(dim, on if isinstance(on, Column) else list(on), how)


def lookup_repeated(left: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Inner-joins ``left`` to small dimensions, given by their key column, whose keys may repeat.

    A dimension's rows are gathered per key, so every row of ``left`` is looked up once in each
    dimension.  Only then are the matches unfolded, the last dimension's fastest.
    """
    for key, dim in dims.items():
        matches = F.collect_list(F.struct(*[c for c in dim.columns if c != key])).alias(f"_{key}")
        left = left.join(dim.where(F.col(key).isNotNull()).groupBy(key).agg(matches), key)
    for key in dims:
        left = left.select("*", F.inline(f"_{key}")).drop(f"_{key}")
    return left

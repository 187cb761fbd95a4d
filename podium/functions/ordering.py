"""Sort rules shared by every ordered result.

NULL is treated as the largest value: ascending keys put NULL last and
descending keys put it first.  After the named keys, the remaining output
columns break ties left to right, ascending, so limits and numbering pick the
same rows on every run; rows still tied are identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_last()


def desc(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_first()


def with_tie_breakers(
    keys: Sequence[Column], key_names: Iterable[str], columns: Sequence[str]
) -> list[Column]:
    """The given sort keys followed by every other column, ascending, NULL last."""
    used = set(key_names)
    return list(keys) + [asc(c) for c in columns if c not in used]


def order_spec(columns: Sequence[str], descending: Iterable[str] = (), leading: Sequence[str] = ()) -> list[Column]:
    """Sort keys: ``leading`` columns first (descending where named), then the rest ascending."""
    descending = set(descending)
    keys = [desc(c) if c in descending else asc(c) for c in leading]
    return with_tie_breakers(keys, leading, columns)

"""Surrogate keys and small scalar helpers shared by the warehouse builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def md5_key(c: str | Column) -> Column:
    """MD5 of one column's UTF-8 text as 32 lowercase hex digits; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.md5(c.cast("string"))


def md5_composite_key(*cols: str | Column) -> Column:
    """MD5 of the parts as text joined by a vertical bar; a NULL part gives NULL.

    ``concat`` (not ``concat_ws``) is what makes a NULL part give a NULL key.
    A 64-bit integer prints as plain decimal digits, so ``1984`` and
    ``'Sodra City'`` hash the text ``1984|Sodra City``.
    """
    parts = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        if i:
            parts.append(F.lit(KEY_SEPARATOR))
        parts.append(c.cast("string"))
    return F.md5(F.concat(*parts))


def medal_difference(total: str | Column, part: str | Column) -> Column:
    """Total minus a part; NULL if either is NULL."""
    total = F.col(total) if isinstance(total, str) else total
    part = F.col(part) if isinstance(part, str) else part
    return total - part


def host_label(year: str | Column, city: str | Column) -> Column:
    """The games filter label ``'<year> - <city>'``."""
    year = F.col(year) if isinstance(year, str) else year
    city = F.col(city) if isinstance(city, str) else city
    return F.concat(year.cast("string"), F.lit(" - "), city)


def label_year(label: str | Column) -> Column:
    """The year recovered from a host label: the text before the first ``' - '``."""
    label = F.col(label) if isinstance(label, str) else label
    return F.substring_index(label, " - ", 1).try_cast("bigint")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds from ``start`` to ``end`` at microsecond precision."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)

"""Column expressions that clean and type the text of a results feed.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` only,
so cleaning stays inside whole-stage code generation and never leaves the JVM.
Trimming removes U+0020 spaces only; tabs and no-break spaces are data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.  Anything else is not a number, even if
# Spark's own cast would accept it (it also accepts tabs, "1d" and "1f").  ``\z`` is
# the very end of the text; ``$`` would also match before a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number that always fits 64 bits.
WHOLE_PATTERN = r"^[+-]?[0-9]{1,18}\z"
# The special floating-point words a feed may carry.
NAN_PATTERN = r"^(?i)nan\z"
INFINITY_PATTERN = r"^(?i)[+]?inf\z"
NEGATIVE_INFINITY_PATTERN = r"^(?i)-inf\z"
# Year-month-day with dashes; month and day of one or two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Medal spellings after trimming and upper-casing, and their staged form.
MEDAL_NAMES = {"GOLD": "Gold", "SILVER": "Silver", "BRONZE": "Bronze"}
NO_MEDAL = "No Medal"
MEDAL_VALUES = ("Gold", "Silver", "Bronze", NO_MEDAL)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Trims leading and trailing U+0020 spaces."""
    return F.trim(_col(c))


def country_code(c: str | Column) -> Column:
    """Trims and upper-cases a country code."""
    return F.upper(F.trim(_col(c)))


def parse_long(c: str | Column) -> Column:
    """Parses trimmed decimal text to a 64-bit integer, rounding half away from zero.

    ``'23.0'`` gives 23, ``'22.5'`` 23, ``'-22.5'`` -23 and ``'1e2'`` 100.  Text
    that is not a decimal number, or a value beyond 64 bits, gives NULL.  The
    route through ``decimal(38,0)`` does the rounding; ``try_cast`` keeps ANSI
    mode from raising on overflow.  Values that round to zero skip that route, as a
    decimal with millions of places would take long to build.  Whole numbers, the most
    common case by far, are read as such.
    """
    t = F.trim(_col(c))
    small = F.abs(t.try_cast("double")) < 0.5
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint")).when(
        t.rlike(DECIMAL_PATTERN),
        F.when(small, F.lit(0).cast("bigint")).otherwise(t.try_cast("decimal(38,0)").try_cast("bigint")),
    )


def parse_double(c: str | Column) -> Column:
    """Parses trimmed decimal or exponent text, ``nan`` and ``inf`` to a double.

    A trailing ``d`` or ``f``, a comma decimal and any other text give NULL.
    """
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(INFINITY_PATTERN), F.lit(float("inf")))
        .when(t.rlike(NEGATIVE_INFINITY_PATTERN), F.lit(float("-inf")))
    )


def parse_date(c: str | Column) -> Column:
    """Parses ``yyyy-m-d`` text that forms a real date; anything else gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def clean_medal(c: str | Column) -> Column:
    """Maps gold, silver and bronze in any case or padding to their names; all else to 'No Medal'."""
    u = F.upper(F.trim(_col(c)))
    out = None
    for spelled, name in MEDAL_NAMES.items():
        out = F.when(u == spelled, F.lit(name)) if out is None else out.when(u == spelled, F.lit(name))
    return out.otherwise(F.lit(NO_MEDAL))


def trim_or_default(c: str | Column, default: str) -> Column:
    """Trims, then fills NULL with a default; '-' and blank text stay as they are."""
    return F.coalesce(F.trim(_col(c)), F.lit(default))


def trim_sentinel_to_null(c: str | Column, sentinel: str = "-") -> Column:
    """Trims, then turns the sentinel into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(sentinel))


def clean_notes(c: str | Column) -> Column:
    """Trims notes; '-' becomes 'No Notes'; NULL stays NULL."""
    t = F.trim(_col(c))
    return F.when(t == F.lit("-"), F.lit("No Notes")).otherwise(t)


def is_medal(c: str | Column) -> Column:
    """True for a staged medal other than 'No Medal'."""
    return _col(c).isin("Gold", "Silver", "Bronze")

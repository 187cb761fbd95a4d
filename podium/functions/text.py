"""Name search: a user's term as a case-insensitive ``LIKE`` pattern."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_pattern(term: str) -> str:
    """Wraps a search term in ``%`` so it matches anywhere.

    ``%`` and ``_`` in the term stay wildcards.  A backslash is doubled so it
    matches itself instead of escaping the next character.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def name_matches(c: str | Column, term: str) -> Column:
    """True when the upper-cased name contains the upper-cased term, wildcards included.

    The term is a literal column, never spliced into SQL text, so an
    apostrophe is just a character.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.like(F.upper(c), F.upper(F.lit(like_pattern(term))))

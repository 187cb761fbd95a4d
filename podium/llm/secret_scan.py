"""Secrets in texts, with credentials that come in several parts.

Strong findings stand on their own: an assignment to a password-like name, an
access key id, a long hexadecimal string.  Weak candidates are common in clean
text too: an account name, a long random-looking string, a service address.  A
weak candidate is reported only when the parts that complete it, an identifier,
a secret and an address, lie close to each other in one text.  No character counts
for two parts: a long account name is not its own secret.

Each text is scanned whole in the task that reads it, so nothing is shuffled.
Parts are linked by an interval join over their sorted positions.

Defined results for unusual rows: a null or empty text has no findings; repeated
rows are scanned one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between two parts of one credential at most.
SCOPE = 300

#: Kinds in the order in which findings with the same start are listed.
STRONG = ("assign", "access", "hex")
WEAK = ("account", "random", "endpoint")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ACCOUNT = re.compile(
    r"""(?:client_?id|user_?name|user|account|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
    re.ASCII | re.IGNORECASE,
)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}")
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.]{1,20}://[^\s"'<>|]+""")

#: The part that each kind plays in a credential.  Of findings that overlap, the kind listed first is a part.
_ROLE = {"access": 0, "assign": 1, "hex": 1, "account": 0, "random": 1, "endpoint": 2}


def _within(parts: tuple[list[int], list[int]], start: int, end: int, gap: int) -> bool:
    """Whether an interval, given by sorted starts and sorted ends, is at most ``gap`` from ``start``-``end``."""
    starts, ends = parts
    return bisect_left(ends, start - gap) < bisect_right(starts, end + gap)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, ordered by start and kind."""
    if not text:
        return []
    found = [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    named = "=" in text or ":" in text
    if named:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        weak = [("account", *m.span()) for m in _ACCOUNT.finditer(text)]
        weak += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
        if weak or any(kind == "access" for kind, *_ in found):
            weak += [("random", *m.span()) for m in _RANDOM.finditer(text)]
            found += _completed(found, weak)
    elif any(kind == "access" for kind, *_ in found):
        found += _completed(found, [("random", *m.span()) for m in _RANDOM.finditer(text)])
    order = STRONG + WEAK
    return sorted(found, key=lambda f: (f[1], order.index(f[0])))


def _completed(strong: list[tuple], weak: list[tuple]) -> list[tuple]:
    """Weak candidates near a part that completes them.

    An identifier needs a secret and a secret an identifier; an address needs both.
    """
    intervals = lambda found: (sorted(f[1] for f in found), sorted(f[2] for f in found))
    apart = []
    for role_kind in _ROLE:
        taken = intervals(apart + strong if role_kind in WEAK else apart)
        apart += [f for f in strong + weak if f[0] == role_kind and not _within(taken, f[1], f[2], -1)]
    parts = [intervals([f for f in apart if _ROLE[f[0]] == role]) for role in range(2)]
    needed = {0: (1,), 1: (0,), 2: (0, 1)}
    return [
        (kind, start, end)
        for kind, start, end in apart
        if kind in WEAK and all(_within(parts[role], start, end, SCOPE) for role in needed[_ROLE[kind]])
    ]


def secret_spans(text: Column) -> Column:
    """All findings of a text: array of (kind, start, end), ends exclusive, in characters."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)], na_action=None
        )

    return scan(F.coalesce(text, F.lit("")))


def redact(text: Column, mask: str = "[secret]") -> Column:
    """The text with every finding replaced by ``mask``; overlapping findings give one mask."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _masked(t, mask), na_action="ignore")

    return replace(text)


def _masked(text: str, mask: str) -> str:
    pieces, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            pieces += [text[at:start], mask]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """All documents, with secrets masked in ``text`` and ``n_chars`` brought up to date."""
    masked = docs.withColumn("text", redact(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked

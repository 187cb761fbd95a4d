"""Removes every byte that belongs to a string of 400 bytes found more than once.

Sorting all suffixes of a corpus would cost far more than finding the few places
where a repetition begins or ends, so the work is split:

1. Every 400-byte window has an anchor, the position of its smallest hashed
   substring.  Equal windows have equal anchors, wherever they occur.  Neighbouring
   windows with one anchor form a stretch, about one for every 140 bytes.
2. Stretches that are equal as a whole repeat as a whole.  Only their hashes are
   shuffled.
3. What is left are stretches that share an anchor but differ somewhere.  Their texts
   are dealt into shards by anchor.  Each shard gets a suffix array (Larsson and
   Sadakane's refinement) with common prefix lengths (Kasai), which show exactly which
   windows repeat.
4. Anchors shared by very many different stretches are spread over several shards.
   Digests of their windows are then joined across the shards.

Defined results for unusual rows: a null text is empty; texts under 400 bytes keep
everything; repeated rows are copies of each other, so long ones lose everything; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

WINDOW = 400
#: Length of the hashed substrings among which a window has its anchor.
GRAM = 128
#: Different stretches of one anchor that a shard takes; stretches in one shard, roughly.
GROUP_LIMIT = 2000
SHARD_STRETCHES = 3000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Positions fit in the low bits of a key whose high bits order the hashes.
_POSITION_BITS = 20
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_UP, _DOWN = (_powers(b, (1 << _POSITION_BITS) + 1) for b in (_BASE, _INVERSE))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of substrings, from running sums of position-weighted bytes."""
    return _scramble((sums[end] - sums[start]) * _DOWN[start])


def find_stretches(text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(first window, last window, anchor hash, hash of all their bytes) of a text's stretches."""
    span, count = (1 << _POSITION_BITS) - 1, WINDOW - GRAM + 1
    for begin in range(0, len(text) - WINDOW + 1, span - WINDOW + 1):
        part = text[begin : begin + span]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _UP[: len(part)], out=sums[1:])
        at = np.arange(len(part) - GRAM + 1)
        grams = _hashes(sums, at, at + GRAM)
        keys = (grams >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | at.astype(np.uint64)
        # Smallest key of every run of ``count`` keys, from minima running to and from block ends.
        padded = np.full(-(-len(keys) // count) * count, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(keys)] = keys
        blocks = padded.reshape(-1, count)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(part) - WINDOW + 1
        smallest = np.minimum(back[:windows], ahead[count - 1 : count - 1 + windows])
        anchor = (smallest & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.concatenate([first[1:], [windows]]) - 1
        whole = _hashes(sums, first, last + WINDOW) + (last - first).astype(np.uint64)
        yield first + begin, last + begin, grams[anchor[first]].view(np.int64), whole.view(np.int64)


def suffix_array(text: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """Suffixes of a text in the order of their first ``depth`` bytes at least.

    Suffixes are sorted by seven bytes first.  Each round sorts those still tied by
    the rank of the suffix that begins where the compared part ends, which doubles it.
    """
    n, known = len(text), 7
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.int64)
    for i in range(known):
        key = (key << 8) | padded[i : i + n]
    # Positions of a shard fit in 32 bits, which halves the memory of a task.
    order = np.argsort(key, kind="stable").astype(np.int32)
    starts = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    del key
    rank = np.zeros(n + depth * 2, np.int32)
    while True:
        place = np.maximum.accumulate(np.where(starts, np.arange(n, dtype=np.int32), np.int32(0)))
        rank[order] = place + 1
        tied = np.flatnonzero(~starts | ~np.concatenate([starts[1:], [True]]))
        if known >= depth or not len(tied):
            return order
        members = order[tied]
        following = rank[np.minimum(members + known, n)]
        resorted = np.lexsort((following, place[tied]))
        order[tied] = members[resorted]
        group, following = place[tied], following[resorted]
        starts[tied[1:]] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        known *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int = WINDOW) -> np.ndarray:
    """For each suffix in ``order``, the bytes it shares with the one before, up to ``most``.

    ``order`` is right for the first ``most`` bytes at least.  A suffix shares at most one
    byte less with its predecessor than the suffix one position earlier did, unless that
    one shared ``most`` bytes: the two may be tied, in an order that need not hold one
    position later.  Then only the same pair, moved on by one, is known to be alike.
    The pieces that begin at ``starts`` are walked side by side.
    """
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(most + 16, np.uint8)])
    words = np.ndarray((n + most + 8,), "<u8", padded, strides=(1,))
    shared, ends = np.zeros(n, np.int32), np.append(starts[1:], n)
    held = np.zeros(len(starts), np.int64)
    for step in range(int((ends - starts).max(initial=0))):
        live = np.flatnonzero(starts + step < ends)
        at = starts[live] + step
        other = before[at]
        known = (held[live] < most) | (other == before[at - 1] + 1)
        length = np.where((other < 0) | ~known, 0, np.maximum(held[live] - 1, 0))
        going = np.flatnonzero((other >= 0) & (length < most))
        while len(going):
            x = words[at[going] + length[going]] ^ words[other[going] + length[going]]
            equal = np.where(x == 0, 8, np.bitwise_count((x & (~x + np.uint64(1))) - np.uint64(1)) // 8)
            length[going] += equal
            going = going[(equal == 8) & (length[going] < most)]
        length = np.minimum(length, np.minimum(most, n - np.maximum(at, other)))
        held[live] = length
        shared[at] = length
    return shared[order]


def repeated_windows(pieces: list[bytes], windows: list[int]) -> list[np.ndarray]:
    """For each piece, which of its first ``windows`` windows occur again among them."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    starts = np.cumsum([0, *map(len, pieces)])[:-1]
    own = np.zeros(len(text), bool)
    for start, n in zip(starts, windows):
        own[start : start + n] = True
    order = suffix_array(text)
    run = np.cumsum(common_prefixes(text, order, starts) < WINDOW, dtype=np.int32)
    members = np.bincount(run[own[order]], minlength=run.max(initial=0) + 1)
    again = np.zeros(len(text), bool)
    again[order] = members[run] > 1
    return [again[start : start + n] for start, n in zip(starts, windows)]


def _covered(first: int, repeated: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges covered by the repeated windows."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]])))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        yield first + a, first + b - 1 + WINDOW


def _merged(starts: np.ndarray | None, ends: np.ndarray | None) -> list[tuple[int, int]]:
    """Byte ranges in order, those that touch or overlap joined."""
    if starts is None:
        return []
    order = np.argsort(starts, kind="stable")
    first, reached = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(first[1:] > reached[:-1]) + 1
    return list(zip(first[[0, *new]].tolist(), reached[[*(new - 1), -1]].tolist()))


_KEY = ["id", "mark"]


def _stretch_table(texts: DataFrame) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch["text"]):
                for columns in find_stretches(np.frombuffer(text, np.uint8)):
                    found.append(columns)
                    rows.append(np.full(len(columns[0]), row))
            if found:
                columns = dict(zip(("first", "last", "anchor", "whole"), map(np.concatenate, zip(*found))))
                keys = batch[_KEY].iloc[np.concatenate(rows)].reset_index(drop=True)
                yield keys.assign(**columns)

    schema = "id long, mark long, first int, last int, anchor long, whole long"
    return texts.where(F.octet_length("text") >= WINDOW).mapInPandas(find, schema)


def _differing(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted stretches."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (id_, mark, s["first"], s["last"] - s["first"] + 1, s["anchor"], s["parts"], text[s["first"] : s["last"] + WINDOW])
                for id_, mark, text, stretches in zip(batch["id"], batch["mark"], batch["text"], batch["stretches"])
                for s in stretches
            ]
            yield pd.DataFrame(rows, columns=["id", "mark", "first", "windows", "anchor", "parts", "text"])

    lists = wanted.groupBy(*_KEY).agg(F.collect_list(F.struct("first", "last", "anchor", "parts")).alias("stretches"))
    schema = "id long, mark long, first int, windows int, anchor long, parts int, text binary"
    return texts.join(lists, _KEY).select(*_KEY, "text", "stretches").mapInPandas(cut, schema)


def _in_shards(pieces: DataFrame, shards: int) -> DataFrame:
    """Byte ranges (start, end) that repeat within a shard."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["id", "mark", "first"])
        found = repeated_windows(rows["text"].tolist(), rows["windows"].tolist())
        ranges = [
            (id_, mark, *r)
            for id_, mark, first, again in zip(rows["id"], rows["mark"], rows["first"], found)
            for r in _covered(first, again)
        ]
        return pd.DataFrame(ranges, columns=["id", "mark", "start", "end"])

    part = F.pmod(F.xxhash64("id", "mark", "first"), F.col("parts"))
    shard = F.pmod(F.xxhash64("anchor", part), F.lit(shards)).alias("shard")
    return pieces.groupBy(shard).applyInPandas(search, "id long, mark long, start int, end int")


def _across_shards(pieces: DataFrame) -> DataFrame:
    """Byte ranges that repeat in another shard, for stretches whose anchor has several.

    A window whose digest occurs twice is a repeated one.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text = np.frombuffer(row.text, np.uint8)
                sums = np.zeros(len(text) + 1, np.uint64)
                np.cumsum(_BYTE_VALUES[text] * _UP[: len(text)], out=sums[1:])
                at = np.arange(row.windows)
                yield pd.DataFrame(
                    {
                        "id": row.id,
                        "mark": row.mark,
                        "start": (row.first + at).astype(np.int32),
                        "a": _hashes(sums, at, at + WINDOW // 2).view(np.int64),
                        "b": _hashes(sums, at + WINDOW // 2, at + WINDOW).view(np.int64),
                    }
                )

    windows = materialize(
        pieces.where("parts > 1").mapInPandas(digest, "id long, mark long, start int, a long, b long"), "digests"
    )
    again = windows.groupBy("a", "b").count().where("count > 1").select("a", "b")
    return windows.join(again, ["a", "b"]).select(*_KEY, "start", (F.col("start") + WINDOW).alias("end"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the bytes ``kept``."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # A document is known by its id and a hash of its text, so repeated ids do no harm.
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-1)).alias("id"), body.alias("text"), id_column)
    texts = texts.withColumn("mark", F.xxhash64("text"))
    stretches = materialize(_stretch_table(texts), "stretches")
    kinds = stretches.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*_KEY, "first")).alias("sample")
    )
    kinds = materialize(kinds, "stretch-kinds")
    anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("all")).where("all > 1")
    parts = F.ceil(F.col("kinds") / GROUP_LIMIT).cast("int").alias("parts")
    shared = materialize(kinds.join(anchors, "anchor").select("anchor", "whole", "n", "kinds", parts, "sample"), "shared")
    whole = stretches.join(shared.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select(
        *_KEY, F.col("first").alias("start"), (F.col("last") + WINDOW).alias("end")
    )
    # One stretch stands for all that equal it, where others share its anchor.
    wanted = stretches.join(shared.where("kinds > 1"), ["anchor", "whole"]).where(
        F.struct(*_KEY, "first") == F.col("sample")
    )
    pieces = materialize(_differing(texts, wanted.select(*_KEY, "first", "last", "anchor", "parts")), "pieces")
    shards = -(-pieces.count() // SHARD_STRETCHES) or 1
    ranges = whole.union(_in_shards(pieces, shards)).union(_across_shards(pieces))
    lists = ranges.groupBy(*_KEY).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for content, start, end in zip(texts, starts, ends):
            kept, at, spans = [], 0, _merged(start, end)
            for first, last in spans:
                kept.append(content[at:first])
                at = last
            kept = b"".join([*kept, content[at:]])
            rows.append((len(content) - len(kept), len(spans), kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    joined = texts.join(lists, _KEY, "left").withColumn("_result", remove("text", "ranges.start", "ranges.end"))
    return joined.select(F.col(id_column).alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"), "_result.*")

"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut.  Pieces of equal length are
interchangeable, so the packing is worked out on the histogram of lengths, which
has at most as many rows as a sequence has tokens, however many documents there
are.  First the dominance reduction of Martello and Toth fixes sequences that no
other choice can beat: a piece that nothing fits beside, and pairs whose second
piece is at least as long as anything else that could fill the gap.  Best fit, longest
first, places the rest.  The plan assigns runs of equally long pieces to runs of
sequences; Spark numbers the pieces of each length and looks their places up.

``pack`` mixes all documents for the fewest sequences.  ``pack_in_order`` is for documents
that lie in training order: it packs short stretches of them one by one, which keeps
that order and shuffles nothing.

Defined results for unusual rows: a null or empty text is one piece holding only
the end token; repeated rows are packed one by one; an empty table gives an empty
result.  Other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import materialize

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

#: White space so long that the pattern above would run out of stack looking for its end.  Such a run
#: is split off as the pattern would do it: whole at the end of a text, else without its last character.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"[{_SPACE}]{{100000,}}(?![^{_SPACE}])")

END_TOKEN = 2
MAX_TOKENS = 1024
#: Tokens after which a stretch of documents in training order is packed.
STRETCH_TOKENS = 2_000_000


@lru_cache(maxsize=2)
def load_encoder(ranks_file: str) -> tiktoken.Encoding:
    """A tokenizer from a file of base64 tokens and their ids.

    Added tokens, which are never split, come from the JSON file of the same name, if there is one.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added, description = {}, os.path.splitext(ranks_file)[0] + ".json"
    if os.path.exists(description):
        with open(description, encoding="utf-8") as file:
            for token in json.load(file)["added_tokens"]:
                if token["single_word"] or token["lstrip"] or token["rstrip"]:
                    raise ValueError(f"{description}: no support for the matching rules of {token['content']!r}")
                added[token["content"]] = token["id"]
    return tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text of any length; an added token in it has its own id and divides the text."""
    added = sorted(encoder.special_tokens_set, key=len, reverse=True)
    parts = re.split(f"({'|'.join(map(re.escape, added))})", text) if added else [text]
    ids = _ordinary_ids(encoder, parts[0])
    for token, part in zip(parts[1::2], parts[2::2]):
        ids += [encoder.encode_single_token(token), *_ordinary_ids(encoder, part)]
    return ids


def _ordinary_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        ids += encoder.encode_ordinary(text[at : run.start()]) + encoder.encode_ordinary(run[0])
        at = run.end()
    return ids + encoder.encode_ordinary(text[at:])


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _cut(encoder: tiktoken.Encoding, text: str, size: int) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """The pieces of a document, as in ``_PIECE``; the first one takes what does not fill a whole sequence."""
    ids = np.array([*token_ids(encoder, text), END_TOKEN], np.int32)
    start = 0
    for piece, end in enumerate(range(len(ids) % size or size, len(ids) + 1, size)):
        part = ids[start:end]
        yield piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), part
        start = end


def _batch(fields: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())], names=list(fields))


_PIECE = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
_IDS = {"ids": pa.list_(pa.int32())}
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    max_tokens: int = MAX_TOKENS,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, on request, the ``ids``."""
    schema = _PIECE_SCHEMA + ", ids array<int>" * with_ids
    fields = _PIECE | _IDS if with_ids else _PIECE

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_file or default_ranks_file())
        for batch in batches:
            rows = [
                (doc_id, *piece)[: len(fields)]
                for doc_id, content in zip(batch["doc_id"].to_pylist(), batch["text"])
                for piece in _cut(encoder, content.as_py(), max_tokens)
            ]
            yield _batch(fields, rows)

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return chosen.mapInArrow(cut, schema)


class _Plan:
    """Runs of equally long pieces placed in runs of sequences."""

    def __init__(self, counts: dict[int, int]):
        self.left = np.zeros(max(counts, default=0) + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.placed = np.zeros_like(self.left)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first piece, first sequence, per sequence, offset

    def place(self, length: int, n: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, int(self.placed[length]), sequence, each, offset))
        self.placed[length] += n
        self.left[length] -= n

    def fix(self, first: int, second: int | None, n: int) -> None:
        """``n`` new sequences that hold these pieces and nothing else."""
        if second == first:
            self.place(first, 2 * n, self.sequences, 2, 0)
        else:
            self.place(first, n, self.sequences, 1, 0)
            if second is not None:
                self.place(second, n, self.sequences, 1, first)
        self.sequences += n


def _reduce(plan: _Plan, size: int) -> None:
    """Fixes sequences that dominate every other one their longest piece could be in."""
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(plan.left)[::-1].tolist():
            while plan.left[length]:
                plan.left[length] -= 1  # the piece itself is not among its partners
                partners, gap = np.flatnonzero(plan.left[: size - length + 1]), size - length
                partner = int(partners[-1]) if len(partners) else None
                dominates = partner is None or partner == gap or _longest_others(plan.left, partners, gap) <= partner
                plan.left[length] += 1
                if not dominates:
                    break
                n = plan.left[length] if partner is None else min(plan.left[length], plan.left[partner])
                plan.fix(length, partner, int(n) // 2 if partner == length else int(n))
                changed = True


def _longest_others(left: np.ndarray, partners: np.ndarray, gap: int) -> float:
    """The most tokens that two or more partners can put into the gap; infinite if three fit."""
    smallest = np.repeat(partners[:3], np.minimum(left[partners[:3]], 3))[:3]
    if len(smallest) > 2 and smallest.sum() <= gap:
        return float("inf")
    best, other = 0, len(partners) - 1
    for low in range(len(partners)):
        while other > low and partners[low] + partners[other] > gap:
            other -= 1
        if other < low or (other == low and (left[partners[low]] < 2 or 2 * partners[low] > gap)):
            break
        best = max(best, int(partners[low] + partners[other]))
    return best


def plan_sequences(counts: dict[int, int], size: int = MAX_TOKENS) -> tuple[np.ndarray, int]:
    """Where the pieces of each length go, given how many there are of each.

    Returns runs (length, first piece, first sequence, pieces per sequence, offset),
    ordered by length and first piece, and the number of sequences.
    """
    plan = _Plan(counts)
    _reduce(plan, size)
    gaps: dict[int, list[tuple[int, int]]] = {}  # tokens free: runs of sequences (first, how many)
    for length in np.flatnonzero(plan.left)[::-1].tolist():
        while plan.left[length]:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                gap, n = size, -(-int(plan.left[length]) // (size // length))
                gaps[gap] = [(plan.sequences, n)]
                plan.sequences += n
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            each = min(gap // length, int(plan.left[length]))
            filled = min(n, int(plan.left[length]) // each)
            plan.place(length, filled * each, first, each, size - gap)
            for free, start, many in ((gap - each * length, first, filled), (gap, first + filled, n - filled)):
                if free and many:
                    gaps.setdefault(free, []).append((start, many))
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 5), plan.sequences


def _places(runs: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, each given by its length and its number among those of that length."""
    # Lengths and piece numbers as one sortable key: a length is below 2**20, a number below 2**43.
    run = runs[np.searchsorted((runs[:, 0] << 43) + runs[:, 1], (length << 43) + number, side="right") - 1]
    place, each = number - run[:, 1], run[:, 3]
    return run[:, 2] + place // each, run[:, 4] + place % each * length


def pack(pieces: DataFrame, size: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each one goes to and its ``offset`` there.

    ``pieces`` should be a written table: it is read for the histogram and again for
    the places.  Pieces of one length are numbered in hash buckets, so a length that
    very many pieces share is spread over many tasks.
    """
    buckets = max(64, pieces.count() // 100_000)
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    counts = materialize(dealt.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n")), "length-counts")
    histogram = counts.groupBy("length").agg(F.sum("_n")).collect()  # at most ``size`` rows
    runs, _ = plan_sequences({length: n for length, n in histogram}, size)
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("_row", F.row_number().over(inside) - 1).join(before, ["length", "_bucket"])

    @F.pandas_udf("sequence_id long, offset long")
    def find(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = _places(runs, lengths.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = numbered.withColumn("_place", find("length", F.col("_before") + F.col("_row")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def _stored_place(docs: DataFrame) -> Column:
    """Numbers that ascend in the order in which the rows were written, by one within a file.

    A scan deals files to tasks by size, so for a table that Spark wrote the order comes from
    the numbers in its file names.  Other DataFrames are taken in the order of their partitions.
    """
    try:
        file = docs.metadataColumn("_metadata")
        docs.select(file["row_index"])
    except AnalysisException:
        return F.monotonically_increasing_id()
    number = F.regexp_extract(file["file_name"], r"^part-(\d+)", 1).try_cast("long")
    return F.shiftleft(F.coalesce(number, F.lit(0)), 40) + file["row_index"]


def _pack_stretch(pieces: list[tuple], size: int) -> Iterator[tuple]:
    """Adds sequence and offset to pieces, whose last field is their ids."""
    length = np.array([len(piece[-1]) for piece in pieces])
    order = np.argsort(length, kind="stable")
    ordered, number = length[order], np.empty_like(length)
    number[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered)
    runs, _ = plan_sequences(Counter(length.tolist()), size)
    for piece, sequence, offset in zip(pieces, *_places(runs, length, number)):
        yield sequence, offset, *piece


def pack_in_order(
    docs: DataFrame,
    ranks_file: str | None = None,
    size: int = MAX_TOKENS,
    stretch_tokens: int = STRETCH_TOKENS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Packs documents that lie in training order, stretch by stretch, with the ``ids`` of every piece.

    A sequence is known by its ``stretch`` and its ``sequence_id`` there; stretches ascend in
    training order.  So does ``place``, which also tells copies of a document apart.
    """
    fields = dict.fromkeys(("stretch", "sequence_id", "offset", "place"), pa.int64()) | _PIECE | _IDS
    schema = f"stretch long, sequence_id long, offset long, place long, {_PIECE_SCHEMA}, ids array<int>"

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_file or default_ranks_file())
        held, tokens, last = [], 0, None
        packed = lambda: _batch(fields, [(held[0][0], *row) for row in _pack_stretch(held, size)])
        for batch in batches:
            for place, doc_id, content in zip(batch["place"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                if held and (tokens >= stretch_tokens or place != last + 1):
                    yield packed()
                    held, tokens = [], 0
                pieces = [(place, doc_id, *piece) for piece in _cut(encoder, content.as_py(), size)]
                held += pieces
                tokens += sum(len(piece[-1]) for piece in pieces)
                last = place
        if held:
            yield packed()

    chosen = docs.select(
        _stored_place(docs).alias("place"),
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    return chosen.mapInArrow(pack_rows, schema)


def assemble(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from packed pieces with their ids: sequence_id, any ``stretch``, and ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequence = [c for c in ("stretch", "sequence_id") if c in packed.columns]
    return packed.groupBy(*sequence).agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))

"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has one bit per bit of the shingle hashes: the majority vote of
all word shingles of a text.  Two fingerprints that differ in at most ``d`` bits
agree on at least ``r - d`` of ``r`` blocks, so every close pair shares the key
made of some ``r - d`` blocks.  Fingerprints are grouped on each such key, the
Hamming distance is verified inside a group, and the links are closed over
chains by contracting every fingerprint to its smallest neighbour until no link
is left.

Scale: exact copies share a fingerprint and meet only once.  More blocks make
longer keys, so their number follows the number of fingerprints and groups stay
small.  A group that is large all the same (thousands of near copies) is divided
again on its remaining bits, and a task returns a spanning forest of the links it
finds, never all pairs.

Defined results for unusual rows: null, empty and blank texts have fingerprint 0
and are linked like any other; a text shorter than a shingle is one shingle;
repeated rows fall into one group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

#: Shingles whose bits are counted at once, and fingerprints compared all with all.
_VOTES_AT_ONCE = 1 << 15
_TILE = 2048
#: Links held by a task before they are reduced to a forest.
_LINKS_AT_ONCE = 4_000_000


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; only A-Z are lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    votes, n = np.zeros(64, np.int64), len(words) - size + 1
    while part := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, _VOTES_AT_ONCE)]:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _keys(bits: list[int], max_bits: int, blocks: int) -> list[tuple[int, list[int]]]:
    """Masks of which every close pair agrees on one, each with the bits left to differ."""
    parts = [list(map(int, p)) for p in np.array_split(bits, blocks)]
    keys = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum(1 << b for i in chosen for b in parts[i])
        keys.append((mask, [b for i, p in enumerate(parts) if i not in chosen for b in p]))
    return keys


def choose_blocks(n_fingerprints: int, max_bits: int) -> int:
    """The fewest blocks whose keys have as many values as there are fingerprints."""
    blocks = max_bits + 1
    while 2 ** (64 * (blocks - max_bits) // blocks) < n_fingerprints and blocks < 2 * max_bits + 4:
        blocks += 1
    return blocks


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links and the smallest node it is connected to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, label[u], low)
        np.minimum.at(new, label[v], low)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _group_links(keys: np.ndarray, prints: np.ndarray, bits: list[int], max_bits: int) -> Iterator[tuple]:
    """Links between prints with equal keys (sorted); ``bits`` are those that may differ."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    small = np.repeat(sizes <= 64, sizes)
    for lag in range(1, min(64, int(sizes.max(initial=1)))):
        i = np.flatnonzero((keys[lag:] == keys[:-lag]) & small[lag:])
        if not len(i):
            break
        close = np.bitwise_count(prints[i] ^ prints[i + lag]) <= max_bits
        yield prints[i[close]], prints[i[close] + lag]
    for start, size in zip(edges[:-1][sizes > 64], sizes[sizes > 64]):
        members = prints[start : start + size]
        if size > 4 * _TILE and len(bits) > max_bits + 1:
            for mask, rest in _keys(bits, max_bits, min(max_bits + 2, len(bits))):
                part = members & np.uint64(mask)
                order = np.argsort(part)
                yield from _group_links(part[order], members[order], rest, max_bits)
            continue
        for at in range(0, size, _TILE):
            for to in range(at, size, _TILE):
                x, y = members[at : at + _TILE], members[to : to + _TILE]
                i, j = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= max_bits)
                yield _forest(x[i], y[j])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Sorted columns (k, key, fingerprint), cut only between groups of equal (k, key)."""
    held = None
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(new[0]):
            continue
        held = new if held is None else [np.concatenate(pair) for pair in zip(held, new)]
        other = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield [c[:cut] for c in held]
            held = [c[cut:] for c in held]
    if held is not None:
        yield held


def _links(groups: DataFrame, keys: list, max_bits: int) -> DataFrame:
    """Spanning links (a, b) of the fingerprints in each group of (k, key)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, key, prints in _whole_groups(batches):
            found = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
            for which in np.unique(k):
                own = k == which
                for link in _group_links(key[own], prints[own].view(np.uint64), keys[which][1], max_bits):
                    found.append(link)
                    if sum(len(a) for a, _ in found) > _LINKS_AT_ONCE:
                        found = [_forest(*map(np.concatenate, zip(*found)))]
            a, b = _forest(*map(np.concatenate, zip(*found)))
            columns = [pa.array(x[a != b].view(np.int64)) for x in (a, b)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    return groups.mapInArrow(find, "a long, b long")


def _components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links, by repeated contraction.

    In each round every node moves to the neighbour that comes first in hash
    order, itself included.  Hash order keeps chains from being walked step by step.
    """
    links, steps = materialize(links.distinct(), "links"), []
    while not links.isEmpty():
        ends = [("a", "b"), ("b", "a"), ("a", "a"), ("b", "b")]
        pairs = F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("to")) for x, y in ends])
        step = materialize(
            links.select(F.inline(pairs))
            .groupBy("node")
            .agg(F.min(F.struct(F.xxhash64("to").alias("order"), "to")).alias("first"))
            .select("node", "first.to"),
            "contraction",
        )
        steps.append(step)
        moved = links.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b").where("to_a <> to_b")
        links = materialize(
            moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links"
        )
    if not steps:
        return links.toDF("node", "root")
    roots = steps.pop().toDF("node", "root")
    while steps:  # where a node went may itself have moved in a later round
        later = roots.toDF("to", "root")
        roots = steps.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return roots


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links.
    """
    marked = materialize(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    keys = _keys(list(range(64)), max_bits, choose_blocks(prints.count(), max_bits))
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask, _ in keys]
    print_ = F.col("fingerprint")
    entries = prints.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("k"), print_.bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(signed)])
        ).alias("e"),
        "fingerprint",
    ).select("e.k", "e.key", "fingerprint")
    groups = entries.repartition("k", "key").sortWithinPartitions("k", "key")
    linked = materialize(_components(_links(groups, keys, max_bits)).withColumnRenamed("node", "fingerprint"), "linked")
    smallest = linked.join(prints, "fingerprint").groupBy("root").agg(F.min("first_id").alias("component"))
    membership = prints.join(linked.join(smallest, "root"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(membership, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat both id and text count once.  Documents without an id are kept.
    """
    groups = materialize(near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits), "groups")
    if not groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)

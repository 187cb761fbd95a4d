"""Near duplicates by a similarity join of shingle sets along chosen paths.

A text's set holds its distinct runs of three words.  Two sets of Jaccard similarity
``s`` agree on the element that comes first in a random order with probability ``s``.
So documents are dealt into nodes by such minwise elements:

1. Each of several independent trees deals all documents by one minwise element.
2. Small nodes are compared exhaustively.  Sketches of 128 bits and the set sizes rule
   out most pairs, the rest are confirmed on the full sets.
3. Large nodes are compared with one of their members, then dealt again by further
   elements, about 1 / 0.85 of them chosen by the path so far, which keeps a similar
   pair together on some path however deep the tree.

Ten or more trees miss about one in a million similar pairs, and a component is only split if
every chain between its parts is missed.

Scale: equal sets meet once.  Documents already linked, directly or through others, are
not compared again, so a large group of near copies collapses onto a few pivots instead
of producing all its pairs.  Full sets are confirmed in rounds, each document's closest
partners first, since most other pairs are linked by then, and no pair twice.  Nodes that
stay large and mixed to the greatest depth are compared exhaustively, not cut.

Defined results for unusual rows: null, empty and blank texts have an empty set and are
linked with nothing; fewer than three words are one shingle; rows without an id are
linked with nothing; rows that share an id count as one document; an empty table gives
an empty result.  Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.components import smallest_in_component
from podium.session import materialize, scratch_path

_WORDS = 3
_TREES, _DEPTH = 12, 8
#: Minwise elements kept for dealing, and bits of a sketch, each from an order of its own.
_ORDERS, _BITS = 64, 128
#: Similar sets differ in 9.6 bits on average, with a deviation of 3.
_MOST_BITS = 24
#: Members of a node outside its largest linked group up to which it is compared exhaustively.
_SMALL = 20
#: Partners of a document confirmed per round; the last round takes all that are left.
_ROUNDS = (3, None)
#: Pairs confirmed by one task, those of one large group and those of many small ones.
_GROUP_PAIRS, _PAIRS = 30_000, 3_000

_random = np.random.default_rng(3)
_ORDER = _random.integers(0, 1 << 63, _BITS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 1 << 63, _WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes | None, hashes: dict[bytes, int]) -> np.ndarray:
    """The distinct three-word runs of a UTF-8 text as sorted 64-bit hashes; only A-Z are lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(_WORDS, len(word))
    runs = sum(word[i : len(word) - size + 1 + i] * _PLACE[i] for i in range(size))
    return np.unique(runs ^ (runs >> np.uint64(31)))


def _first_elements(elements: np.ndarray) -> np.ndarray:
    """For each order, the element of the set that comes first in it."""
    least = np.full(_BITS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(elements), 512):
        np.minimum(least, (elements[i : i + 512, None] * _ORDER).min(axis=0), out=least)
    return least


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest, minwise elements and sketch of every document's set."""
    hashes = _WordHashes()
    for batch in batches:
        sets = [shingle_set(t.as_py(), hashes) for t in batch["text"]]
        first = np.array([_first_elements(s) for s in sets], np.uint64).reshape(-1, _BITS)
        kept = (first[:, :_ORDERS] >> np.uint64(8)).astype(np.uint32).view(np.int32)
        sketch = np.packbits((first >> np.uint64(17)) & np.uint64(1) == 1, axis=1).view(np.int64)
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            "first": pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * _ORDERS, kept.ravel()),
            "s1": pa.array(sketch[:, 0]),
            "s2": pa.array(sketch[:, 1]),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar.

    Pairs of one group are confirmed together, so that a text that is in many of them is
    sent and split into words once per task.
    """

    def check(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        hashes = _WordHashes()
        sets = {i: shingle_set(t.as_py(), hashes) for i, t in zip(texts["doc_id"].to_pylist(), texts["text"])}
        similar = []
        for x, y in zip(pairs["x"].to_pylist(), pairs["y"].to_pylist()):
            a, b = sets[x], sets[y]
            both = len(np.intersect1d(a, b, assume_unique=True))
            similar.append(100 * both >= percent * (len(a) + len(b) - both))
        return pairs.select(["x", "y"]).filter(pa.array(similar, pa.bool_()))

    large = pairs.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / _GROUP_PAIRS).alias("tasks")).where("tasks > 1")
    few = F.pmod(F.xxhash64("group"), F.lit(pairs.count() // _PAIRS + 1))
    own = F.xxhash64("group", F.pmod(F.xxhash64("x"), F.col("tasks")))
    dealt = pairs.join(large, "group", "left").select(F.coalesce(own, few).alias("task"), "x", "y")
    ends = dealt.select(F.col("task").alias("at"), F.explode(F.array("x", "y")).alias("doc_id")).distinct()
    id_type = pairs.schema["x"].dataType.simpleString()
    return (
        dealt.groupBy("task")
        .cogroup(ends.join(texts, "doc_id").groupBy("at"))
        .applyInArrow(check, f"x {id_type}, y {id_type}")
    )


def _deal(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Deals the members of large nodes again, by one or two elements that the node's path picks."""
    key, drawn = F.col("key"), F.pmod(F.xxhash64("key"), F.lit(1000))
    one = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(_ORDERS))
    two = F.pmod(one + 1 + F.pmod(F.xxhash64("key", F.lit(2)), F.lit(_ORDERS - 1)), F.lit(_ORDERS))
    picked = F.when(drawn < 176, F.array(one, two)).otherwise(F.array(one)).cast("array<int>")
    dealt = members.select("id", "key", F.explode(picked).alias("at")).join(sets, "id")
    return dealt.withColumn("key", F.xxhash64(key, "at", F.get("first", "at"))).select("key", "id", "n", "s1", "s2")


def _nodes(members: DataFrame, groups: DataFrame, depth: int) -> DataFrame:
    """The members of nodes that still hold documents of different groups.

    ``large`` tells nodes to be dealt again, ``probe`` the members to compare with all others.
    """
    turn = F.xxhash64("id", F.lit(depth))
    labelled = members.join(groups, "id", "left").withColumn("group", F.coalesce("low", "id")).drop("low")
    parts = labelled.groupBy("key", "group").agg(F.count(F.lit(1)).alias("part"), F.min(turn).alias("turn"))
    nodes = (
        parts.groupBy("key")
        .agg(F.sum("part").alias("size"), F.max("part").alias("most"), F.min("turn").alias("turn"))
        .where("most < size")
    )
    large = (F.col("size") - F.col("most") > _SMALL) & F.lit(depth < _DEPTH)
    minor = parts.select("key", "group", "part").join(nodes, "key")
    return labelled.join(minor, ["key", "group"]).select(
        *labelled.columns,
        large.alias("large"),
        F.when(large, F.col("turn") == turn).otherwise(F.col("part") * 2 <= F.col("size")).alias("probe"),
    )


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of one node that sizes and sketches allow to be similar, with the ``bits`` that differ."""
    p, o = nodes.where("probe").alias("p"), nodes.alias("o")
    probe_first = F.when(F.col("p.large"), F.array("o.id", "p.id")).otherwise(F.array("p.id", "o.id"))
    return (
        p.join(o, F.col("p.key") == F.col("o.key"))
        .where("p.group <> o.group and (not o.probe or p.id < o.id)")
        .where(f"100 * least(p.n, o.n) >= {percent} * greatest(p.n, o.n)")
        .select(probe_first.alias("pair"), F.expr("bit_count(p.s1 ^ o.s1) + bit_count(p.s2 ^ o.s2)").alias("bits"))
        .where(F.col("bits") <= _MOST_BITS)
        .select(F.col("pair")[0].alias("x"), F.col("pair")[1].alias("y"), "bits")
        .distinct()
    )


def _unlinked(pairs: DataFrame, groups: DataFrame, tried: DataFrame, most: int | None) -> DataFrame:
    """The pairs not tried yet whose groups still differ; of each x only the ``most`` closest ones."""
    group_x = F.coalesce("group_x", "x")
    left = (
        pairs.join(tried, ["x", "y"], "left_anti")
        .join(groups.toDF("x", "group_x"), "x", "left")
        .join(groups.toDF("y", "group_y"), "y", "left")
        .where(group_x != F.coalesce("group_y", "y"))
        .select("x", "y", "bits", group_x.alias("group"))
    )
    if most is None:
        return left
    closest = Window.partitionBy("x").orderBy("bits", "y")
    return left.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= most)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets share ``percent`` % of their union or more;
    ``component_id`` is the smallest id reachable over links.  The trees are laid out
    for 85 % and up.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = materialize(
        texts.mapInArrow(
            _describe, f"doc_id {id_type}, n_shingles long, digest binary, first array<int>, s1 long, s2 long"
        ),
        "shingle-sets",
    )
    sets = materialize(
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "first", "s1", "s2")])
        .withColumnRenamed("n_shingles", "n"),
        "distinct-sets",
    )
    trees = F.posexplode(F.slice("first", 1, _TREES)).alias("tree", "element")
    members = sets.select(trees, "id", "n", "s1", "s2").select(F.xxhash64("tree", "element").alias("key"), "id", "n", "s1", "s2")
    links = texts.sparkSession.createDataFrame([], f"x {id_type}, y {id_type}")
    groups, tried, compared = links.toDF("id", "low"), links, None
    tried_path = scratch_path(texts.sparkSession, "tried-pairs")
    for depth in range(1, _DEPTH + 1):
        nodes = materialize(_nodes(members, groups, depth), "nodes")
        pairs = materialize(_candidates(nodes, percent), "candidates")
        large = nodes.where("large").select("id", "key")
        if compared is None:  # no document outside these nodes is ever compared
            ids = pairs.select("x").union(pairs.select("y")).union(large.select("id")).distinct().toDF("doc_id")
            compared = materialize(texts.join(ids, "doc_id"), "compared-texts")
        for most in _ROUNDS:
            unlinked = materialize(_unlinked(pairs, groups, tried, most), "unlinked")
            if unlinked.isEmpty():
                break
            # One folder for all rounds, so that plans don't grow from round to round.
            unlinked.select("x", "y").union(unlinked.select("y", "x")).write.mode("append").parquet(tried_path)
            tried = texts.sparkSession.read.parquet(tried_path)
            found = materialize(_confirm(unlinked, compared, percent), "links")
            if not found.isEmpty():
                groups = smallest_in_component(groups.union(found)).toDF("id", "low")
        if large.isEmpty():
            break
        members = _deal(large, sets)
    joined = described.join(sets.select("digest", "id"), "digest", "left").join(groups, "id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("low", "id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"))

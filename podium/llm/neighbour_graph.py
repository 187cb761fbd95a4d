"""Nearest neighbours by cosine with one navigable small-world graph per shard.

Equal vectors are indexed once, with as many of their ids as a result can need.
The distinct vectors are dealt into shards of bounded size.  A shard's graph has
layers: the first nodes form the top one, and each layer below adds more nodes, so a
layer is a plain array of neighbour numbers.  A search walks down the layers with a
beam; many searches advance together in numpy.  Queries go to every shard in
blocks, and the shards' results are merged.

Similarities of the results are computed in double precision on the vectors as given.

Defined results for unusual rows: vectors that are null, zero, or hold a null or
non-finite component take no part; vectors are compared only with those of the same
length; repeated rows give one candidate per id; an empty table gives an empty result.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import materialize

#: Vectors in one shard and queries in one block, roughly.
SHARD_VECTORS = 8192
QUERY_BLOCK = 16384
#: Links per node, candidates looked at when linking, and width of a search.
LINKS = 24
BUILD_WIDTH = 64
SEARCH_WIDTH = 96
_LAYER_RATIO = 16
_TOGETHER = 256


def usable(vector: Column) -> Column:
    """Whether a vector can take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _spread_out(vectors: np.ndarray, near: np.ndarray, likeness: np.ndarray, links: int) -> np.ndarray:
    """Of each row's candidates, best first, those nearer to the row than to a chosen one; then the best others."""
    among = np.einsum("bid,bjd->bij", vectors[near], vectors[near])
    chosen = np.zeros(near.shape, bool)
    valid = np.isfinite(likeness)
    for i in range(near.shape[1]):
        closest = np.where(chosen, among[:, i], -np.inf).max(axis=1)
        chosen[:, i] = valid[:, i] & (likeness[:, i] > closest) & (chosen.sum(axis=1) < links)
    order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :links]
    kept = np.full((len(near), links), -1, np.int32)
    kept[:, : order.shape[1]] = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(near, order, 1), -1)
    return kept


def _walk(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query from its entry nodes, best first."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(graph) + 1), bool)  # the last column stands for a missing neighbour
    seen[:, -1] = True
    near = np.full((n, width), -1, np.int32)
    near[:, : entry.shape[1]] = entry[:, :width]
    likeness = np.where(near >= 0, np.einsum("qkd,qd->qk", vectors[near], queries), -np.inf)
    seen[rows, near] = True
    open_ = near >= 0
    while open_.any():
        first = np.argsort(np.where(open_, -likeness, np.inf), axis=1, kind="stable")[:, :4]
        leaving = np.where(np.take_along_axis(open_, first, 1), np.take_along_axis(near, first, 1), -1)
        np.put_along_axis(open_, first, False, 1)
        new = np.where(leaving[:, :, None] >= 0, graph[leaving], -1).reshape(n, -1)
        new = np.sort(np.where(seen[rows, new], -1, new), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        seen[rows, new] = True
        gained = np.where(new >= 0, np.einsum("qkd,qd->qk", vectors[new], queries), -np.inf)
        everything = np.concatenate([likeness, gained], axis=1)
        best = np.argsort(-everything, axis=1, kind="stable")[:, :width]
        near = np.take_along_axis(np.concatenate([near, new], axis=1), best, 1)
        open_ = np.take_along_axis(np.concatenate([open_, new >= 0], axis=1), best, 1)
        likeness = np.take_along_axis(everything, best, 1)
        open_ &= np.isfinite(likeness)
    return near, likeness


def search_graph(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Walks from the top layer (last in ``layers``) to the bottom; ``vectors`` have length 1."""
    entry = np.zeros((len(queries), 1), np.int32)
    for layer in reversed(layers[1:]):
        entry = _walk(vectors[: len(layer)], layer, queries, entry, 8)[0]
    return _walk(vectors, layers[0], queries, entry, width)


def build_graph(vectors: np.ndarray, links: int = LINKS, width: int = BUILD_WIDTH) -> list[np.ndarray]:
    """Layers of neighbour numbers, bottom first; -1 where a node has fewer neighbours."""
    sizes = [len(vectors)]
    while sizes[-1] > 2 * _LAYER_RATIO:
        sizes.append(sizes[-1] // _LAYER_RATIO)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        graph = np.full((size, links), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(2 * done, links), done + _TOGETHER))
            own = vectors[new] @ vectors[new].T
            own[np.arange(len(new)), np.arange(len(new))] = -np.inf
            near, likeness = np.broadcast_to(new.astype(np.int32), own.shape), own
            if done:
                above = layers if layers and done >= len(layers[0]) else []
                found = search_graph(vectors[:done], [graph[:done], *above], vectors[new], width)
                near, likeness = (np.concatenate(x, axis=1) for x in zip(found, (near, likeness)))
            best = np.argsort(-likeness, axis=1, kind="stable")[:, :width]
            graph[new] = _spread_out(
                vectors, np.take_along_axis(near, best, 1), np.take_along_axis(likeness, best, 1), links
            )
            _link_back(vectors, graph, new, links)
            done = int(new[-1]) + 1
        layers.insert(0, graph)
    return layers


def _link_back(vectors: np.ndarray, graph: np.ndarray, new: np.ndarray, links: int) -> None:
    """Adds the reverse of the new nodes' links, and thins out nodes that get too many."""
    source, target = np.repeat(new, links), graph[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    touched = np.unique(target)
    old = graph[touched]
    node = np.concatenate([np.repeat(touched, links), target])
    other = np.concatenate([old.ravel(), source])
    pairs = np.unique(np.stack([node[other >= 0], other[other >= 0]], 1), axis=0)
    likeness = np.einsum("nd,nd->n", vectors[pairs[:, 0]], vectors[pairs[:, 1]])
    order = np.lexsort((-likeness, pairs[:, 0]))
    pairs, likeness = pairs[order], likeness[order]
    row = np.searchsorted(touched, pairs[:, 0])
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], touched)[row]
    fits = place < 2 * links
    near = np.zeros((len(touched), 2 * links), np.int32)
    like = np.full(near.shape, -np.inf, np.float32)
    near[row[fits], place[fits]], like[row[fits], place[fits]] = pairs[fits, 1], likeness[fits]
    graph[touched] = _spread_out(vectors, near, like, links)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_index(vectors: DataFrame, results: int = 5) -> DataFrame:
    """Indexes all usable rows of (vec_id, embedding): one row per shard.

    ``index`` holds the shard's vectors, their ids and the flat neighbour arrays.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = materialize(
        vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .distinct()
        .withColumn("_copy", F.row_number().over(copies))
        .where(F.col("_copy") <= results + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")),
        "distinct-vectors",
    )
    shards = -(-distinct.count() // SHARD_VECTORS) or 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.array(rows["embedding"].tolist(), np.float64)
        order = np.random.default_rng(0).permutation(np.lexsort(values.T))
        values, ids = values[order], [rows["ids"].iloc[i].tolist() for i in order]
        packed = pickle.dumps((values, ids, build_graph(_unit(values))))
        return pd.DataFrame({"size": [key[0]], "shard": [key[1]], "index": [packed]})

    dealt = distinct.withColumns(
        {"size": F.size("embedding"), "shard": F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")}
    )
    return materialize(dealt.groupBy("size", "shard").applyInPandas(build, "size int, shard int, index binary"), "graphs")


def nearest(queries: DataFrame, index: DataFrame, results: int = 5, width: int = SEARCH_WIDTH) -> DataFrame:
    """The nearest indexed vectors of each query (vec_id, embedding), its own id left out.

    Returns query_id, rank, vec_id and score; equal scores are ordered by vec_id.
    """
    asked = queries.where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    asked = asked.withColumns(
        {"size": F.size("embedding"), "block": F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")}
    )
    # There is one short row per shard; the shards' contents are not moved for this.
    asked = asked.join(index.select("size", "shard"), "size").select(
        "query_id", "embedding", *[F.col(c).alias(c) for c in ("size", "shard", "block")]
    )
    indexes = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def find(held: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(block):
            values, ids, layers = pickle.loads(held["index"].iloc[0])
            units, lengths = _unit(values), np.linalg.norm(values, axis=1)
            wanted = np.array(block["embedding"].tolist(), np.float64)
            for at in range(0, len(wanted), _TOGETHER):
                part = wanted[at : at + _TOGETHER]
                near, _ = search_graph(units, layers, _unit(part), width)
                for query_id, query, nodes in zip(block["query_id"].iloc[at : at + _TOGETHER], part, near):
                    nodes = nodes[nodes >= 0]
                    scores = values[nodes] @ query / (lengths[nodes] * np.linalg.norm(query))
                    rows = [(-s, i) for s, n in zip(scores.tolist(), nodes) for i in ids[n] if i != query_id]
                    found += [(query_id, i, -s) for s, i in sorted(rows)[:results]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["size", "shard", "block"]
    partial = indexes.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        find, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = partial.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results)
    return merged.select("query_id", "rank", "vec_id", "score")

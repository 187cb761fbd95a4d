"""Hash-tree manifest of a dataset, with a proof for every row.

Each row's digest is a leaf.  The leaves of a group (say, a language) form a tree
in which every run of eight nodes is hashed into one, and the group roots form one
more such tree, whose root stands for the whole dataset.  The siblings on the way
from a leaf to that root are the row's proof: whoever holds the root can check a
single row without the others.

Scale: a tree is cut into aligned blocks of 4,096 leaves, so a group of any size is
spread over tasks.  The blocks then swap subtree roots in rounds, each with the seven
that differ from it in one base-8 digit of the block number, and every block hashes
the common parent itself.  After ``log8(blocks)`` rounds each block knows the upper part of its
proofs, and nothing has to be passed back down the tree.  Texts are read once and
only their digests are shuffled.

Defined results for unusual rows: a null value is hashed as ``-`` and differs from an
empty text; null groups and ids come first; rows with equal ids are ordered by
digest; a group of one row has that row's digest as its root; an empty table has no
proofs.  Other columns of the input, whatever their names, are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.numbering import number_rows
from podium.session import materialize

FANOUT = 8


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values in order, each preceded by its length so that no two rows read the same."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(nodes: list[str]) -> list[str]:
    runs = ("".join(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT))
    return [sha256(run.encode()).hexdigest() for run in runs]


def _tree(leaves: list[str], tree_size: int, block_levels: int) -> list[list[str]]:
    """The levels of a block, leaves first; a block of a larger tree always has all its levels."""
    levels = [leaves]
    while len(levels) <= block_levels and tree_size > 1:
        levels.append(_parents(levels[-1]))
        tree_size = -(-tree_size // FANOUT)
    return levels


def _siblings(nodes: list[str]) -> tuple[list[str], list[str]]:
    """For every node, the nodes of its run before it and after it, joined."""
    before = ["".join(nodes[i - i % FANOUT : i]) for i in range(len(nodes))]
    after = ["".join(nodes[i + 1 : i - i % FANOUT + FANOUT]) for i in range(len(nodes))]
    return before, after


def _block_root(block: pa.Table, block_levels: int) -> pa.Table:
    block = block.sort_by("position")
    size = block["tree_size"][0].as_py()
    root = _tree(block["leaf"].to_pylist(), size, block_levels)[-1][0]
    known = block.select(["tree", "block"])[:1]
    return known.append_column("n_blocks", [[-(-size // FANOUT**block_levels)]]).append_column("node", [[root]])


def _swap(blocks: DataFrame, stride: int) -> DataFrame:
    """One round: blocks whose numbers differ in the digit worth ``stride`` swap roots and hash the parent."""
    digit = F.floor(F.col("block") / stride) % FANOUT
    start = F.col("block") - F.col("block") % (stride * FANOUT)
    # Where the last subtree is incomplete its last block answers for the missing ones.
    partner = F.least(F.col("block") + (F.col("slot") - digit) * stride, F.col("n_blocks") - 1)
    asked = (
        blocks.where(F.col("n_blocks") > stride)
        .select("tree", "block", "n_blocks", F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1))).alias("slot"))
        .where(start + F.col("slot") * stride < F.col("n_blocks"))
        .select("tree", "block", "slot", partner.cast("long").alias("partner"))
    )
    answers = blocks.select("tree", F.col("block").alias("partner"), F.col("node").alias("sibling"))
    runs = (
        asked.join(answers, ["tree", "partner"])
        .groupBy("tree", "block")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "sibling"))).alias("run"))
    )

    def joined(keep) -> Column:
        return F.array_join(F.transform(F.filter("run", keep), lambda s: s["sibling"]), "")

    def longer(column: str, keep) -> Column:
        return F.when(F.col("run").isNull(), F.col(column)).otherwise(F.concat(column, F.array(joined(keep))))

    return blocks.join(runs, ["tree", "block"], "left").select(
        "tree",
        "block",
        "n_blocks",
        F.coalesce(F.sha2(joined(lambda s: F.lit(True)), 256), "node").alias("node"),
        longer("before", lambda s: s["slot"] < digit).alias("before"),
        longer("after", lambda s: s["slot"] > digit).alias("after"),
    )


def _block_proofs(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Per block of each tree: the tree's root as ``node`` and the proof from the block's root upwards."""
    none = F.array().cast("array<string>")
    blocks = (
        leaves.select("tree", "block", "position", "tree_size", "leaf")
        .groupBy("tree", "block")
        .applyInArrow(lambda b: _block_root(b, block_levels), "tree long, block long, n_blocks long, node string")
        .select("*", none.alias("before"), none.alias("after"))
    )
    blocks = materialize(blocks, "subtree-roots")
    widest, stride = blocks.agg(F.max("n_blocks")).first()[0] or 0, 1
    while stride < widest:
        blocks = materialize(_swap(blocks, stride), "subtree-roots")
        stride *= FANOUT
    return blocks


def _leaf_proofs(leaves: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    """The proof of every leaf of a block: its siblings inside the block, then those above it."""
    leaves, upper = leaves.sort_by("position"), above.to_pylist()[0]
    levels = _tree(leaves["leaf"].to_pylist(), leaves["tree_size"][0].as_py(), block_levels)[:-1]
    known = [_siblings(nodes) for nodes in levels]
    proved = leaves.drop_columns(["tree", "block", "position", "tree_size"])
    for name in ("subroot", "root"):
        proved = proved.append_column(name, pa.repeat(upper[name], len(leaves)))
    for k, name in enumerate(("before", "after")):
        rows = [[side[k][i // FANOUT**h] for h, side in enumerate(known)] + upper[name] for i in range(len(leaves))]
        proved = proved.append_column(name, pa.array(rows, pa.list_(pa.string())))
    return proved


def prove(rows: DataFrame, group: str, order: str, digest: str = "leaf", block_levels: int = 4) -> DataFrame:
    """``rows`` with the root of their group, the root of all and each row's proof.

    ``digest`` names the column of leaf digests.  Leaves are ordered by ``order``
    within ``group``, and groups by value.  Adds ``subroot``, ``root`` and the arrays
    ``before`` and ``after``: the digests to put on either side, level by level.
    One task holds a block of ``8**block_levels`` leaves.
    """
    block_size = FANOUT**block_levels

    def leaf_proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
        return _leaf_proofs(leaves, above, block_levels)

    names = rows.columns
    inner = [f"c{i}" for i in range(len(names))]
    g, o, d = (inner[names.index(c)] for c in (group, order, digest))
    sort = [F.col(g).asc_nulls_first(), F.col(o).asc_nulls_first(), F.col(d).asc_nulls_first()]
    # Written first, as sorting reads its input twice and the digests rest on whole texts.
    numbered = number_rows(materialize(rows.toDF(*inner), "leaves"), sort, "number")

    # Groups lie one after the other, so their first numbers give their order too.
    sizes = numbered.groupBy(g).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("tree_size"))
    trees = number_rows(sizes.withColumnRenamed(g, "group"), [F.col("first")], "tree")
    position = F.col("number") - F.col("first")
    leaves = numbered.join(trees, F.col(g).eqNullSafe(F.col("group"))).select(
        "tree",
        F.floor(position / block_size).alias("block"),
        position.alias("position"),
        "tree_size",
        F.col(d).alias("leaf"),
        *[c for c in inner if c != d],
    )
    blocks = _block_proofs(leaves, block_levels)

    roots = blocks.where("block = 0").select("tree", F.col("node").alias("leaf"))
    n_trees = trees.count()
    position = F.col("tree") - 1
    tops = roots.select(
        F.lit(0).cast("long").alias("tree"),
        F.floor(position / block_size).alias("block"),
        position.alias("position"),
        F.lit(n_trees).cast("long").alias("tree_size"),
        "leaf",
    )
    proof = "subroot string, root string, before array<string>, after array<string>"
    top_blocks = _block_proofs(tops, block_levels).withColumns({"subroot": F.col("node"), "root": F.col("node")})
    group_proofs = (
        tops.withColumn("group_tree", F.col("position") + 1)
        .groupBy("tree", "block")
        .cogroup(top_blocks.groupBy("tree", "block"))
        .applyInArrow(leaf_proofs, f"leaf string, group_tree long, {proof}")
        .select(F.col("group_tree").alias("tree"), "root", F.col("before").alias("b"), F.col("after").alias("a"))
    )
    above = blocks.join(group_proofs, "tree").select(
        "tree",
        "block",
        F.col("node").alias("subroot"),
        "root",
        F.concat("before", "b").alias("before"),
        F.concat("after", "a").alias("after"),
    )
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    carried = ", ".join(f"{i} {types[c]}" for i, c in zip(inner, names) if i != d)
    proved = (
        leaves.groupBy("tree", "block")
        .cogroup(above.groupBy("tree", "block"))
        .applyInArrow(leaf_proofs, f"leaf string, {carried}, {proof}")
    )
    own = [F.col("leaf" if i == d else i).alias(c) for i, c in zip(inner, names)]
    return proved.select(*own, "subroot", "root", "before", "after")


def proof_digest(before: Column, after: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), ""), 256)


def folded_root(leaf: Column, before: Column, after: Column) -> Column:
    """The root that follows from a row's digest and its proof; another root means another row."""
    return F.aggregate(
        F.arrays_zip(before.alias("before"), after.alias("after")),
        leaf,
        lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256),
    )

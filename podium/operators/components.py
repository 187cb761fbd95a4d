"""Connected components of a graph whose edges are a table.

Edges are rewritten until every node points straight at the smallest node of its
component.  Each pass first links a node's larger neighbours to its smallest one,
then its smaller neighbours, so the number of passes grows with the logarithm of
the longest chain.  A pass is aggregations and joins only: the neighbours of a
node are never gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import materialize


def _link_larger(edges: DataFrame) -> DataFrame:
    """Points the larger neighbours of each node at the smallest of the node and its neighbours."""
    both = edges.union(edges.select("low", "node")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    linked = both.join(smallest, "node").where(F.col("other") > F.col("node"))
    return linked.select(F.col("other").alias("node"), F.least("node", "least").alias("low")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Points each node and its smaller neighbours at the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("low").alias("least"))
    others = edges.join(smallest, "node").where(F.col("low") > F.col("least")).select("low", "least")
    return others.union(smallest).toDF("node", "low").distinct()


def smallest_in_component(edges: DataFrame) -> DataFrame:
    """(node, low): the smallest node of the component of every node that isn't itself the smallest.

    ``edges`` has two columns of one orderable type, in any direction; loops,
    repeats and nulls are ignored.
    """
    a, b = edges.columns
    current = materialize(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(),
        "edges",
    )
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))]
    before, now = None, current.agg(*digest).first()
    while now != before:
        current = materialize(_link_smaller(_link_larger(current)), "edges")
        before, now = now, current.agg(*digest).first()
    return current

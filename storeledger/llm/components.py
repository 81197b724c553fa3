"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as ``(node, component)``.

    ``links`` has two columns of comparable node ids, in either order; repeated
    links and links of a node to itself do no harm. Nodes without a link to
    another node are not returned, nor is the smallest node of a component.

    Rounds of two steps turn every component into a star around its smallest
    node: first each node's larger neighbours are tied to its smallest one,
    then its smaller neighbours. A node is only ever met with one aggregated
    value, so a node with very many links makes no large group. The number of
    rounds grows with the logarithm of the longest path; each round's links are
    written to the shared folder, which cuts the lineage.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    edges, before = _settled(edges)
    while True:
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("other")).select(
            "node", F.least("node", "other").alias("least"))
        larger = (both.join(least, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where("component <> least").select("component", "least")
        edges, after = _settled(smaller.union(least).distinct().toDF("node", "component"))
        if after == before:
            return edges
        before = after


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written down, with a digest that is equal only for equal sets of links."""
    edges = materialize(edges, "links")
    digest = F.xxhash64("node", "component")
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(digest),
                                  F.sum(F.shiftright(digest, 20))).first())

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diceforge.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two non-null columns, the ends of each link; repeated, reversed and self links
    are harmless. Returns (``node``, ``component``), a row per node that has a link to another.

    Links are rewired to ever smaller neighbours, first a node's larger neighbours and then its
    smaller ones, until each component is a star around its smallest node. That takes a number of
    passes that grows with the logarithm of a component's size, and no pass gathers a component.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = cut_lineage(
        links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    )
    before = _signature(edges)
    while before[0]:
        edges = cut_lineage(_to_smallest_below(_to_smallest_around(edges)))
        after = _signature(edges)
        if after == before:
            break
        before = after
    stars = edges.select("node", F.col("near").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _to_smallest_around(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it, or to itself."""
    both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    smallest = both.groupBy("node").agg(F.min("near").alias("near")).select(
        "node", F.least("node", "near").alias("smallest")
    )
    larger = edges.select(F.col("near").alias("node"), F.col("node").alias("far"))
    return larger.join(smallest, "node").select(F.col("far").alias("node"), F.col("smallest").alias("near")).distinct()


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy("node").agg(F.min("near").alias("smallest"))
    siblings = edges.join(smallest, "node").filter("near != smallest").select(F.col("near").alias("node"), "smallest")
    return siblings.unionByName(smallest).distinct().withColumnRenamed("smallest", "near")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())

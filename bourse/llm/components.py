"""Connected components of a link table, by alternating stars.

Each pass hangs the larger neighbours of every node on its smallest neighbour, then the smaller
ones. The passes end when every node points straight at the smallest node of its component,
after about log(longest path) of them. Neighbours are never gathered: a node's smallest neighbour is a
``min`` with map-side combine, and the joins that use it can be split when one node has many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.stored import cut


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def _smallest(edges: DataFrame) -> DataFrame:
    return cut(edges.groupBy("u").agg(F.min("v").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Links may repeat, run either way or join a node to itself. Nodes without links don't appear.
    Links with a null end are ignored.
    """
    edges = cut(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = cut(
            both.join(_smallest(both), "u")
            .filter("v > u")
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
            .distinct()
        )
        low = _smallest(larger)
        edges = cut(
            larger.join(low, "u")
            .filter("v <> low")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(low.select("u", F.col("low").alias("v")))
            .distinct()
        )
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

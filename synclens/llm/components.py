"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclens.llm.text import materialise


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge ``a, b`` with ``least``, the smallest node next to ``a`` or ``a`` itself."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``id, component``, for all but that node.

    ``edges`` has the nodes ``a`` and ``b``.  Every round first ties each node's larger
    neighbours, then its smaller ones, to the smallest (alternating large and small stars), and
    ends with at most one star per component.  A node's neighbours are only ever reduced to a
    minimum and joined back, so nodes with very many edges are no burden.
    """
    edges = materialise(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    def content() -> tuple:
        return edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()

    state = content()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = _nearest(large.distinct())
        small = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            near.select("a", F.col("least").alias("b")))
        edges = materialise(small.filter("a <> b").distinct(), "edges")
        now = content()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now

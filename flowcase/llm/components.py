"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.frames import cut, join_summary


def _attach_to_least(edges: DataFrame) -> DataFrame:
    """Each (node, neighbour) with the least of the node and its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return join_summary(edges, least, "a")


def _pairs(frame: DataFrame, *pairs: tuple[str, str], names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """One output row for each of the column pairs of every row."""
    return frame.select(F.inline(F.array(*(F.struct(*(F.col(c).alias(n) for c, n in zip(p, names))) for p in pairs))))


def _contract(edges: DataFrame) -> DataFrame:
    large = _attach_to_least(_pairs(edges, ("a", "b"), ("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = large.where("a != b").distinct()
    return _pairs(_attach_to_least(large), ("b", "least"), ("a", "least")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of the links (a, b); component is its least reachable id.

    Every pass hangs each node's neighbours on the least of them, first the
    larger ones, then the smaller, until each component is one star.  The graph
    stays distributed; the driver sees a row count and a checksum per pass.
    An empty link table gives an empty result.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen or not now[0]:
            break
        seen, edges = now, cut(_contract(edges))
    return _pairs(edges, ("a", "b"), ("b", "b"), names=("id", "component")).distinct()

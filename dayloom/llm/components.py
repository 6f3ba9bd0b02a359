"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.scratch import Scratch


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    With ``larger`` only neighbours above the node move, otherwise only those below; the two
    in turn shrink every component to a star around its smallest node.
    """
    if larger:
        near = links.union(links.select("b", "a"))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = near.join(lowest, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select("b", "low").union(lowest.select("a", "low")).toDF("a", "b")
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the component's smallest node.

    Every round stores its links, which are never more than the links given, and counts
    them with a checksum; a round that changes nothing ends the search.
    """
    links = scratch.save(links.filter("a <> b").select("a", "b").distinct(), f"{name}-0")
    before, k = None, 0
    while True:
        k += 1
        links = scratch.save(_star(_star(links, True), False), f"{name}-{k}")
        scratch.drop(f"{name}-{k - 1}")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.toDF("node", "root").union(roots)

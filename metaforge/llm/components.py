"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.llm.storage import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node of its component.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours. That ends in stars around the smallest
    nodes, after a number of steps that grows with the logarithm of the graph. Each step
    is a few joins and minima, and is written to ``folder``. Returns (node, class), with
    the smallest nodes themselves left out.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = stored(edges, f"{folder}/0"), None
    for step in count(1):
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 32))).first()
        if state == seen or not state[0]:
            return edges.toDF("node", "class")
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("to"))
        smaller = larger.join(least, "a").where("b <> to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        edges = stored(smaller.union(least).distinct(), f"{folder}/{step}")

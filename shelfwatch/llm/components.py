"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.common import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node that its edges reach.

    ``edges`` has two ``long`` columns in any order, repeats and loops
    allowed.  The result has one row ``node, component`` for each node that
    is not itself the smallest of its component; all other nodes stand for
    themselves.  No edges give no rows.

    The large-star and small-star steps alternate: each node hands its
    smallest neighbour to the larger ones, then to the smaller ones, until
    every component is a star around its smallest node.  Minima are combined
    before the shuffle, and a node with very many edges meets its one-row
    minimum in a plain join, which adaptive execution can split.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    links, before = checkpoint(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = checkpoint(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())

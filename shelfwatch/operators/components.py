"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """``node, component`` for every end of the links ``a, b``; a component is named after its smallest node.

    Each pass moves every node to its smallest neighbour, if that is smaller,
    and carries the links along.  Links whose ends have met go, so the graph
    shrinks until none is left; a node with very many links is no different,
    since the smallest neighbour is an aggregate.  The moves of all passes are
    then followed from the last to the first.  ``path`` is a folder for the
    tables of the passes, which cut the lineage.
    """
    spark = links.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    moves, links = [], saved(tidy(links), "links-0")
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
        moves.append(saved(to, f"moves-{len(moves)}"))
        for end in ("a", "b"):
            moved = moves[-1].select(F.col("node").alias(end), F.col("component").alias("_to"))
            links = links.join(moved, end).drop(end).withColumnRenamed("_to", end)
        links = saved(tidy(links), f"links-{len(moves)}")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("_last"))
        found = moves.pop().join(later, "component", "left").select("node", F.coalesce("_last", "component").alias("component"))
    return found

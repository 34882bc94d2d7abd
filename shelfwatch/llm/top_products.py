"""Exact search for the largest inner products, by branch and bound in ball trees.

The candidates are dealt into shards and each shard builds a ball tree.  No
point of a ball can have a larger product with a query than
``query . centre + |query| * radius``, so a query visits nodes in the order of
that bound and stops when it falls below its current k-th best score.  Each
query first searches one shard; the score it finds there is where the search
of all other shards starts.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.common import checkpoint
from shelfwatch.llm.near_vectors import finite

SHARD = 16_384  # candidates in a tree
QUERIES = 4_096  # queries in a task
LEAF = 128
NOTHING = -(2**63)


class BallTree:
    """Points split at the median of their widest direction until ``LEAF`` remain."""

    def __init__(self, points: np.ndarray):
        self.points, self.order = points, np.arange(len(points))
        self.nodes: list[tuple[int, int, int]] = []  # first, last, left child (the right one follows it); -1 at a leaf
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self._add(0, len(points))
        k = 0
        while k < len(self.nodes):
            first, last, _ = self.nodes[k]
            if last - first > LEAF and points.shape[1]:  # vectors without components are all alike
                own = self.order[first:last]
                spread = points[own]
                middle = (last - first) // 2
                self.order[first:last] = own[np.argpartition(spread[:, np.ptp(spread, axis=0).argmax()], middle)]
                self.nodes[k] = (first, last, len(self.nodes))
                self._add(first, first + middle)
                self._add(first + middle, last)
            k += 1
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _add(self, first: int, last: int) -> None:
        own = self.points[self.order[first:last]]
        centre = own.mean(axis=0)
        self.nodes.append((first, last, -1))
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())))

    def search(self, query: np.ndarray, k: int, own_id: int, ids: np.ndarray, floor: float) -> list[tuple[float, int]]:
        """The k best ``(score, -id)`` at or above ``floor``, without the query's own row."""
        bound = self.centres @ query + self.radii * np.linalg.norm(query)
        bound += 1e-9 * (np.abs(bound) + np.abs(self.centres) @ np.abs(query) + 1)  # rounding must not hide a tie
        best: list[tuple[float, int]] = []
        queue = [(-bound[0], 0)]
        while queue and -queue[0][0] >= floor:
            first, last, left = self.nodes[heapq.heappop(queue)[1]]
            if left >= 0:
                for child in (left, left + 1):
                    heapq.heappush(queue, (-bound[child], child))
                continue
            rows = self.order[first:last]
            scores = self.points[rows] @ query
            for i in np.nonzero(scores >= floor)[0]:
                if ids[rows[i]] != own_id:
                    item = (float(scores[i]), -int(ids[rows[i]]))
                    heapq.heappush(best, item) if len(best) < k else heapq.heappushpop(best, item)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return best


def _search(part: pd.DataFrame, k: int) -> pd.DataFrame:
    """One shard against one block of queries."""
    asks, there = part[part["asks"]], part[~part["asks"]]
    out = []
    if len(asks) and len(there):
        tree, ids = BallTree(np.stack(there["vector"].to_numpy()).astype(np.float64)), there["vec_id"].to_numpy(np.int64)
        for own, vector, floor in zip(asks["vec_id"], asks["vector"], asks["floor"]):
            out += [(own, -i, int(s)) for s, i in tree.search(np.asarray(vector, np.float64), k, own, ids, floor)]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
                 embedding: str = "embedding", shard: int = SHARD) -> DataFrame:
    """The ``k`` rows with the largest integer inner product, for every row where ``is_query`` holds.

    Components become ``floor(scale * x)``.  Returns ``query_id, rank, vec_id,
    score``; equal scores rank the smaller id first, and a query never finds
    its own id.  Shards and blocks of queries have bounded sizes, so each task
    does too.

    Vectors that are NULL or hold NULL or non-finite components, and rows
    without an id, take no part.  Vectors of different length are not
    compared.  Repeated ids count once, with the row whose vector sorts
    first.  Scores are exact below 2**53.  No queries or no other rows give
    no result rows; other columns are ignored.
    """
    rows = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(finite(F.col("vector")) & F.col("vec_id").isNotNull())
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))
    rows = checkpoint(rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(n / shard)), max(1, math.ceil(asked / QUERIES))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    there = (rows.select("vec_id", "vector", F.lit(False).alias("asks"), F.lit(0.0).alias("floor"), home.alias("shard"))
             .withColumn("block", every(blocks)))
    asks = rows.where("asks").withColumn("block", block).withColumn("home", home)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def run(questions: DataFrame) -> DataFrame:
        dealt = there.unionByName(questions.select("vec_id", "vector", "asks", "floor", "shard", "block"))
        return (dealt.groupBy(F.size("vector").alias("dim"), "shard", "block")
                .applyInPandas(lambda part: _search(part, k), "query_id long, vec_id long, score long"))

    found = checkpoint(run(asks.withColumns({"floor": F.lit(float("-inf")), "shard": F.col("home")})))
    if shards > 1:
        floor = (found.groupBy("query_id").agg(F.min("score").cast("double").alias("floor"), F.count("*").alias("n"))
                 .where(F.col("n") == k).select(F.col("query_id").alias("vec_id"), "floor"))
        rest = (asks.join(floor, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
                .withColumn("shard", every(shards)).where("shard <> home"))
        found = found.unionByName(run(rest))
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

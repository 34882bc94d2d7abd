"""Top-k selection over delta rows.

A global top-k is ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by one small merge.  A per-group top-k filters ``row_number``
over a window, which Spark turns into a partial group limit before the
shuffle.

Top-k over the rows of a snapshot join must not enumerate every pair of a
frequent key.  For a fixed current row the order of its pairs depends only on
the previous row's values, so at most k previous rows per key can ever be
chosen for it; ``candidates_per_key`` keeps those before the join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.keys import as_list


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """First ``k`` rows of every group in ``order``, numbered 1 to k."""
    w = Window.partitionBy(*as_list(group)).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def candidates_per_key(prev: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                       k: int) -> DataFrame:
    """At most ``k`` rows per key (NULL a key), the first in ``order``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*as_list(key)).orderBy(*order)
    return prev.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")

"""Lifecycle labels: is a row's key present in the other snapshot?

A current row is ``classical`` when the previous snapshot has its key and
``new`` otherwise; a previous row is ``classical`` when the current snapshot
has its key and ``offshelf`` otherwise.  NULL keys match NULL keys.  The other
side is reduced to its distinct keys first, so every join here is
many-to-one and no key, however frequent, multiplies rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.keys import as_list, encoded_key, join_folded
from shelfwatch.schemas import CLASSICAL, CURRENT, NEW, OFFSHELF, PREVIOUS

_HIT = "_present"


def label(rows: DataFrame, other: DataFrame, key: str, hit: str, miss: str,
          by: Sequence[str] = (), status: str = "status") -> DataFrame:
    """Add ``status``: ``hit`` when ``other`` has the row's key, else ``miss``."""
    marks = other.select(*by, key).distinct().withColumn(_HIT, F.lit(True))
    labelled = F.when(F.col(_HIT), F.lit(hit)).otherwise(F.lit(miss)).alias(status)
    return join_folded(rows, marks, key, by).select(*rows.columns, labelled)


def label_current(cur: DataFrame, prev: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    return label(cur, prev, key, CLASSICAL, NEW, by)


def label_previous(prev: DataFrame, cur: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    return label(prev, cur, key, CLASSICAL, OFFSHELF, by)


def lifecycle(cur: DataFrame, prev: DataFrame, key: str, columns: Sequence[str],
              by: Sequence[str] = ()) -> DataFrame:
    """Rows of both snapshots with ``side`` and ``status``.

    ``columns`` are the columns kept from each side, after ``side``.
    """
    cols = list(columns)
    c = label_current(cur.select(*cols), prev, key, by).select(
        F.lit(CURRENT).alias("side"), *cols, "status")
    p = label_previous(prev.select(*cols), cur, key, by).select(
        F.lit(PREVIOUS).alias("side"), *cols, "status")
    return c.unionByName(p)


def distinct_lifecycle(cur: DataFrame, prev: DataFrame, key: str,
                       by: Sequence[str] = ()) -> DataFrame:
    """Distinct keys of both snapshots with ``side`` and ``status``.

    Used for stores, whose snapshot is the set of ``sid`` values among
    product rows.  Each side is reduced once to its distinct encoded keys
    (so the largest store costs one row per map task), and each side is
    labelled by joining the other on those same columns, which reuses that
    one shuffle.
    """
    cols = as_list(by) + [key]
    enc, names = encoded_key(cur, cols, "_k")
    c = cur.select(*enc).distinct()
    enc, _ = encoded_key(prev, cols, "_k")
    p = prev.select(*enc).distinct()
    decoded = [F.when(F.col(f"_kn{i}"), F.lit(None)).otherwise(F.col(f"_kv{i}"))
               .cast(cur.schema[col].dataType).alias(col) for i, col in enumerate(cols)]

    def side(rows: DataFrame, other: DataFrame, name: str, hit: str, miss: str) -> DataFrame:
        marked = rows.join(other.withColumn(_HIT, F.lit(True)), names, "left")
        return marked.select(F.lit(name).alias("side"), *decoded,
                             F.when(F.col(_HIT), F.lit(hit)).otherwise(F.lit(miss)).alias("status"))

    return side(c, p, CURRENT, CLASSICAL, NEW).unionByName(side(p, c, PREVIOUS, CLASSICAL, OFFSHELF))

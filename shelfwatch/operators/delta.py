"""Period deltas: previous counters joined onto current rows.

``pair_join`` builds the row-level delta table: each current row pairs with
every previous row of its key (NULL matching NULL); an unmatched current row
appears once as ``new`` with a zero baseline.  That output is the pairs
themselves, so its size follows the key multiplicity.

Reports that only aggregate over the delta table use ``weighted_delta``
instead.  It first reduces the previous snapshot to one row per key (row
count, sums and non-NULL counts of the counters) and joins that onto the
current rows.  Each current row then carries ``_w``, the number of delta rows
it stands for, and the exact sum of its delta counters over those rows.
Every strict sum, mean, share and distinct count of the reports follows from
these columns, and the join is many-to-one, so a key that holds a large part
of both snapshots (such as a NULL id) never multiplies rows.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.keys import as_list, join_folded, null_safe_match, prefixed
from shelfwatch.schemas import CLASSICAL, NEW

_P = "_prev_"
W = "_w"


def pair_join(cur: DataFrame, prev: DataFrame, key, carry: Sequence[str],
              deltas: Mapping[str, str], by: Sequence[str] = (),
              status: str = "status") -> DataFrame:
    """Current rows with ``status``, ``<c>_prev`` for ``carry`` and ``deltas``.

    ``deltas`` maps a counter to the name of its change, e.g.
    ``{"sales": "newsales"}``.  Previous values are 0 on ``new`` rows; a
    matched NULL stays NULL, and a change is NULL when either side is.
    """
    cols = as_list(by) + as_list(key)
    carried = [c for c in carry if c not in cols]
    right = prev.select(*cols, *carried).withColumn("_matched", F.lit(True))
    right = prefixed(right, cols + carried, _P)
    joined = cur.join(right, null_safe_match(cur, right, cols, _P), "left")
    matched = F.col("_matched").isNotNull()
    prev_cols = [
        F.when(matched, F.col(_P + c))
        .otherwise(F.lit(0).cast(prev.schema[c].dataType)).alias(f"{c}_prev")
        for c in carried
    ]
    base = joined.select(
        *[cur[c] for c in cur.columns],
        F.when(matched, F.lit(CLASSICAL)).otherwise(F.lit(NEW)).alias(status),
        *prev_cols,
    )
    return base.select("*", *[(F.col(c) - F.col(f"{c}_prev")).alias(d) for c, d in deltas.items()])


def previous_by_key(prev: DataFrame, key: str, counters: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """One row per previous key: row count, sums and non-NULL counts.

    Spark computes it as a partial aggregate before the shuffle, so a hot
    key costs one row per map task.
    """
    aggs = [F.count(F.lit(1)).alias("_m")]
    for c in counters:
        aggs += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    return prev.groupBy(*by, key).agg(*aggs)


def weighted_delta(cur: DataFrame, prev: DataFrame, key: str, deltas: Mapping[str, str],
                   by: Sequence[str] = (), status: str = "status") -> DataFrame:
    """One row per current row standing for all its delta rows.

    Adds ``status``, ``_w`` (its number of delta rows: matched previous
    rows, or 1 when new) and, for each counter ``c`` with change name ``d``,
    ``d`` = the exact sum of ``c - c_prev`` over those delta rows, NULL when
    any of them is NULL, plus ``d_nn`` and ``d_nn_sum``, the number and sum
    of its non-NULL delta values.  A counter's own total over the delta
    rows is ``c * _w``.
    """
    joined = join_folded(cur, previous_by_key(prev, key, list(deltas), by), key, by)
    matched = F.col("_m").isNotNull()
    w = F.coalesce(F.col("_m"), F.lit(1)).cast("long")
    outs = []
    for c, d in deltas.items():
        prev_sum = (F.when(~matched, F.lit(0))
                    .when(F.col(f"_n_{c}") == F.col("_m"), F.col(f"_s_{c}")))
        outs.append((F.col(c) * w - prev_sum).alias(d))
        # Non-NULL delta rows and their sum, for means that skip NULLs.
        nn = F.when(F.col(c).isNull(), F.lit(0)).when(matched, F.col(f"_n_{c}")).otherwise(F.lit(1))
        nn_sum = F.col(c) * nn - F.when(matched, F.coalesce(F.col(f"_s_{c}"), F.lit(0))).otherwise(0)
        outs.append(nn.cast("long").alias(f"{d}_nn"))
        outs.append(F.when(nn > 0, nn_sum).alias(f"{d}_nn_sum"))
    return joined.select(
        *cur.columns,
        F.when(matched, F.lit(CLASSICAL)).otherwise(F.lit(NEW)).alias(status),
        w.alias(W),
        *outs,
    )

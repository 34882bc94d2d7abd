"""Exact quantiles per group without buffering a group in memory.

Spark's exact ``percentile`` holds every value of a group in memory.  Here
repeated values are folded first and the rank of each distinct (group, value)
comes from ``compare_to_points``, whose sort can spill: the
value covers the 0-based ranks from the number of smaller values up to that
plus the number of equal ones.  The quantile ``p`` of ``n`` values lies at
rank ``h = (n - 1) * p`` and is interpolated linearly between the values at
ranks ``floor(h)`` and ``ceil(h)``, the definition of Spark's ``percentile``
and of ``quantile_cont`` elsewhere.  Each group then keeps only the few
distinct values that hold those ranks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.compare import compare_to_points
from shelfwatch.operators.keys import as_list


def _name(p: float) -> str:
    return "q" + f"{p:g}".replace(".", "_")


def exact_quantiles(df: DataFrame, group: str | Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Per group with a non-NULL integral ``value``: ``n`` and one column ``q<p>`` per probability.

    ``q0_5`` is the median, ``q0_25`` the lower quartile, and so on.  NULL
    values are skipped; a NULL group value is a group of its own.
    """
    keys = as_list(group)
    known = df.select(*keys, value).where(F.col(value).isNotNull())
    ranked = compare_to_points(known, known, keys, value)
    lo_rank = F.col("_lt")
    hi_rank = F.col("_lt") + F.col("_eq")
    n = F.col("_m")
    aggs = [F.max(n).alias("n")]
    for p in probs:
        h = (n - 1).cast("double") * F.lit(float(p))
        for edge, r in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            holds = (lo_rank <= r) & (r < hi_rank)
            aggs.append(F.max(F.when(holds, F.col(value))).alias(f"_{edge}_{_name(p)}"))
        aggs.append(F.max(F.when(lo_rank <= F.floor(h), h - F.floor(h))).alias(f"_frac_{_name(p)}"))
    per = ranked.groupBy(*keys).agg(*aggs)
    out = []
    for p in probs:
        lo, hi, frac = (F.col(f"_{e}_{_name(p)}") for e in ("lo", "hi", "frac"))
        out.append((lo + (hi - lo) * frac).alias(_name(p)))
    return per.select(*keys, "n", *out)

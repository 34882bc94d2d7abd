"""Exact comparison counts between the values of two snapshots of a key.

For every distinct (key, value) of a probe table, ``compare_to_points``
counts the rows of a point table with the same key whose value is smaller,
equal or greater, and sums the smaller and the greater values.  This is what
a join of every probe row with every point row of its key would aggregate
to, but the pairs are never formed.

Both tables are first folded to distinct (key, value) rows, so a key that
holds a large part of both costs only its distinct values.  Two running sums
per key, one from the smallest value up and one from the largest down, then
give all counts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.keys import as_list

# Output columns of compare_to_points besides the key and the value.
COUNT_COLUMNS = ["_m", "_lt", "_lt_sum", "_eq", "_gt", "_gt_sum"]


def compare_to_points(probes: DataFrame, points: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """Per distinct (key, non-NULL value) of ``probes``: how the key's point rows compare to it.

    ``value`` must be an integral column.  Returns the key columns, ``value``
    and, over the rows of ``points`` with the same key (NULL matching NULL):
    ``_m`` all of them; ``_lt``, ``_eq`` and ``_gt`` those with a non-NULL
    value smaller than, equal to and greater than the probe's; ``_lt_sum``
    and ``_gt_sum`` the sums of the smaller and of the greater values.
    """
    key = as_list(key)
    v = F.col(value).cast("long").alias(value)
    both = (points.select(*key, v, F.lit(True).alias("_point"))
            .unionByName(probes.select(*key, v, F.lit(False).alias("_point")).where(F.col(value).isNotNull())))
    known = F.col("_point") & F.col(value).isNotNull()
    folded = both.groupBy(*key, value).agg(
        F.count_if("_point").alias("_n"),
        F.count_if(known).alias("_eq"),
        F.coalesce(F.sum(F.when(known, F.col(value))), F.lit(0)).alias("_s"),
        F.bool_or(~F.col("_point")).alias("_probe"))

    def running(column: str, order):
        window = Window.partitionBy(*key).orderBy(order)
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    up, down = F.asc_nulls_first(value), F.desc_nulls_last(value)
    out = folded.select(
        *key, value, "_probe", "_eq",
        (running("_eq", up) - F.col("_eq")).alias("_lt"), (running("_s", up) - F.col("_s")).alias("_lt_sum"),
        (running("_eq", down) - F.col("_eq")).alias("_gt"), (running("_s", down) - F.col("_s")).alias("_gt_sum"),
        running("_n", up).alias("_up_to"))
    return (out.where("_probe").withColumn("_m", F.col("_up_to") + F.col("_gt"))
            .select(*key, value, *COUNT_COLUMNS))

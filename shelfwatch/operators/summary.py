"""Grouped summaries with a total row, shares of the whole and level counts."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import row_count

IS_TOTAL = "is_total"


def summary_with_total(df: DataFrame, key: str, measures: Mapping[str, Column],
                       total_only: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per ``key`` value plus a total row, from a single ``rollup``.

    The total row has ``key`` NULL and ``is_total`` true, which tells it from
    a real NULL group.  ``total_only`` measures replace a measure on the
    total row only (for example a mean of the non-NULL group values).
    Spark computes the grouping sets with partial aggregates, so the total
    costs one row per map task.  No rows come back for empty input.
    """
    total_only = dict(total_only or {})
    g = F.grouping(key) == 1
    aggs = []
    for name, m in measures.items():
        if name in total_only:
            m = F.when(g, total_only.pop(name)).otherwise(m)
        aggs.append(m.alias(name))
    return df.rollup(key).agg(*aggs, g.alias(IS_TOTAL))


def with_whole(summary: DataFrame, names: Sequence[str], prefix: str = "whole_") -> DataFrame:
    """Attach the total row's value of each of ``names`` to every row.

    The window has no partition key, so it is used only on summaries whose
    group count is bounded by a small domain (statuses, grade values,
    categories), never on per-store or per-product tables.
    """
    everything = Window.partitionBy()
    return summary.select(
        "*", *[F.max(F.when(F.col(IS_TOTAL), F.col(n))).over(everything).alias(prefix + n)
               for n in names])


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row table of whole-table values to every row.

    ``totals`` is a global aggregate, exactly one row, so broadcasting it is
    bounded regardless of the data size.
    """
    return df.crossJoin(F.broadcast(totals))


def frequency_table(df: DataFrame, column: str, levels: Sequence[str], count: Column | None = None,
                    name: str = "freq") -> DataFrame:
    """Count per level, listing every level, with 0 where no row has it.

    ``column`` takes values from a small fixed domain (the levels, perhaps
    NULL), so the counts have a handful of rows and are broadcast onto the
    level list.
    """
    spark = df.sparkSession
    lv = spark.createDataFrame([(i, v) for i, v in enumerate(levels)], f"_pos int, {column} string")
    counts = df.groupBy(column).agg((count if count is not None else row_count()).alias(name))
    return (lv.join(F.broadcast(counts), column, "left")
            .select(column, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name), "_pos")
            .orderBy("_pos").drop("_pos"))

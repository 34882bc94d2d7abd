"""Codes for the values of columns, in the order of the values.

A code is a value's position among all distinct values of its column, so it needs
a ranking of everything.  Spark would do that with an unpartitioned window in one
task.  Here the distinct values are dealt into ranges and sorted within each.  A
value's position in its range, plus the sizes of the ranges before it, is its rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_LEVELS = 1_000_000  # dictionaries up to this size are sent to every executor
_IN_RANGE = 33  # bits that monotonically_increasing_id keeps for the position within a partition


def rank_rows(df: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """``df`` with the position of each row in the given ascending order as ``rank``, from 1 on.

    The sorted rows are written to ``path``, since their dealing into ranges
    rests on a sample and must not change between the two passes.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed.write.mode("overwrite").parquet(path)
    rows = df.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_range", F.shiftright("_place", _IN_RANGE))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_range").agg(F.count("*").alias("n"))  # one row for each partition
    ranges = ranges.select("_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_place").bitwiseAND(2**_IN_RANGE - 1) + 1
    return rows.join(F.broadcast(ranges), "_range").withColumn("rank", rank).drop("_range", "_place", "_before")


def save_levels(df: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """Write the dictionary of each column and return them all: ``column, number, text, code``.

    The levels of a column are its distinct non-NULL values in ascending
    order: numbers by value (in ``number``), text by code point (in
    ``text``).  Codes count from 1.  All columns are ranked in one pass.
    Dictionaries lie in ``path/levels/column=<name>``.
    """
    def value(column: str) -> Column:
        text = dict(df.dtypes)[column] == "string"
        return F.struct(F.lit(column).alias("column"), (F.lit(None) if text else F.col(column)).cast("long").alias("number"),
                        (F.col(column) if text else F.lit(None)).cast("string").alias("text"))

    levels = df.select(F.inline(F.array(*map(value, columns)))).where("number IS NOT NULL OR text IS NOT NULL").distinct()
    ranked = rank_rows(levels, ["column", "number", "text"], f"{path.rstrip('/')}/sorted")
    first = F.broadcast(ranked.groupBy("column").agg(F.min("rank").alias("first")))  # one row for each column
    coded = ranked.join(first, "column").select("column", "number", "text", (F.col("rank") - F.col("first") + 1).alias("code"))
    coded.write.mode("overwrite").partitionBy("column").parquet(f"{path.rstrip('/')}/levels")
    return df.sparkSession.read.schema("number long, text string, code long, column string").parquet(f"{path.rstrip('/')}/levels")


def encode(df: DataFrame, levels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by ``<column>_code`` from its dictionary; NULL stays NULL.

    Small dictionaries come first and leave the rows where they are.  Each
    large one deals all rows anew, so texts are replaced before numbers.
    """
    sizes = {r["column"]: r["n"] for r in levels.groupBy("column").agg(F.max("code").alias("n")).collect()}  # one row for each column
    text = {c for c, kind in df.dtypes if kind == "string"}
    small = {c for c in columns if sizes.get(c, 0) <= BROADCAST_LEVELS}
    codes = [f"{c}_code" for c in columns]
    kept = [c for c in df.columns if c not in columns]
    for c in sorted(columns, key=lambda c: (c not in small, c not in text)):
        level = levels.where(F.col("column") == c).select(F.col("text" if c in text else "number").alias("_value"), F.col("code").alias(f"{c}_code"))
        df = df.join(F.broadcast(level) if c in small else level, F.col(c) == F.col("_value"), "left").drop(c, "_value")
    return df.select(*kept, *codes)

"""A saved history of products: one row per period listed at the same price, store and category.

Each saved period also keeps the crawl dates it covers.  So when rows arrive late,
or a whole crawl date does, the periods they touch can be taken apart into crawl
dates and built again, and the table ends up the same as one built from all rows at
once.  The table is partitioned by a hash of the product id, and an update rewrites
only the partitions with products that it touches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.sources.storage import path_exists, workspace, write_partitioned

VALUES = ["price", "sid", "tid2", "tid3"]
SUNDAY = 6  # as weekday() counts
BUCKETS = 64


def crawl_days(clean_sku: DataFrame) -> DataFrame:
    """``gid, date, row``: each product's row with the largest ``kid`` on each date."""
    return usable(clean_sku).groupBy("gid", "date").agg(F.max(F.struct("kid", *VALUES)).alias("row"))


def usable(clean_sku: DataFrame) -> DataFrame:
    return clean_sku.where("date IS NOT NULL AND gid IS NOT NULL")


def weekly_dates(clean_sku: DataFrame) -> list:
    """The Sundays on which the crawl has any rows, ascending; at most one for each calendar week."""
    return [r[0] for r in clean_sku.where(F.weekday("date") == SUNDAY).select("date").distinct().orderBy("date").toLocalIterator()]


def dealt(days: DataFrame, buckets: int) -> DataFrame:
    """``days`` with the number of their ``slice``, each slice in a task of its own.

    A slice has products of one bucket of the table only, so what a task makes of it
    can be written without another shuffle.  A bucket has several slices where Spark
    is set to use more tasks than there are buckets.
    """
    slices = buckets * math.ceil(int(days.sparkSession.conf.get("spark.sql.shuffle.partitions")) / buckets)
    return days.withColumn("slice", F.pmod(F.xxhash64("gid"), F.lit(slices)).cast("int")).repartitionById(slices, "slice")


def periods(days: DataFrame, weeks: list) -> DataFrame:
    """Join each product's crawl dates into periods; ``days`` are :func:`dealt` and have one row per product and date.

    A period ends where a value changes (NULL equals only NULL) or a date of
    ``weeks`` (all Sundays) passes without the product.
    """
    in_order = Window.partitionBy("slice", "gid").orderBy("date")
    rows = days.withColumn("last", F.lag(F.struct("date", "row")).over(in_order))
    sundays = F.array(*map(F.lit, weeks)).cast("array<date>")
    # Most rows follow within a week, so the list is searched only where a Sunday lies between.
    missed = (F.next_day("last.date", "SUN") < F.col("date")) & F.exists(sundays, lambda w: (w > F.col("last.date")) & (w < F.col("date")))
    same = F.col("last").isNotNull() & ~missed
    for c in VALUES:
        same = same & F.col(f"row.{c}").eqNullSafe(F.col(f"last.row.{c}"))
    rows = rows.withColumn("period", F.sum(F.when(same, 0).otherwise(1)).over(in_order))
    return rows.groupBy("slice", "gid", "period").agg(
        F.min("date").alias("valid_from"), F.max("date").alias("valid_to"), *[F.first(f"row.{c}").alias(c) for c in VALUES],
        F.array_sort(F.collect_list(F.struct("date", "row.kid"))).alias("days")).drop("period")


def update_history(spark: SparkSession, clean_sku: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the history saved at ``path`` up to date with newly loaded rows, or start it; returns :func:`read_history`.

    Rows may come late, repeat and overlap earlier loads.  Running an update
    again changes nothing.  ``buckets`` must stay the same for a table.
    """
    days, weeks = crawl_days(clean_sku), set(weekly_dates(clean_sku))
    table, calendar = f"{path.rstrip('/')}/periods", f"{path.rstrip('/')}/weeks"
    in_buckets = lambda days, weeks: periods(days, sorted(weeks)).withColumn("bucket", F.col("slice") % buckets).drop("slice")
    if path_exists(spark, table):
        known = {r[0] for r in spark.read.parquet(calendar).toLocalIterator()}
        saved = spark.read.parquet(table)
        touched = usable(clean_sku).select(F.pmod(F.xxhash64("gid"), F.lit(buckets)).cast("int").alias("bucket"))
        for week in weeks - known:  # a date that is new to the table can end periods of products without rows on it
            touched = touched.unionByName(saved.where((F.col("valid_from") < F.lit(week)) & (F.col("valid_to") > F.lit(week))).select("bucket"))
        touched = [r[0] for r in touched.distinct().toLocalIterator()]
        old = saved.where(F.col("bucket").isin(touched)).select("gid", F.explode("days").alias("day"), *VALUES)
        old = old.select("gid", "day.date", F.struct("day.kid", *VALUES).alias("row"))
        weeks |= known
        days = dealt(days.unionByName(old), buckets).groupBy("slice", "gid", "date").agg(F.max("row").alias("row"))
        # The new partitions are written aside first, since they are computed from the ones that they replace.
        aside, rows = workspace(spark, "product_history_update"), in_buckets(days, weeks)
        write_partitioned(rows, aside, ("bucket",), dealt=True)
        rows = spark.read.schema(rows.schema).parquet(aside)
    else:
        rows = in_buckets(dealt(days, buckets), weeks)
    write_partitioned(rows, table, ("bucket",), dealt=True)
    spark.createDataFrame([(w, w) for w in sorted(weeks)], "week date, date date").coalesce(1).write.mode("overwrite").partitionBy("date").option(
        "partitionOverwriteMode", "dynamic").parquet(calendar)
    return read_history(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The saved periods: ``gid, valid_from, valid_to, price, sid, tid2, tid3``."""
    return spark.read.parquet(f"{path.rstrip('/')}/periods").select("gid", "valid_from", "valid_to", *VALUES)

"""Weekly product rows with missing weeks and values filled in from neighbouring crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.operators.newest import newest_rows
from shelfwatch.plans.product_history import weekly_dates
from shelfwatch.sources.storage import write_partitioned
from shelfwatch.sources.tables import CrawlTable

FILLED = ["sales", "likes", "price", "sid", "tid2", "tid3"]


def with_missing_weeks(days: DataFrame, weeks: list) -> DataFrame:
    """The weekly rows, and one for each of ``weeks`` that a product misses between two of them; ``listed`` is false there.

    ``days`` has one row per product and date, mid-week crawls included, with
    the date of the next row as ``_next``, whether the product has a weekly row
    up to this one and after it as ``_between``, and for each column the value
    to fill in as ``_<column>``.
    """
    every = F.array(*map(F.lit, weeks)).cast("array<date>")
    missing = F.when(F.col("_between"), F.filter(every, lambda w: (w > F.col("date")) & (w < F.col("_next"))))
    dates = F.concat(F.array("date"), F.coalesce(missing, F.array().cast("array<date>")))
    rows = days.select("*", F.posexplode(dates).alias("_gap", "_date")).where(F.array_contains(every, F.col("_date")))
    own = {c: F.when(F.col("_gap") == 0, F.col(c)) for c in FILLED}
    filled = [F.when(own[c].isNull() & F.col(f"_{c}").isNotNull(), F.struct(F.lit(c).alias("column"), f"_{c}.value", f"_{c}.source_date")) for c in FILLED]
    return rows.select("gid", F.col("_date").alias("date"), (F.col("_gap") == 0).alias("listed"),
                       *[F.coalesce(own[c], f"_{c}.value").alias(c) for c in FILLED], F.array_compact(F.array(*filled)).alias("filled"))


def filled_weeks(sku: CrawlTable) -> DataFrame:
    """The repaired rows, with ``filled``: the column, value and source date of everything that was filled in.

    Rows are dealt by product once and sorted once, by product and date: what
    a missing week takes over is known at the row before it.
    """
    rows = sku.all().where("date IS NOT NULL")
    weeks = weekly_dates(rows)
    days = newest_rows(rows.where("gid IS NOT NULL").select("gid", "date", "kid", *FILLED).repartition("gid"), ["gid", "date"], FILLED)
    in_order = Window.partitionBy("gid").orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = in_order.rowsBetween(1, Window.unboundedFollowing)
    weekly = F.when(F.col("date").isin(weeks), F.col("date"))
    near = {"_next": F.min("date").over(after), "_between": F.min(weekly).over(so_far).isNotNull() & F.min(weekly).over(after).isNotNull()}
    for c in FILLED:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), F.col("date").alias("source_date")))
        near[f"_{c}"] = F.coalesce(F.last(known, True).over(so_far), F.first(known, True).over(after))
    return with_missing_weeks(days.withColumns(near), weeks)


def repaired_product_weeks(spark: SparkSession, sku: CrawlTable, path: str) -> DataFrame:
    """One row per product and weekly crawl between its first and last one, without holes where any crawl can fill them.

    A missing value comes from the product's nearest earlier crawl that has
    it, else from the nearest later one; crawls between the weekly dates help
    too.  Saves the table as ``weeks``, partitioned by date, and as ``log``
    what was filled in and from which date, both below ``path``.
    """
    write_partitioned(filled_weeks(sku), f"{path}/weeks")
    weeks = spark.read.parquet(f"{path}/weeks")
    log = weeks.select("gid", "date", F.explode("filled").alias("_f")).select("gid", "date", "_f.*")
    write_partitioned(log, f"{path}/log")
    return weeks.select("gid", "date", "listed", *FILLED, F.size("filled").alias("n_filled"))

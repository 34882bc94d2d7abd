"""Published reports compared with what they would say now that late rows have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.plans.report import period_dir, weekly_report
from shelfwatch.schemas import Period
from shelfwatch.sources.storage import write_partition
from shelfwatch.sources.tables import CrawlTables, clean_tables

NEAR = 1e-9


def differing_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row ``n_withdrawn, n_added``: how many rows of ``old`` have no equal in ``new``, and the reverse.

    Rows are matched one to one.  NULL equals NULL, and doubles are equal if
    they differ by no more than a relative ``NEAR``.
    """
    doubles = [c for c, kind in old.dtypes if kind == "double"]
    rest = [c for c in old.columns if c not in doubles]
    left = old.exceptAll(new).withColumn("_old", F.lit(True)).unionByName(new.exceptAll(old).withColumn("_old", F.lit(False)))
    # What is left differs exactly; rows that differ only in the last digits of doubles meet at the same place.
    place = F.row_number().over(Window.partitionBy("_old", *rest).orderBy(*(doubles or rest)))
    values = F.struct(F.lit(True).alias("there"), *doubles)
    met = left.withColumn("_place", place).groupBy(*rest, "_place").agg(
        F.max(F.when(F.col("_old"), values)).alias("_a"), F.max(F.when(~F.col("_old"), values)).alias("_b"))
    near = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    for c in doubles:
        x, y = F.col(f"_a.{c}"), F.col(f"_b.{c}")
        near = near & (x.eqNullSafe(y) | F.coalesce(F.abs(x - y) <= NEAR * F.greatest(F.abs(x), F.abs(y)), F.lit(False)))
    return met.agg(F.count_if(F.col("_a").isNotNull() & ~near).alias("n_withdrawn"), F.count_if(F.col("_b").isNotNull() & ~near).alias("n_added"))


def saved_dates(spark: SparkSession, tables: CrawlTables, period: Period, path: str) -> CrawlTables:
    """``tables`` with the clean rows of the two compared dates saved below ``path``, where the crawl isn't stored by date.

    The reports read these rows dozens of times.
    """
    if not tables.sku.is_raw and not tables.shop.is_raw:
        return tables
    for name, table in (("sku", tables.sku), ("shop", tables.shop)):
        for day in (period.previous, period.current):
            write_partition(table.at(day), f"{path}/{name}", date=day)
    return clean_tables(spark, f"{path}/sku", f"{path}/shop")


def report_restatement(spark: SparkSession, published: CrawlTables, current: CrawlTables, period: Period, path: str) -> DataFrame:
    """Publish a period's reports from the rows known then, compare them with those from all rows, and restate what changed.

    Below ``path``, ``published`` keeps the first version of every report and
    ``restated`` gets the new version of those with any difference.
    """
    first, now = f"{path}/published", f"{path}/recomputed"
    published, current = (saved_dates(spark, t, period, f"{path}/rows/{name}") for t, name in ((published, "published"), (current, "current")))
    before = weekly_report(spark, published, period, first).select("position", "name", F.col("n_rows").alias("n_published"))
    after = weekly_report(spark, current, period, now).select("position", F.col("n_rows").alias("n_now"))
    names = [r["name"] for r in before.orderBy("position").collect()]
    read = lambda root, name: spark.read.parquet(period_dir(f"{root}/reports", name, period))
    # One report at a time, since a single plan for all of them takes much of the driver's memory.
    changes = [(name, *differing_rows(read(first, name), read(now, name)).first()) for name in names]
    spark.createDataFrame(changes, "name string, n_withdrawn bigint, n_added bigint").coalesce(1).write.mode("overwrite").parquet(period_dir(path, "changes", period))
    changes = spark.read.parquet(period_dir(path, "changes", period))
    for row in changes.where("n_withdrawn + n_added > 0").collect():
        read(now, row["name"]).write.mode("overwrite").parquet(period_dir(f"{path}/restated", row["name"], period))
    return (before.join(after, "position").join(changes, "name")
            .select("position", "name", "n_published", "n_now", "n_withdrawn", "n_added").orderBy("position"))

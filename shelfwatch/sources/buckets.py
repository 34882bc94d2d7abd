"""Snapshots bucketed by their entity's id, so that comparing dates needs no shuffle.

Most reports fold, rank or join the two compared snapshots by product or shop.  Each
of these shuffles both snapshots again.  Bucketed copies are shuffled once, when they
are written; Spark then reads matching buckets of both dates side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.schemas import Period
from shelfwatch.sources.storage import path_exists
from shelfwatch.sources.tables import CrawlTable, CrawlTables


def bucketed_table(spark: SparkSession, like: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """The catalog table ``name`` over the files at ``path``, partitioned by date and bucketed by ``key``.

    It is declared where the catalog doesn't have it yet; dates that an earlier session wrote are then found.
    """
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{c}` {t}" for c, t in like.dtypes)
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (date) CLUSTERED BY ({key}) SORTED BY ({key}) "
                  f"INTO {buckets} BUCKETS LOCATION '{location}'")
        if path_exists(spark, path):
            spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*like.columns)


def bucket_snapshots(spark: SparkSession, tables: CrawlTables, period: Period, root: str, buckets: int,
                     prefix: str = "shelfwatch_bucketed") -> CrawlTables:
    """Copy both snapshots of ``period`` into bucketed tables below ``root`` and return these in place of the given ones.

    Other dates stay, and a rerun replaces the two dates.  Choose ``buckets``
    so that a bucket of one snapshot fits into a task.  It is fixed for the
    tables of a ``prefix``.  Rows without an id share one bucket.
    """
    out = {}
    for name, key in (("sku", "gid"), ("shop", "sid")):
        source: CrawlTable = getattr(tables, name)
        table = f"{prefix}_{name}"
        rows = bucketed_table(spark, source.all(), table, f"{root.rstrip('/')}/{name}", key, buckets)
        for day in (period.previous, period.current):
            dealt = source.at(day).drop("date").repartition(buckets, key)  # one file for each bucket
            columns = ", ".join(f"`{c}`" for c in dealt.columns)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (date = DATE '{day}') ({columns}) SELECT {columns} FROM {{dealt}}", dealt=dealt)
        out[name] = CrawlTable(rows)
    return CrawlTables(out["sku"], out["shop"], tables.category)

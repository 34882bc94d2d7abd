"""Stores that probably belong to one seller, because they have listed the same products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.components import connected_components
from shelfwatch.sources.tables import CrawlTable


def seller_groups(sku: CrawlTable, path: str) -> DataFrame:
    """The group of every store, and when the store itself was first and last seen.

    A seller who reopens under a new store id takes products along, so stores
    that have ever listed the same product are linked, and links add up.  The
    group is named after its smallest store id.  ``path`` is a folder for
    intermediate tables.
    """
    rows = sku.all().where("date IS NOT NULL AND gid IS NOT NULL AND sid IS NOT NULL")
    sellers = rows.select("gid", "sid").distinct()
    # Linking each store to the product's smallest store connects as much as all pairs would.
    first = sellers.groupBy("gid").agg(F.min("sid").alias("a"), F.max("sid").alias("_last")).where("a < _last")
    links = sellers.join(first, "gid").select("a", F.col("sid").alias("b"))
    groups = connected_components(links, path).select(F.col("node").alias("sid"), F.col("component").alias("group_sid"))
    seen = rows.groupBy("sid").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    sizes = groups.groupBy("group_sid").agg(F.count("*").alias("n_stores"))
    return seen.join(groups.join(sizes, "group_sid"), "sid", "left").select(
        "sid", F.coalesce("group_sid", "sid").alias("group_sid"), F.coalesce("n_stores", F.lit(1)).alias("n_stores"),
        "first_date", "last_date")

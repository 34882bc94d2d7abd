"""Comparison of the catalogue's text export with the crawl, listing by listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = ["price", "sales", "likes", "sid"]
SIDES = ["export", "crawl"]


def compare_listings(export: DataFrame, crawl: DataFrame) -> DataFrame:
    """One row per listing: ``date, gid, in_export, in_crawl, differences``.

    A listing is a product on a date.  Its distinct rows are gathered in one
    shuffle, repeated ones being folded before it.  ``differences`` has the
    ``field``, ``side`` and ``value`` of each distinct value of the fields
    for which the two sides have none in common, where NULL is a value like
    any other.  It is empty for listings of one side.
    """
    def rows(df: DataFrame, side: str) -> DataFrame:
        mine = F.struct(*FIELDS)
        return (df.where("date IS NOT NULL AND gid IS NOT NULL")
                .select("date", "gid", *[(mine if s == side else F.lit(None)).alias(s) for s in SIDES]))

    both = rows(export, "export").unionByName(rows(crawl, "crawl"))
    listings = both.groupBy("date", "gid").agg(*[F.collect_set(s).alias(s) for s in SIDES])

    def values(side: str, field: str) -> Column:
        return F.array_distinct(F.transform(side, lambda row: row[field]))

    def labelled(side: str, field: str) -> Column:
        return F.transform(values(side, field), lambda v: F.struct(F.lit(field).alias("field"), F.lit(side).alias("side"), v.alias("value")))

    def difference(field: str) -> Column:
        differs = F.size(F.array_intersect(*[values(s, field) for s in SIDES])) == 0
        return F.when(differs, F.concat(*[labelled(s, field) for s in SIDES]))

    found = {f"in_{s}": F.size(s) > 0 for s in SIDES}
    differences = F.when(found["in_export"] & found["in_crawl"], F.flatten(F.array_compact(F.array(*map(difference, FIELDS)))))
    return listings.select("date", "gid", *[c.alias(n) for n, c in found.items()], differences.alias("differences"))


def reconcile_export(spark: SparkSession, export: DataFrame, crawl: DataFrame, out_root: str) -> DataFrame:
    """Compare typed export rows with clean crawl rows; one row per date with the numbers of listings.

    ``n_export``, ``n_crawl`` and ``n_both`` count the listings of each side
    and of both.  ``n_<field>_diff`` counts those on both sides that have no
    value of the field in common, where NULL is a value like any other.

    The differing listings go to ``out_root/differences``, a row for each
    field, side and value.  Listings of one side only go to ``out_root/one_sided``.
    """
    root = out_root.rstrip("/")
    compare_listings(export, crawl).write.mode("overwrite").parquet(f"{root}/listings")
    listings = spark.read.parquet(f"{root}/listings")
    both = F.col("in_export") & F.col("in_crawl")
    one_sided = listings.where(~both).select("date", "gid", F.when(F.col("in_export"), "export").otherwise("crawl").alias("side"))
    one_sided.write.mode("overwrite").parquet(f"{root}/one_sided")
    listings.where(both).select("date", "gid", F.inline("differences")).write.mode("overwrite").parquet(f"{root}/differences")
    counts = {"n_export": F.col("in_export"), "n_crawl": F.col("in_crawl"), "n_both": both}
    counts |= {f"n_{f}_diff": F.array_contains("differences.field", f) for f in FIELDS}
    return listings.groupBy("date").agg(*[F.count_if(c).alias(n) for n, c in counts.items()])

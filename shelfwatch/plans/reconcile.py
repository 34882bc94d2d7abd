"""Graded shops against the stores that sell products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import distinct_count, mean_skip_null, row_count, strict_sum
from shelfwatch.functions.bands import GRADE_BAND_LABELS, grade_band
from shelfwatch.operators.delta import W
from shelfwatch.operators.keys import prefixed
from shelfwatch.operators.quantiles import exact_quantiles
from shelfwatch.plans.products import gmv_cents, weighted_sku_delta
from shelfwatch.schemas import Period
from shelfwatch.sources.tables import CrawlTable


def store_coverage(shop_all: DataFrame, sku: CrawlTable, period: Period) -> DataFrame:
    """Distinct shops over every shop row against distinct stores selling on the current date."""
    shops = shop_all.agg(distinct_count("sid").alias("n_shops_all"))
    stores = sku.at(period.current).agg(distinct_count("sid").alias("n_stores_current"))
    return shops.crossJoin(stores)


def _grade_per_store(shop: CrawlTable, period: Period) -> DataFrame:
    """Largest non-NULL grade per non-NULL sid among current shop rows."""
    return (shop.at(period.current).where(F.col("sid").isNotNull())
            .groupBy("sid").agg(F.max("grade").alias("grade"), row_count().alias("_shop_rows")))


def shop_store_reconciliation(sku: CrawlTable, shop: CrawlTable, period: Period) -> DataFrame:
    """Which current stores are graded, and which graded shops list no products.

    Both sides are folded to one row per sid before a full outer join.
    """
    wd = weighted_sku_delta(sku, period).where(F.col("sid").isNotNull())
    products = wd.groupBy("sid").agg(
        F.count(F.lit(1)).alias("n_products"), strict_sum("newsales").alias("newsales_sum"))
    shops = _grade_per_store(shop, period)
    joined = products.join(shops, "sid", "full_outer")
    return joined.select(
        "sid", F.col("n_products").isNotNull().alias("in_products"),
        F.col("_shop_rows").isNotNull().alias("in_shops"),
        F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
        "grade", F.coalesce("newsales_sum", F.when(F.col("n_products").isNull(), F.lit(0))).cast("long").alias("newsales_sum"),
    )


def gmv_by_shop_grade(sku: CrawlTable, shop: CrawlTable, period: Period) -> DataFrame:
    """Product GMV and deals per grade band of the selling store.

    Product rows are folded per sid first, so joining grades costs one row
    per store whatever its size.
    """
    wd = weighted_sku_delta(sku, period)
    per_store = wd.groupBy("sid").agg(
        F.sum(W).alias("_rows"),
        F.count(F.lit(1)).alias("_cur_rows"),
        strict_sum("newsales").alias("_newdeals"),
        F.count_if(F.col("newsales").isNull()).alias("_null_deals"),
        strict_sum(gmv_cents()).alias("_gmv_cents"),
    )
    grades = prefixed(_grade_per_store(shop, period).select("sid", "grade"), ["sid"], "_g_")
    joined = per_store.join(grades, per_store["sid"] == grades["_g_sid"], "left")
    banded = joined.withColumn("band", grade_band("grade"))
    return banded.groupBy("band").agg(
        F.sum("_rows").cast("long").alias("ngoods"),
        row_count().alias("nstore"),
        strict_sum("_newdeals").alias("newdeals"),
        (strict_sum("_gmv_cents").cast("double") / F.lit(100.0)).alias("gmv"),
    ).orderBy(F.asc_nulls_last("band"))




def shop_grade_vs_deals(sku: CrawlTable, shop: CrawlTable, period: Period) -> DataFrame:
    """Mean, quartiles and interquartile range of store-level new deals per grade band.

    Covers stores that are both graded (a non-NULL sid with a grade in a
    band on the current date; its largest grade counts) and selling (current
    product rows whose new deals are known).  Shows whether better graded
    shops also sell more this period.  Quartiles are exact and interpolated
    linearly; they come from ``exact_quantiles``, so a band holding most
    stores is never gathered into one task.  Every band is listed.
    """
    wd = weighted_sku_delta(sku, period)
    per_store = wd.groupBy("sid").agg(strict_sum("newsales").alias("newdeals"))
    grades = prefixed(_grade_per_store(shop, period).select("sid", "grade"), ["sid"], "_g_")
    joined = per_store.join(grades, per_store["sid"] == grades["_g_sid"], "inner")
    banded = (joined.select(grade_band("grade").alias("band"), "newdeals")
              .where(F.col("band").isNotNull() & F.col("newdeals").isNotNull()))
    quartiles = exact_quantiles(banded, "band", "newdeals", [0.25, 0.5, 0.75])
    means = banded.groupBy("band").agg(mean_skip_null("newdeals").alias("mean_newdeals"))
    stats = quartiles.join(means, "band")
    spark = sku.frame.sparkSession
    levels = spark.createDataFrame(list(enumerate(GRADE_BAND_LABELS)), "_pos int, band string")
    # At most one row per band, so the broadcast side is bounded by the band list.
    out = levels.join(F.broadcast(stats), "band", "left")
    return out.select(
        "band", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_stores"), "mean_newdeals",
        F.col("q0_25").alias("p25_newdeals"), F.col("q0_5").alias("median_newdeals"),
        F.col("q0_75").alias("p75_newdeals"), (F.col("q0_75") - F.col("q0_25")).alias("iqr_newdeals"), "_pos",
    ).orderBy("_pos").drop("_pos")

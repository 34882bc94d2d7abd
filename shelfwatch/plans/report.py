"""The weekly report: seventeen report tables for one period and their manifest.

Reports are computed from the clean date-partitioned tables, so each one
reads only the two compared date partitions.  The period's weighted product
and shop deltas, which most reports aggregate, are written once and read
back by each of them, so the previous snapshot is folded and joined once per
period rather than once per report; the write also cuts their lineage.  The same
goes for the ranking of products, with the rows that name them, the ranking of
shops, and the status of each store.  Rows are counted while they are
written.  Each
table is written to its own folder keyed by the period, so a rerun replaces
only that period.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import row_count
from shelfwatch.plans import categories, products, shops, stores
from shelfwatch.schemas import Period
from shelfwatch.sources.storage import path_exists
from shelfwatch.sources.tables import CrawlTable, CrawlTables

@dataclass(frozen=True)
class Shared:
    """Tables of one period that several reports read: saved, then read back."""

    metrics: DataFrame
    sku_delta: DataFrame
    shop_delta: DataFrame
    stores: DataFrame
    top_products: DataFrame
    top_product_rows: CrawlTable
    top_shops: DataFrame


# The seventeen reports in publishing order: (name, caption, builder).
REPORTS: list[tuple[str, str, Callable[[CrawlTables, Period, Shared], DataFrame]]] = [
    ("sku_overview", "Marketplace overview", lambda t, p, s: products.sku_overview(t.sku, p, s.sku_delta)),
    ("sku_top_deals", "Top products by new deals", lambda t, p, s: products.sku_top_deals(s.top_product_rows, p, ranked=s.top_products)),
    ("sku_by_status", "Products by status", lambda t, p, s: products.sku_by_status(t.sku, p, s.sku_delta)),
    ("sku_top_classical", "Top retained products", lambda t, p, s: products.sku_top_classical(s.top_product_rows, p, ranked=s.top_products)),
    ("sku_top_new", "Top new products", lambda t, p, s: products.sku_top_new(s.top_product_rows, p, ranked=s.top_products)),
    ("sku_by_category", "Products by middle category",
     lambda t, p, s: products.sku_by_category(t.sku, p, s.sku_delta)),
    ("store_by_status", "Stores by status", lambda t, p, s: stores.store_by_status(t.sku, p, s.metrics, s.stores)),
    ("store_new_distribution", "Current stores by status", lambda t, p, s: stores.store_new_distribution(t.sku, p, s.stores)),
    ("store_abandoned_distribution", "Previous stores by status",
     lambda t, p, s: stores.store_abandoned_distribution(t.sku, p, s.stores)),
    ("shop_by_status", "Graded shops by status", lambda t, p, s: shops.shop_by_status(t.shop, p, s.shop_delta)),
    ("shop_top_classical", "Top retained graded shops", lambda t, p, s: shops.shop_top_classical(t.shop, p, ranked=s.top_shops)),
    ("shop_top_new", "Top new graded shops", lambda t, p, s: shops.shop_top_new(t.shop, p, ranked=s.top_shops)),
    ("shop_new_distribution", "Current graded shops by status",
     lambda t, p, s: shops.shop_new_distribution(t.shop, p, s.shop_delta)),
    ("shop_abandoned_distribution", "Previous graded shops by status",
     lambda t, p, s: shops.shop_abandoned_distribution(t.shop, p)),
    ("shop_by_grade", "Graded shops by grade", lambda t, p, s: shops.shop_by_grade(t.shop, p, s.shop_delta)),
    ("shop_top_grade", "Highest graded shops", lambda t, p, s: shops.shop_top_grade(t.shop, p)),
    ("category_list", "Category list", lambda t, p, s: categories.category_list(t.sku, p)),
]


def period_dir(root: str, name: str, period: Period) -> str:
    return f"{root.rstrip('/')}/{name}/previous={period.previous}/current={period.current}"


def _saved(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def store_metrics_materialize(spark: SparkSession, tables: CrawlTables, period: Period, path: str,
                              refresh: bool = True, wd: DataFrame | None = None) -> DataFrame:
    """Compute and save per-store metrics under the current date, or reload the saved table.

    With ``refresh`` the table for the current date is recomputed and
    replaces any earlier save for that date; without it the saved table is
    returned and a missing save is an error.  The saved table keeps the
    exact GMV cents that later sums need.
    """
    target = f"{path.rstrip('/')}/date={period.current}"
    if refresh:
        stores.store_metrics_cents(tables.sku, period, wd).drop("date").write.mode("overwrite").parquet(target)
    elif not path_exists(spark, target):
        raise FileNotFoundError(f"no store metrics saved for {period.current} under {path}")
    saved = spark.read.parquet(target).withColumn("date", F.lit(period.current).cast("date"))
    return saved.select(*stores.STORE_METRIC_COLUMNS, "gmv_cents")


def weekly_report(spark: SparkSession, tables: CrawlTables, period: Period, out_root: str) -> DataFrame:
    """Publish the seventeen reports and a manifest of (position, name, caption, n_rows)."""
    root = out_root.rstrip('/')
    sku_delta = _saved(spark, products.weighted_sku_delta(tables.sku, period),
                       period_dir(f"{root}/shared", "weighted_sku_delta", period))
    shop_delta = _saved(spark, shops.weighted_shop_delta(tables.shop, period),
                        period_dir(f"{root}/shared", "weighted_shop_delta", period))
    metrics = store_metrics_materialize(spark, tables, period, f"{root}/store_metrics", wd=sku_delta)
    top_products = _saved(spark, products.top_deals_by_status(tables.sku, period), period_dir(f"{root}/shared", "top_products", period))
    top_product_rows = _saved(spark, products.rows_of(top_products, tables.sku, period), period_dir(f"{root}/shared", "top_product_rows", period))
    sides = _saved(spark, stores.store_lifecycle(tables.sku, period), period_dir(f"{root}/shared", "store_lifecycle", period))
    top_shops = _saved(spark, shops.top_sales_by_status(tables.shop, period), period_dir(f"{root}/shared", "top_shops", period))
    shared = Shared(metrics, sku_delta, shop_delta, sides, top_products, CrawlTable(top_product_rows), top_shops)
    manifest = []
    for position, (name, caption, build) in enumerate(REPORTS, start=1):
        target = period_dir(f"{root}/reports", name, period)
        written = Observation()
        build(tables, period, shared).observe(written, row_count().alias("n_rows")).write.mode("overwrite").parquet(target)
        manifest.append((position, name, caption, written.get.get("n_rows", 0)))  # Spark may skip the count of an empty table
    m = spark.createDataFrame(manifest, "position int, name string, caption string, n_rows bigint")
    target = period_dir(out_root, "manifest", period)
    m.coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).orderBy("position")

"""Named report runners over a folder of raw crawl tables.

Each runner takes a ``SparkSession`` and the folder that holds the raw tables
(``sku_snapshot.parquet``, ``shop_snapshot.parquet``,
``category_snapshot.parquet``, ``sku_export.parquet``) and returns the
report as a lazy ``DataFrame``.  Period parameters default to the weekly
comparison of 2015-07-12 with 2015-07-19.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import levels
from shelfwatch.plans import (categories, effects, extract, history, products, quality, reconcile, reconcile_export,
                              repairs, report, restatement, series, shops, stores, suggestions, title_categories, trends)
from shelfwatch.plans import product_history as product_histories
from shelfwatch.plans import seller_groups as sellers
from shelfwatch.schemas import Period, yyyymmdd
from shelfwatch.sources import clean, storage
from shelfwatch.sources.raw import raw_path, read_raw
from shelfwatch.sources.storage import is_folder, workspace
from shelfwatch.sources.tables import CrawlTable, CrawlTables, clean_tables, crawl_tables
from shelfwatch.streaming import counts, ingest, latest

PREVIOUS = "2015-07-12"
CURRENT = "2015-07-19"


def _period(previous, current) -> Period:
    return Period.of(previous, current)


def sku_lifecycle(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return products.sku_lifecycle(crawl_tables(spark, root).sku, _period(previous, current))


def sku_delta(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return products.sku_delta(crawl_tables(spark, root).sku, _period(previous, current))


def sku_overview(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return products.sku_overview(crawl_tables(spark, root).sku, _period(previous, current))


def sku_offshelf_summary(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return products.sku_offshelf_summary(crawl_tables(spark, root).sku, _period(previous, current))


def sku_by_status(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return products.sku_by_status(crawl_tables(spark, root).sku, _period(previous, current))


def sku_by_category(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return products.sku_by_category(crawl_tables(spark, root).sku, _period(previous, current))


def sku_by_large_category(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    t = crawl_tables(spark, root)
    return products.sku_by_large_category(t.sku, t.category, _period(previous, current))


def sku_top_deals(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT, k=10) -> DataFrame:
    return products.sku_top_deals(crawl_tables(spark, root).sku, _period(previous, current), k)


def sku_top_classical(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT, k=10) -> DataFrame:
    return products.sku_top_classical(crawl_tables(spark, root).sku, _period(previous, current), k)


def sku_top_new(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT, k=10) -> DataFrame:
    return products.sku_top_new(crawl_tables(spark, root).sku, _period(previous, current), k)


def sku_top_deals_per_status(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT,
                             k=10) -> DataFrame:
    return products.sku_top_deals_per_status(crawl_tables(spark, root).sku, _period(previous, current), k)


def category_top_deals(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT, k=10) -> DataFrame:
    return products.category_top_deals(crawl_tables(spark, root).sku, _period(previous, current), k)


# -- stores --------------------------------------------------------------------

def store_lifecycle(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return stores.store_lifecycle(crawl_tables(spark, root).sku, _period(previous, current))


def store_metrics(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return stores.store_metrics(crawl_tables(spark, root).sku, _period(previous, current))


def store_by_status(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return stores.store_by_status(crawl_tables(spark, root).sku, _period(previous, current))


def store_new_distribution(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return stores.store_new_distribution(crawl_tables(spark, root).sku, _period(previous, current))


def store_abandoned_distribution(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return stores.store_abandoned_distribution(crawl_tables(spark, root).sku, _period(previous, current))


def store_top_gmv(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT, k=10) -> DataFrame:
    return stores.store_top_gmv(crawl_tables(spark, root).sku, _period(previous, current), k)


def category_breadth(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return stores.category_breadth(crawl_tables(spark, root).sku, _period(previous, current))


def status_crosstab(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return stores.status_crosstab(crawl_tables(spark, root).sku, _period(previous, current))


# -- shops ---------------------------------------------------------------------

def shop_lifecycle(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return shops.shop_lifecycle(crawl_tables(spark, root).shop, _period(previous, current))


def shop_delta(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return shops.shop_delta(crawl_tables(spark, root).shop, _period(previous, current))


def shop_by_status(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return shops.shop_by_status(crawl_tables(spark, root).shop, _period(previous, current))


def shop_by_grade(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return shops.shop_by_grade(crawl_tables(spark, root).shop, _period(previous, current))


def shop_by_grade_band(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return shops.shop_by_grade_band(crawl_tables(spark, root).shop, _period(previous, current))


def shop_top_classical(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT, k=10) -> DataFrame:
    return shops.shop_top_classical(crawl_tables(spark, root).shop, _period(previous, current), k)


def shop_top_new(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT, k=10) -> DataFrame:
    return shops.shop_top_new(crawl_tables(spark, root).shop, _period(previous, current), k)


def shop_top_grade(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT, k=10) -> DataFrame:
    return shops.shop_top_grade(crawl_tables(spark, root).shop, _period(previous, current), k)


def shop_new_distribution(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return shops.shop_new_distribution(crawl_tables(spark, root).shop, _period(previous, current))


def shop_abandoned_distribution(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return shops.shop_abandoned_distribution(crawl_tables(spark, root).shop, _period(previous, current))


def grade_profile(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return shops.grade_profile(crawl_tables(spark, root).shop, _period(previous, current))


def grade_histogram(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return shops.grade_histogram(crawl_tables(spark, root).shop, _period(previous, current))


def shop_grade_transitions(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return shops.shop_grade_transitions(crawl_tables(spark, root).shop, _period(previous, current))


# -- categories ----------------------------------------------------------------

def category_list(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return categories.category_list(crawl_tables(spark, root).sku, _period(previous, current))


def category_lifecycle(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return categories.category_lifecycle(crawl_tables(spark, root).category, _period(previous, current))


def category_label_conflicts(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return categories.category_label_conflicts(crawl_tables(spark, root).sku, _period(previous, current))


def negative_delta_audit(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return categories.negative_delta_audit(crawl_tables(spark, root).sku, _period(previous, current))


def price_change_by_category(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return categories.price_change_by_category(crawl_tables(spark, root).sku, _period(previous, current))


def category_share_shift(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return categories.category_share_shift(crawl_tables(spark, root).sku, _period(previous, current))


def store_size_churn(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return stores.store_size_churn(crawl_tables(spark, root).sku, _period(previous, current))


def category_price_index(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return trends.category_price_index(crawl_tables(spark, root).sku, _period(previous, current))


def new_product_sales_ramp(spark: SparkSession, root: str) -> DataFrame:
    return trends.new_product_sales_ramp(crawl_tables(spark, root).sku)


def title_term_trends(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return trends.title_term_trends(crawl_tables(spark, root).sku, _period(previous, current))


# -- history, reconciliation and approximate dashboards ------------------------

def relisted_products(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return history.relisted_products(crawl_tables(spark, root).sku, _period(previous, current))


def product_store_moves(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return history.product_store_moves(crawl_tables(spark, root).sku, _period(previous, current))


def store_coverage(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    t = crawl_tables(spark, root)
    return reconcile.store_coverage(t.shop.frame, t.sku, _period(previous, current))


def shop_store_reconciliation(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    t = crawl_tables(spark, root)
    return reconcile.shop_store_reconciliation(t.sku, t.shop, _period(previous, current))


def gmv_by_shop_grade(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    t = crawl_tables(spark, root)
    return reconcile.gmv_by_shop_grade(t.sku, t.shop, _period(previous, current))


def shop_grade_vs_deals(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    t = crawl_tables(spark, root)
    return reconcile.shop_grade_vs_deals(t.sku, t.shop, _period(previous, current))


# -- weekly series -------------------------------------------------------------

def weekly_trend_series(spark: SparkSession, root: str) -> DataFrame:
    return series.weekly_trend_series(crawl_tables(spark, root).sku)


def store_weekly_churn(spark: SparkSession, root: str) -> DataFrame:
    return series.store_weekly_churn(crawl_tables(spark, root).sku)


def category_weekly_gmv(spark: SparkSession, root: str) -> DataFrame:
    return series.category_weekly_gmv(crawl_tables(spark, root).sku)


def listing_survival_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return series.listing_survival_cohorts(crawl_tables(spark, root).sku)


# -- load checks ---------------------------------------------------------------

def clean_sku(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_sku(read_raw(spark, root, "sku_snapshot"))


def clean_shop(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_shop(read_raw(spark, root, "shop_snapshot"))


def clean_category(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_category(read_raw(spark, root, "category_snapshot"))


def date_range_scan(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return quality.date_range_scan(read_raw(spark, root, "sku_snapshot"), _period(previous, current))


def dedupe_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_rows(read_raw(spark, root, "sku_snapshot"))


def snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_counts(read_raw(spark, root, "sku_snapshot"), read_raw(spark, root, "shop_snapshot"))


def key_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_audit(read_raw(spark, root, "sku_snapshot"), read_raw(spark, root, "shop_snapshot"))


def snapshot_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_null_profile(read_raw(spark, root, "sku_snapshot"))


def out_of_window_rows(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return quality.out_of_window_rows(read_raw(spark, root, "sku_snapshot"), _period(previous, current))


def snapshot_quality_checks(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return quality.snapshot_quality_checks(read_raw(spark, root, "sku_snapshot"),
                                           read_raw(spark, root, "shop_snapshot"), _period(previous, current))


# -- jobs that write tables ----------------------------------------------------
#
# These write under a fresh folder below ``spark.checkpoint.dir`` and return
# what they wrote, read back.

def invalid_date_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return extract.invalid_date_quarantine(
        spark, read_raw(spark, root, "sku_snapshot"), read_raw(spark, root, "shop_snapshot"),
        workspace(spark, "invalid_date_quarantine"))


def snapshot_extract(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return extract.snapshot_extract(spark, root, workspace(spark, "snapshot_extract"), _period(previous, current))


def snapshot_date_reload(spark: SparkSession, root: str, day=CURRENT) -> DataFrame:
    """Load the whole clean product table, then rebuild one date of it from the raw rows."""
    table = workspace(spark, "snapshot_date_reload") + "/sku"
    raw = read_raw(spark, root, "sku_snapshot")
    storage.write_partitioned(clean.clean_sku(raw, code=True), table, storage.SNAPSHOT_PARTITIONS)
    return extract.snapshot_date_reload(spark, raw, table, day)


def product_history(spark: SparkSession, root: str, since=CURRENT) -> DataFrame:
    """Save the history of what was loaded before the crawl of ``since``, then bring it up to date with the rest, late rows included."""
    out, raw = workspace(spark, "product_history"), read_raw(spark, root, "sku_snapshot")
    first = raw.where(F.col("date") == yyyymmdd(since)).agg(F.min("kid")).first()[0]  # kids ascend in loading order
    earlier = F.lit(True) if first is None else F.col("kid") < first
    product_histories.update_history(spark, clean.clean_sku(raw.where(earlier)), out)
    return product_histories.update_history(spark, clean.clean_sku(raw.where(~earlier)), out)


def csv_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    return extract.csv_export_ingest(spark, spark.read.parquet(raw_path(root, "sku_export")),
                                     workspace(spark, "csv_export_ingest"))


def export_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Load the text export, then compare it with the crawl."""
    return reconcile_export.reconcile_export(spark, csv_export_ingest(spark, root), crawl_tables(spark, root).sku.all(),
                                             workspace(spark, "export_reconciliation"))


def encoded_products(spark: SparkSession, root: str) -> DataFrame:
    """Clean product rows with ids and texts as codes; the dictionaries are saved."""
    columns, rows = ["gid", "gname", "tid2", "tid3", "type2", "type3", "sid", "sname"], clean_sku(spark, root)
    coded = levels.encode(rows, levels.save_levels(rows, columns, workspace(spark, "encoded_products")), columns)
    return coded.select("kid", "date", "sales", "likes", "price", *[f"{c}_code" for c in columns])


def store_metrics_materialize(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT,
                              refresh=True, path=None) -> DataFrame:
    target = path or workspace(spark, "store_metrics")
    out = report.store_metrics_materialize(spark, crawl_tables(spark, root), _period(previous, current),
                                           target, refresh)
    return out.drop("gmv_cents")


def weekly_report(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    """Extract the period window to clean tables, then publish the seventeen reports."""
    out = workspace(spark, "weekly_report")
    period = _period(previous, current)
    extract.snapshot_extract(spark, root, f"{out}/clean", period).collect()
    tables = clean_tables(spark, f"{out}/clean/sku", f"{out}/clean/shop", f"{out}/clean/category")
    return report.weekly_report(spark, tables, period, f"{out}/published")


def report_restatement(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    """Restate a week's reports; they were published before the next weekly crawl was loaded."""
    period, now = _period(previous, current), crawl_tables(spark, root)

    def known_then(table: CrawlTable) -> CrawlTable:
        next_crawl = F.col("date") == yyyymmdd(period.current + dt.timedelta(days=7))
        first = table.frame.where(next_crawl).agg(F.min("kid")).first()[0]  # kids ascend in loading order
        return table if first is None else CrawlTable(table.frame.where(F.col("kid") < first), table.cleaner)

    published = CrawlTables(known_then(now.sku), known_then(now.shop), now.category)
    return restatement.report_restatement(spark, published, now, period, workspace(spark, "report_restatement"))


def repaired_product_weeks(spark: SparkSession, root: str) -> DataFrame:
    return repairs.repaired_product_weeks(spark, crawl_tables(spark, root).sku, workspace(spark, "repaired_product_weeks"))


def seller_groups(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_groups(crawl_tables(spark, root).sku, workspace(spark, "seller_groups"))


# -- streaming -------------------------------------------------------------------
#
# The crawl folder is read as a file stream (only the product table's files)
# with a checkpoint, run until every available file is processed.

def _crawl_files(spark: SparkSession, root: str) -> dict:
    """Where the product crawl files are: in the table's own folder, or a single file of that name in ``root``."""
    path = raw_path(root, "sku_snapshot")
    return {"source": path} if is_folder(spark, path) else {"source": root, "glob": path.rsplit("/", 1)[-1]}


def snapshot_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = workspace(spark, "snapshot_stream_ingest")
    q = ingest.start_ingest(spark, table_path=f"{out}/sku", checkpoint=f"{out}/checkpoint", **_crawl_files(spark, root))
    q.awaitTermination()
    return ingest.read_ingested(spark, f"{out}/sku")


def streaming_snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    out = workspace(spark, "streaming_snapshot_counts")
    q = counts.start_counts(spark, out_path=f"{out}/counts", checkpoint=f"{out}/checkpoint", **_crawl_files(spark, root))
    q.awaitTermination()
    return counts.read_counts(spark, f"{out}/counts")


def latest_product_state(spark: SparkSession, root: str, current=CURRENT) -> DataFrame:
    out = workspace(spark, "latest_product_state")
    q = latest.start_latest_state(spark, state_path=f"{out}/state", checkpoint=f"{out}/checkpoint", until=current,
                                  **_crawl_files(spark, root))
    q.awaitTermination()
    return latest.read_state(spark, f"{out}/state")


# -- learned models --------------------------------------------------------------


def category_from_title(spark: SparkSession, root: str, current=CURRENT) -> DataFrame:
    return title_categories.category_from_title(crawl_tables(spark, root).sku, current)


# -- effects and suggestions ---------------------------------------------------------

def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    return effects.price_change_effect(crawl_tables(spark, root).sku)


def shop_deal_drivers(spark: SparkSession, root: str, previous=PREVIOUS, current=CURRENT) -> DataFrame:
    return effects.shop_deal_drivers(spark, crawl_tables(spark, root).shop, _period(previous, current))


def store_category_suggestions(spark: SparkSession, root: str, current=CURRENT, k=5) -> DataFrame:
    return suggestions.store_category_suggestions(crawl_tables(spark, root).sku, current, k)

"""Extract jobs: raw crawl tables into clean date-partitioned snapshot tables.

Every job here reads its input with the filter at the source, writes with
dynamic partition overwrite (only the dates it holds are replaced) and
returns a summary read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.aggregates import row_count
from shelfwatch.plans.quality import invalid_dates, quarantine_summary
from shelfwatch.schemas import CLEAN_CATEGORY, CLEAN_SHOP, CLEAN_SKU, RAW_EXPORT, RAW_SHOP, RAW_SKU, Period, yyyymmdd
from shelfwatch.sources.clean import clean_category, clean_shop, clean_sku
from shelfwatch.sources.export import split_export
from shelfwatch.sources.raw import read_raw, validate_layout
from shelfwatch.sources.storage import SNAPSHOT_PARTITIONS, list_partitions, read_partitioned, write_partition, write_partitioned

# Raw table -> (clean table name, cleaner, clean schema).
EXTRACTED = {
    "sku_snapshot": ("sku", clean_sku, CLEAN_SKU),
    "shop_snapshot": ("shop", clean_shop, CLEAN_SHOP),
    "category_snapshot": ("category", clean_category, CLEAN_CATEGORY),
}


def snapshot_extract(spark: SparkSession, raw_root: str, out_root: str, period: Period,
                     slack_days: int = 6) -> DataFrame:
    """Clean the window of all three raw tables into ``out_root/<table>``.

    The window is compared as raw integer codes, so Parquet (or a JDBC
    source) returns only those rows.  Each raw table's layout is checked
    before anything is written.  Rows of raw dates outside the window stay as
    earlier runs wrote them, invalid codes included; a code of the window
    that no longer has rows is emptied.  Returns rows per table and clean
    date of the window, NULL date included, counted in the written tables.
    """
    lo, hi = period.extract_bounds(slack_days)
    raws = {t: read_raw(spark, raw_root, t) for t in EXTRACTED}
    summaries = []
    for table, raw in raws.items():
        name, cleaner, schema = EXTRACTED[table]
        path = f"{out_root.rstrip('/')}/{name}"
        seen = Observation()
        rows = cleaner(raw.where(F.col("date").between(lo, hi)), code=True)
        write_partitioned(rows.observe(seen, F.collect_set("code").alias("codes")), path, SNAPSHOT_PARTITIONS)
        for part in list_partitions(spark, path):
            if lo <= int(part["code"] or 0) <= hi and int(part["code"]) not in seen.get.get("codes", []):
                write_partition(spark.createDataFrame([], schema), path, **part)
        coded = T.StructType([*schema.fields, T.StructField("code", T.IntegerType())])
        written = spark.read.schema(coded).parquet(path).where(F.col("code").between(lo, hi))
        summaries.append(written.groupBy("date").agg(row_count().alias("n_rows"))
                         .select(F.lit(name).alias("table"), "date", "n_rows"))
    return reduce(DataFrame.unionByName, summaries).orderBy("table", F.asc_nulls_last("date"))


def snapshot_date_reload(spark: SparkSession, raw_sku: DataFrame, table_path: str, day) -> DataFrame:
    """Rebuild the clean product partition of ``day`` from raw rows; other dates untouched.

    Rerunning gives the same table.  Returns the whole clean table.
    """
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    rows = clean_sku(validate_layout(raw_sku, RAW_SKU, "sku_snapshot").where(F.col("date") == yyyymmdd(d)))
    write_partition(rows, table_path, date=d.isoformat(), code=yyyymmdd(d))
    return read_partitioned(spark, table_path, CLEAN_SKU)


def invalid_date_quarantine(spark: SparkSession, raw_sku: DataFrame, raw_shop: DataFrame,
                            side_root: str) -> DataFrame:
    """Write product and shop rows with missing or invalid dates in full to side tables.

    Returns (table, kid, raw_date, reason) for every quarantined row, read
    back from the side tables.
    """
    out = None
    for name, raw, layout in (("sku", raw_sku, RAW_SKU), ("shop", raw_shop, RAW_SHOP)):
        path = f"{side_root.rstrip('/')}/{name}"
        invalid_dates(validate_layout(raw, layout, name), name).write.mode("overwrite").parquet(path)
        summary = quarantine_summary(spark.read.parquet(path))
        out = summary if out is None else out.unionByName(summary)
    return out


def csv_export_ingest(spark: SparkSession, export_text: DataFrame, out_root: str) -> DataFrame:
    """Type the text export, writing typed rows by date and unreadable dates to quarantine.

    Returns the typed rows read back from ``out_root/typed``.
    """
    typed, quarantine = split_export(validate_layout(export_text, RAW_EXPORT, "sku_export"))
    typed_path = f"{out_root.rstrip('/')}/typed"
    write_partitioned(typed, typed_path)
    quarantine.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/quarantine")
    return read_partitioned(spark, typed_path, CLEAN_SKU)

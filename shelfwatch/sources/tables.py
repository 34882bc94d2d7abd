"""Crawl tables that hand out clean snapshots with the date filter at the source."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.schemas import yyyymmdd
from shelfwatch.sources.clean import clean_category, clean_shop, clean_sku
from shelfwatch.sources.raw import read_raw


@dataclass(frozen=True)
class CrawlTable:
    """Clean rows of one crawl table, sliced by date where the data is stored.

    ``frame`` is either raw rows together with their ``cleaner`` or rows
    that are already clean (``cleaner`` is None), for example a
    date-partitioned snapshot table.  Slicing raw rows compares the raw
    integer code, which Spark pushes into the Parquet scan; slicing clean
    rows compares the date column, which prunes date partitions.  Both give
    exactly the clean rows whose date equals the requested day, because a
    code reads as a date only when it is that date's eight-digit form.
    """

    frame: DataFrame
    cleaner: Callable[[DataFrame], DataFrame] | None = None

    @property
    def is_raw(self) -> bool:
        return self.cleaner is not None

    def all(self) -> DataFrame:
        """Every clean row, invalid dates as NULL."""
        return self.cleaner(self.frame) if self.is_raw else self.frame

    def at(self, day) -> DataFrame:
        """Clean rows dated ``day``."""
        return self.on([day])

    def on(self, days) -> DataFrame:
        """Clean rows dated on any of ``days``."""
        days = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days]
        if self.is_raw:
            codes = [yyyymmdd(d) for d in days]
            return self.cleaner(self.frame.where(F.col("date").isin(codes)))
        return self.frame.where(F.col("date").isin([F.lit(d) for d in days]))

    def until(self, day) -> DataFrame:
        """Clean rows with a valid date up to and including ``day``."""
        d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
        if self.is_raw:
            pre = self.cleaner(self.frame.where(F.col("date") <= yyyymmdd(d)))
        else:
            pre = self.frame
        return pre.where(F.col("date") <= F.lit(d))


@dataclass(frozen=True)
class CrawlTables:
    sku: CrawlTable
    shop: CrawlTable
    category: CrawlTable


def crawl_tables(spark: SparkSession, root: str) -> CrawlTables:
    """The three raw crawl tables under ``root``, cleaned on read."""
    return CrawlTables(
        sku=CrawlTable(read_raw(spark, root, "sku_snapshot"), clean_sku),
        shop=CrawlTable(read_raw(spark, root, "shop_snapshot"), clean_shop),
        category=CrawlTable(read_raw(spark, root, "category_snapshot"), clean_category),
    )


def clean_tables(spark: SparkSession, sku_path: str, shop_path: str,
                 category_path: str | None = None) -> CrawlTables:
    """Clean date-partitioned snapshot tables written by the extract."""
    from shelfwatch.schemas import CLEAN_CATEGORY, CLEAN_SHOP, CLEAN_SKU
    from shelfwatch.sources.storage import read_partitioned

    cat = CrawlTable(read_partitioned(spark, category_path, CLEAN_CATEGORY)) if category_path else None
    return CrawlTables(
        sku=CrawlTable(read_partitioned(spark, sku_path, CLEAN_SKU)),
        shop=CrawlTable(read_partitioned(spark, shop_path, CLEAN_SHOP)),
        category=cat,
    )

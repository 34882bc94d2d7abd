"""Readers and writers for raw crawls, clean snapshots and exports."""

from shelfwatch.sources.clean import clean_category, clean_shop, clean_sku
from shelfwatch.sources.raw import read_raw, validate_layout
from shelfwatch.sources.tables import CrawlTable, crawl_tables

__all__ = [
    "CrawlTable",
    "clean_category",
    "clean_shop",
    "clean_sku",
    "crawl_tables",
    "read_raw",
    "validate_layout",
]

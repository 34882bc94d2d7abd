"""Cleaning of raw crawl rows into snapshot rows.

Cleaning keeps every row, repeats included, leaves text exactly as given and
turns the integer ``yyyymmdd`` code into a calendar date (NULL when the code
is not a real date).  With ``code`` the raw code stays, as the last column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import parse_yyyymmdd
from shelfwatch.schemas import (
    CLEAN_CATEGORY_COLUMNS,
    CLEAN_SHOP_COLUMNS,
    CLEAN_SKU_COLUMNS,
    RAW_CATEGORY,
    RAW_SHOP,
    RAW_SKU,
)
from shelfwatch.sources.raw import validate_layout


def _clean(raw: DataFrame, layout, columns, table, code, renames=None) -> DataFrame:
    named = validate_layout(raw, layout, table)
    renames = renames or {}
    out = []
    for name in columns:
        if name == "date":
            out.append(parse_yyyymmdd("date").alias("date"))
        else:
            out.append(F.col(renames.get(name, name)).alias(name))
    return named.select(*out, *([F.col("date").alias("code")] if code else []))


def clean_sku(raw: DataFrame, code: bool = False) -> DataFrame:
    """Product crawl rows: drop ``promotion``, parse the date, reorder columns."""
    return _clean(raw, RAW_SKU, CLEAN_SKU_COLUMNS, "sku_snapshot", code)


def clean_shop(raw: DataFrame, code: bool = False) -> DataFrame:
    """Graded-shop crawl rows: parse the date, reorder columns; grades kept as given."""
    return _clean(raw, RAW_SHOP, CLEAN_SHOP_COLUMNS, "shop_snapshot", code)


def clean_category(raw: DataFrame, code: bool = False) -> DataFrame:
    """Category-tree rows: ``type1`` becomes ``tid1``, ``ext`` is dropped, date parsed."""
    return _clean(raw, RAW_CATEGORY, CLEAN_CATEGORY_COLUMNS, "category_snapshot", code,
                  renames={"tid1": "type1"})

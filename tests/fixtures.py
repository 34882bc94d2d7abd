"""Small raw crawl tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import os

from shelfwatch.schemas import RAW_CATEGORY, RAW_SHOP, RAW_SKU

P, C = 20150712, 20150719


def sku_row(kid, gid, date, sales=1, likes=1, price=100, sid=1, tid2=10, tid3=1001, gname="g", sname="s",
            type2="t2", type3="t3", promotion=None):
    return (kid, type2, gid, gname, likes, sales, promotion, price, sid, sname, date, type3, tid2, tid3)


def shop_row(kid, sid, date, grade=450, ngoods=10, sales=100, likes=5, sname="shop"):
    return (kid, sid, sname, likes, grade, sales, ngoods, date)


def category_row(kid, tid3, date, tid2=10, type1="L", type2="t2", type3="t3", ext=None):
    return (kid, type2, type3, tid2, tid3, type1, date, ext)


def write_raw(spark, root: str, sku=(), shop=(), category=()) -> str:
    """Write raw tables under ``root`` in the crawl layout and return ``root``."""
    for name, rows, schema in (("sku_snapshot", sku, RAW_SKU), ("shop_snapshot", shop, RAW_SHOP),
                               ("category_snapshot", category, RAW_CATEGORY)):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root

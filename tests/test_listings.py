"""Listings compared across the export and the crawl, and across stores by title (made-up rows, and a plain version)."""

import datetime as dt

from fixtures import C, P, sku_row
from support import shuffles

from shelfwatch import queries
from shelfwatch.plans.reconcile_export import compare_listings, reconcile_export
from shelfwatch.schemas import RAW_EXPORT, RAW_SKU
from shelfwatch.sources.clean import clean_sku
from shelfwatch.sources.export import read_export_csv, split_export


def test_export_against_crawl(spark, tmp_path):
    crawl = [sku_row(1, 1, C, price=100, sales=5), sku_row(2, 1, C, price=110, sales=None), sku_row(3, 2, C), sku_row(4, 3, C), sku_row(5, None, C),
             sku_row(6, 1, P, sid=7), sku_row(7, 9, 20150732)]
    # kid, type2, gid, gname, likes, sales, promotion, price, sid, sname, date, type3, tid2, tid3
    lines = ['1,t,1,"a ""quoted"" name, with a comma",1,-,,110,1,s,2015-07-19,t,10,1001', "2,t,2,g,2,1,,999,1,s,2015/7/19,t,10,1001",
             '3,t,2,g,2,1,,"1,999",1,s,20150719,t,10,1001', "4,t,8,g,1,1,,100,1,s,20150719,t,10,1001", "5,t,1,g,1,1,,100,8,s,2015-07-12,t,10,1001",
             "6,t,1,g,1,1,,100,8,s,2015-07-32,t,10,1001", "7,t,,g,1,1,,100,8,s,2015-07-19,t,10,1001"]
    (tmp_path / "export.csv").write_text("\n".join([",".join(RAW_EXPORT.names), *lines]), encoding="utf-8")
    text = read_export_csv(spark, str(tmp_path / "export.csv"))
    assert text.columns == RAW_EXPORT.names and text.count() == 7
    got = reconcile_export(spark, split_export(text)[0], clean_sku(spark.createDataFrame(crawl, RAW_SKU)), f"{tmp_path}/out")
    previous, current = dt.date(2015, 7, 12), dt.date(2015, 7, 19)
    assert sorted(map(tuple, got.collect())) == [(previous, 1, 1, 1, 0, 0, 0, 1), (current, 3, 3, 2, 1, 0, 1, 0)]
    differences = spark.read.parquet(f"{tmp_path}/out/differences").collect()
    assert sorted((r.date, r.gid, r.field, r.side, r.value) for r in differences) == [
        (previous, 1, "sid", "crawl", 7), (previous, 1, "sid", "export", 8), (current, 2, "likes", "crawl", 1), (current, 2, "likes", "export", 2),
        (current, 2, "price", "crawl", 100), (current, 2, "price", "export", 999), (current, 2, "price", "export", 1999)]
    assert sorted((r.gid, r.side) for r in spark.read.parquet(f"{tmp_path}/out/one_sided").collect()) == [(3, "crawl"), (8, "export")]


def cheapest_by_comparing_all(rows, threshold=0.6):
    """``rows`` are gid, price, sid and title."""
    def pairs(title):
        t = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in title if c != " ")
        return {t[i:i + 2] for i in range(len(t) - 1)}

    rows = [(gid, price, sid, pairs(title)) for gid, price, sid, title in rows]
    for gid, price, sid, x in rows:
        found = [(p, g, s, len(x & y) / len(x | y)) for g, p, s, y in rows if s != sid and x and y and len(x & y) >= threshold * len(x | y) - 1e-12]
        if found:
            p, g, s, similarity = min(found)
            yield gid, (price, g, s, p, similarity)


def test_export_and_crawl_meet_in_one_shuffle(spark):
    rows = clean_sku(spark.createDataFrame([sku_row(1, 1, C, price=100, sales=None), sku_row(2, 1, C, price=None, sales=None)], RAW_SKU))
    compared = compare_listings(rows.where("price IS NULL"), rows.where("price IS NOT NULL"))
    assert len(shuffles(compared)) == 1
    assert [tuple(d) for d in compared.first().differences] == [("price", "export", None), ("price", "crawl", 100)]

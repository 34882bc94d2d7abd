"""Price, sales and title trends with hand-worked values over made-up rows."""

import datetime as dt

from fixtures import C, P, sku_row, write_raw

from shelfwatch import queries


def test_price_index_quartiles(spark, tmp_path):
    prices = [(1, 100, 100), (2, 100, 110), (3, 100, 150), (4, 200, 100), (5, 0, 100), (6, None, 100), (None, 100, 900)]
    rows = [sku_row(i, gid, date, price=price) for i, (gid, before, now) in enumerate(prices)
            for date, price in ((P, before), (C, now))]
    root = write_raw(spark, str(tmp_path), sku=rows)
    # ratios 0.5, 1, 1.1 and 1.5; without the unchanged one 0.5, 1.1 and 1.5
    got = [[round(v, 9) for v in r] for r in queries.category_price_index(spark, root).collect()]
    assert got == [[10, 4, 0.875, 1.05, 1.2, 3, 0.8, 1.1, 1.3]]


def test_sales_ramp_of_new_products(spark, tmp_path):
    rows = [sku_row(1, 1, 20150705), sku_row(2, 2, P, sales=5, price=200), sku_row(3, 2, C, sales=8, price=300),
            sku_row(4, 3, P, sales=9), sku_row(5, 3, 20150726, sales=20), sku_row(6, 2, C, sales=7, price=300)]
    root = write_raw(spark, str(tmp_path), sku=rows)
    got = sorted(tuple(r) for r in queries.new_product_sales_ramp(spark, root).collect())
    first = dt.date(2015, 7, 12)
    # product 3 misses a week, so its later deals are unknown
    assert got == [(first, first, 2, 14, 19.0), (first, dt.date(2015, 7, 19), 1, 2, 6.0), (first, dt.date(2015, 7, 26), 0, 0, 0.0)]


def test_title_terms(spark, tmp_path):
    rows = [sku_row(1, 1, P, sales=5, gname="连衣裙"), sku_row(2, 1, C, sales=8, gname="连衣 裙子a连衣"),
            sku_row(3, 2, C, sales=50, gname="衣裙"), sku_row(4, 3, C, gname=None)]
    root = write_raw(spark, str(tmp_path), sku=rows)
    got = {r[0]: tuple(r)[1:] for r in queries.title_term_trends(spark, root).collect()}
    assert got == {"连衣": (1, 1, 3), "衣裙": (1, 1, 0), "裙子": (0, 1, 3)}

"""Seller groups, repaired weeks, effects, suggestions, predicted categories and restated reports (all rows are made up)."""

import datetime as dt
import random
from itertools import permutations

import numpy as np
from fixtures import C, P, shop_row, sku_row, write_raw
from support import data_dir

from shelfwatch import queries
from shelfwatch.operators.components import connected_components
from shelfwatch.plans import products, repairs, restatement, stores
from shelfwatch.schemas import Period
from shelfwatch.sources.tables import CrawlTable, crawl_tables


def smallest_reachable(links):
    group = {n: n for link in links for n in link}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_chains_stars_and_loops(spark, tmp_path):
    r = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(300, i) for i in range(200, 260)]
    links = chain + star + [(7, 7), (8, 9), (9, 8), (8, 9)] + [(r.randrange(1000, 1100), r.randrange(1000, 1100)) for _ in range(60)]
    r.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path))
    expected = smallest_reachable(links)
    alone = {n for n in expected if all(n not in link or link[0] == link[1] for link in links)}
    assert dict(map(tuple, got.collect())) == {n: g for n, g in expected.items() if n not in alone}
    assert connected_components(spark.createDataFrame([], "a long, b long"), f"{tmp_path}/none").count() == 0


def test_sellers_who_pass_products_on(spark, tmp_path):
    rows = [sku_row(1, 1, P, sid=5), sku_row(2, 1, C, sid=4), sku_row(3, 2, 20150715, sid=4), sku_row(4, 2, C, sid=3),
            sku_row(5, 3, C, sid=9), sku_row(6, None, C, sid=9), sku_row(7, None, C, sid=3), sku_row(8, 4, 20150732, sid=9), sku_row(9, 4, C, sid=3)]
    got = {r["sid"]: (r["group_sid"], r["n_stores"], r["first_date"].day, r["last_date"].day)
           for r in queries.seller_groups(spark, write_raw(spark, str(tmp_path), sku=rows)).collect()}
    assert got == {5: (3, 3, 12, 12), 4: (3, 3, 15, 19), 3: (3, 3, 19, 19), 9: (9, 1, 19, 19)}


def test_repaired_weeks_and_their_log(spark, tmp_path):
    rows = [sku_row(1, 1, 20150705, sales=None, likes=None, price=10), sku_row(2, 1, 20150708, sales=4, likes=None, price=None),
            sku_row(3, 1, C, sales=9, likes=None, price=12), sku_row(4, 2, P), sku_row(5, 3, 20150715)]
    root = write_raw(spark, f"{tmp_path}/raw", sku=rows)
    out = repairs.repaired_product_weeks(spark, crawl_tables(spark, root).sku, f"{tmp_path}/out")
    got = [tuple(r) for r in out.where("gid = 1").orderBy("date").collect()]
    assert got == [(1, dt.date(2015, 7, 5), True, 4, None, 10, 1, 10, 1001, 1), (1, dt.date(2015, 7, 12), False, 4, None, 10, 1, 10, 1001, 5),
                   (1, dt.date(2015, 7, 19), True, 9, None, 12, 1, 10, 1001, 0)]
    assert {r["gid"] for r in out.collect()} == {1, 2}  # product 3 was never in a weekly crawl
    log = spark.read.parquet(f"{tmp_path}/out/log").where("column IN ('sales', 'price')")
    assert {(r["date"].day, r["column"], r["value"], r["source_date"].day) for r in log.collect()} == {
        (5, "sales", 4, 8), (12, "sales", 4, 8), (12, "price", 10, 5)}


def test_effect_of_price_changes(spark, tmp_path):
    weeks = [20150628, 20150705, P, C]
    products = {1: ([0, 10, 15, 35], [9, 9, 5, 5]), 2: ([0, 4, 9, 11], [9, 9, 9, 1]), 3: ([0, 4, None, 11], [9, 9, 9, 9])}
    rows = [sku_row(10 * gid + i, gid, week, sales=sales[i], price=prices[i])
            for gid, (sales, prices) in products.items() for i, week in enumerate(weeks)]
    got = {r["direction"]: tuple(r)[2:] for r in queries.price_change_effect(spark, write_raw(spark, str(tmp_path), sku=rows)).collect()}
    assert got == {"cut": (1, 10.0, 20.0, 12.0), "same": (1, 4.0, 2.0, 0.0)}


def r_squared(x, y):
    x = np.column_stack([np.ones(len(y)), *x])
    rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - rest @ rest / ((y - y.mean()) @ (y - y.mean()))


def test_drivers_equal_a_plain_fit_in_every_order(spark, tmp_path):
    r = random.Random(2)
    shops = [(400 + 5 * r.randrange(20), r.randrange(200), r.randrange(9000), r.randrange(5000), r.randrange(300)) for _ in range(60)]
    rows = [row for i, (grade, ngoods, likes, sales, more) in enumerate(shops)
            for row in (shop_row(i, i, P, grade, ngoods, sales, likes), shop_row(100 + i, i, C, sales=sales + more))]
    odd = [shop_row(900, 900, P, sales=9), shop_row(901, 900, C, sales=8), shop_row(902, 901, P, grade=None), shop_row(903, 901, C)]
    got = queries.shop_deal_drivers(spark, write_raw(spark, f"{tmp_path}/a", shop=rows + odd + rows[:3])).collect()
    grade, ngoods, likes, sales, more = np.array(shops, float).T
    x, y = [grade, np.log1p(ngoods), np.log1p(likes), np.log1p(sales)], np.log1p(more)
    fit = np.linalg.lstsq(np.column_stack([np.ones(60), *x]), y, rcond=None)[0]
    shares = np.zeros(4)
    for order in permutations(range(4)):
        for place, p in enumerate(order):
            shares[p] += (r_squared([x[i] for i in order[:place + 1]], y) - r_squared([x[i] for i in order[:place]], y)) / 24
    assert [r["term"] for r in got] == ["intercept", "grade", "ngoods", "likes", "sales"] and {r["n_shops"] for r in got} == {60}
    np.testing.assert_allclose([r["coefficient"] for r in got], fit, rtol=1e-6)
    np.testing.assert_allclose([r["importance"] for r in got[1:]], shares, atol=1e-9)
    flat = [row if row[7] == C else (*row[:4], 450, *row[5:]) for row in rows]  # one grade only: no unique fit
    for shop in (flat, []):
        got = queries.shop_deal_drivers(spark, write_raw(spark, f"{tmp_path}/b", shop=shop)).collect()
        assert len(got) == 5 and all(r["coefficient"] is None and r["importance"] is None for r in got)


def test_titles_predict_the_category(spark, tmp_path):
    rows = queries.category_from_title(spark, data_dir("odd")).collect()
    assert len({r["gid"] for r in rows}) == len(rows)
    both = [r for r in rows if r["tid2"] is not None and r["predicted_tid2"] is not None]
    assert len(both) > 3000 and sum(r["tid2"] == r["predicted_tid2"] for r in both) > 0.75 * len(both)
    few = [sku_row(1, 1, C, gname="裙子"), sku_row(2, 2, C, gname=None), sku_row(3, 3, C, gname="", tid2=None)]
    got = queries.category_from_title(spark, write_raw(spark, str(tmp_path), sku=few)).collect()
    assert {r["gid"]: r["predicted_tid2"] for r in got}.keys() == {1, 2, 3}
    assert {r["predicted_tid2"] for r in got if r["gid"] != 3} == {None}


def test_differences_are_counted_one_to_one(spark):
    schema = "k string, v double"
    old = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None), ("c", 3.0), ("d", 0.1 + 0.2)], schema)
    new = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.1), ("d", 0.3), (None, 2.0)], schema)
    assert tuple(restatement.differing_rows(old, new).first()) == (2, 2)
    assert tuple(restatement.differing_rows(old.select("k"), new.select("k")).first()) == (1, 1)


def test_reports_read_saved_rows_of_the_compared_dates(spark, tmp_path):
    """Repeated rows and rows without an id stay; the raw crawl is not read again."""
    sku = [sku_row(1, 1, P, sales=3), sku_row(1, 1, P, sales=3), sku_row(2, None, C, gname=None), sku_row(3, 1, C, sales=4), sku_row(4, 1, 20150715), sku_row(5, 1, None)]
    raw = crawl_tables(spark, write_raw(spark, f"{tmp_path}/raw", sku=sku, shop=[shop_row(1, None, C)]))
    saved, period = restatement.saved_dates(spark, raw, Period.of(), f"{tmp_path}/rows"), Period.of()
    for name in ("sku", "shop"):
        was, now = getattr(raw, name), getattr(saved, name)
        for day in (period.previous, period.current):
            assert now.at(day).columns == was.at(day).columns and sorted(map(str, now.at(day).collect())) == sorted(map(str, was.at(day).collect()))
        assert not any("/raw/" in f for f in now.all().inputFiles())
    assert restatement.saved_dates(spark, saved, period, f"{tmp_path}/again") is saved
    sides = stores.store_lifecycle(saved.sku, period)
    for report in (stores.store_new_distribution, stores.store_abandoned_distribution):
        assert report(None, period, sides).collect() == report(raw.sku, period).collect()
    top = products.top_deals_by_status(raw.sku, period)
    few = CrawlTable(products.rows_of(top, raw.sku, period))
    assert products.sku_top_deals(few, period, ranked=top).collect() == products.sku_top_deals(raw.sku, period).collect()


def test_late_rows_restate_reports(spark, tmp_path):
    sku = [sku_row(1, 1, P, sales=3), sku_row(2, 1, C, sales=5), sku_row(3, 2, C), sku_row(10, 1, 20150726), sku_row(11, 3, C, sales=50)]
    shop = [shop_row(1, 1, P), shop_row(2, 1, C)]
    root = write_raw(spark, f"{tmp_path}/raw", sku=sku, shop=shop)
    now = crawl_tables(spark, root)
    before = crawl_tables(spark, write_raw(spark, f"{tmp_path}/then", sku=sku[:3], shop=shop))
    out = restatement.report_restatement(spark, before, now, Period.of(), f"{tmp_path}/out")
    got = {r["name"]: tuple(r)[2:] for r in out.collect()}
    assert len(got) == 17 and got["sku_top_deals"] == (2, 3, 0, 1) and got["shop_by_grade"][2:] == (0, 0)
    restated = {p.name for p in (tmp_path / "out/restated").iterdir()}
    assert restated == {name for name, counts in got.items() if counts[2] + counts[3]}
    assert all(n == before_ - gone + come for before_, n, gone, come in got.values())

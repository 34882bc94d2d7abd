"""Product delta semantics on a hand-built period, with expected values worked out by hand."""

import tempfile

import pytest
from fixtures import C, P, sku_row, write_raw

from shelfwatch import queries

# Made-up crawl: gid 1 retained, gid 2 twice on the previous date, gid 3 new,
# gid 4 gone, a NULL gid on both dates, gid 5 with unknown current sales and
# two rows with invalid date codes that belong to no snapshot.
SKU = [
    sku_row(1, 1, P, sales=10, likes=5, price=1000, sid=100),
    sku_row(2, 1, C, sales=15, likes=7, price=1000, sid=100),
    sku_row(3, 2, P, sales=3, likes=1, price=200, sid=100),
    sku_row(4, 2, P, sales=4, likes=1, price=200, sid=100),
    sku_row(5, 2, C, sales=10, likes=2, price=250, sid=100),
    sku_row(6, 3, C, sales=20, likes=2, price=500, sid=200, tid2=20, tid3=2001),
    sku_row(7, 4, P, sales=9, likes=9, price=900, sid=300),
    sku_row(8, None, P, sales=1, likes=1, price=100, sid=100),
    sku_row(9, None, C, sales=2, likes=1, price=100, sid=100),
    sku_row(10, 5, P, sales=1, likes=1, price=100, sid=100),
    sku_row(11, 5, C, sales=None, likes=3, price=None, sid=100),
    sku_row(12, 1, 20150732, sales=99),
    sku_row(13, 1, 2015719, sales=99),
]


@pytest.fixture(scope="module")
def root(spark):
    return write_raw(spark, tempfile.mkdtemp(prefix="sku-"), sku=SKU)


def test_delta_pairs_repeated_keys_and_zero_fills_new_rows(spark, root):
    rows = sorted((r.gid or 0, r.status, r.sales_prev, r.newsales) for r in queries.sku_delta(spark, root).collect())
    assert rows == [(0, "classical", 1, 1), (1, "classical", 10, 5), (2, "classical", 3, 7),
                    (2, "classical", 4, 6), (3, "new", 0, 20), (5, "classical", 1, None)]


def test_lifecycle_labels_both_sides(spark, root):
    got = sorted((r.side, r.gid or 0, r.status) for r in queries.sku_lifecycle(spark, root).collect())
    assert got == sorted([
        ("current", 1, "classical"), ("current", 2, "classical"), ("current", 3, "new"),
        ("current", 0, "classical"), ("current", 5, "classical"),
        ("previous", 1, "classical"), ("previous", 2, "classical"), ("previous", 2, "classical"),
        ("previous", 4, "offshelf"), ("previous", 0, "classical"), ("previous", 5, "classical")])


def test_overview_counts_pairs_and_keeps_strict_sums(spark, root):
    r = queries.sku_overview(spark, root).collect()[0]
    assert (r.ngoods, r.classical, r.newgoods, r.offshelf) == (6, 5, 1, 1)
    assert r.totdeals is None and r.newdeals is None and r.gmv is None
    # Likes are known everywhere: 7 + 2 + 2 (twice, gid 2) + 2 + 1 + 3.
    assert r.totlikes == 7 + 2 * 2 + 2 + 1 + 3
    assert r.newlikes == 2 + (1 + 1) + 2 + 0 + 2
    # Mean of the known prices over the delta rows (gid 2 counts twice).
    assert r.mprice == pytest.approx((1000 + 250 * 2 + 500 + 100) / 5 / 100)
    assert (r.nmtype, r.nstype, r.nstore) == (2, 2, 2)


def test_by_status_shares_and_total_row(spark, root):
    rows = {(r.status, r.is_total): r for r in queries.sku_by_status(spark, root).collect()}
    assert set(rows) == {("classical", False), ("new", False), (None, True)}
    new = rows[("new", False)]
    assert (new.ngoods, new.newdeals, new.gmv, new.nstore) == (1, 20, 100.0, 1)
    assert new.goodsratio == pytest.approx(1 / 6)
    total = rows[(None, True)]
    assert total.goodsratio == 1.0 and total.dealratio is None
    assert [r.is_total for r in queries.sku_by_status(spark, root).collect()] == [False, False, True]


def test_top_deals_order_and_names(spark, root):
    top = queries.sku_top_deals(spark, root).collect()
    assert [(r.gid, r.newsales) for r in top][:4] == [(3, 20), (2, 7), (2, 6), (1, 5)]
    assert top[-1].newsales is None
    assert all(r.gname == "g" and r.sname == "s" for r in top)
    per_status = queries.sku_top_deals_per_status(spark, root, k=2).collect()
    assert [(r.status, r.rank, r.gid, r.newsales) for r in per_status] == [
        ("classical", 1, 2, 7), ("classical", 2, 2, 6), ("new", 1, 3, 20)]


def test_same_date_gives_zero_deltas(spark, root):
    rows = queries.sku_delta(spark, root, previous="2015-07-19", current="2015-07-19").collect()
    assert {r.status for r in rows} == {"classical"}
    assert all(r.newsales in (0, None) and r.newlikes == 0 for r in rows)


def test_empty_current_snapshot(spark, root):
    assert queries.sku_by_status(spark, root, current="2015-07-26").count() == 0
    r = queries.sku_overview(spark, root, current="2015-07-26").collect()[0]
    assert (r.ngoods, r.nstore, r.offshelf, r.totdeals) == (0, 0, 6, 0)

"""Properties over generated crawls with repeated and NULL keys and NULL counters."""

import tempfile

from support import assert_same_rows
from fixtures import C, P, sku_row, write_raw
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwatch import queries
from shelfwatch.plans import reference_sql as R

def maybe(s):
    return st.one_of(st.none(), s)


row = st.tuples(
    st.sampled_from([P, C]),
    maybe(st.integers(1, 4)),
    maybe(st.integers(-5, 50)),
    maybe(st.integers(0, 20)),
    maybe(st.integers(1, 300)),
    maybe(st.integers(1, 3)),
)
crawls = st.lists(row, min_size=0, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _root(spark, rows):
    sku = [sku_row(i, gid, d, sales=s, likes=lk, price=p, sid=sid, tid2=sid)
           for i, (d, gid, s, lk, p, sid) in enumerate(rows)]
    return write_raw(spark, tempfile.mkdtemp(prefix="prop-"), sku=sku)


@SETTINGS
@given(crawls)
def test_weighted_reports_equal_brute_force_pairs(spark, rows):
    root = _root(spark, rows)
    for name in ("sku_by_status", "store_metrics", "sku_overview", "sku_top_deals", "sku_top_deals_per_status",
                 "negative_delta_audit", "price_change_by_category", "status_crosstab"):
        assert_same_rows(getattr(queries, name)(spark, root), getattr(R, name.upper()), root)


@SETTINGS
@given(crawls)
def test_lifecycle_laws(spark, rows):
    root = _root(spark, rows)
    fwd = queries.sku_lifecycle(spark, root).collect()
    back = queries.sku_lifecycle(spark, root, previous="2015-07-19", current="2015-07-12").collect()
    def count(rs, side, status):
        return sum(1 for r in rs if r.side == side and r.status == status)

    n_cur = sum(1 for d, *_ in rows if d == C)
    n_prev = sum(1 for d, *_ in rows if d == P)
    assert count(fwd, "current", "classical") + count(fwd, "current", "new") == n_cur
    assert count(fwd, "previous", "classical") + count(fwd, "previous", "offshelf") == n_prev
    assert count(fwd, "current", "new") == count(back, "previous", "offshelf")
    assert count(fwd, "previous", "offshelf") == count(back, "current", "new")


def test_repartitioning_changes_nothing(spark, sf0001):
    from shelfwatch.plans import products
    from shelfwatch.schemas import DEFAULT_PERIOD
    from shelfwatch.sources.clean import clean_sku
    from shelfwatch.sources.raw import read_raw
    from shelfwatch.sources.tables import CrawlTable

    raw = read_raw(spark, sf0001, "sku_snapshot")
    a = products.sku_by_status(CrawlTable(raw, clean_sku), DEFAULT_PERIOD).collect()
    b = products.sku_by_status(CrawlTable(raw.repartition(7, "kid"), clean_sku), DEFAULT_PERIOD).collect()
    assert a == b

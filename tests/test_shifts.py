"""Store churn by size band and category share shifts, against brute-force counts over built rows."""

import tempfile
from collections import Counter

from fixtures import C, P, sku_row, write_raw

from shelfwatch import queries
from shelfwatch.plans.stores import store_size_labels


def _band(n):
    for label, (lo, hi) in zip(store_size_labels(), [(0, 1), (1, 5), (5, 20), (20, 100), (100, 500)]):
        if lo < n <= hi:
            return label
    return store_size_labels()[-1]


def _rows():
    rows, kid = [], 0

    def add(sid, date, n, **kw):
        nonlocal kid
        for _ in range(n):
            kid += 1
            rows.append(sku_row(kid, kid, date, sid=sid, **kw))

    # Retained stores at the band edges, one of them the NULL store.
    for sid, n_prev, n_cur in ((1, 1, 9), (2, 5, 1), (3, 6, 2), (None, 20, 3), (4, 21, 1), (5, 501, 2)):
        add(sid, P, n_prev)
        add(sid, C, n_cur)
    # Abandoned stores, banded by their previous listings.
    for sid, n in ((6, 1), (7, 2), (8, 100), (9, 101)):
        add(sid, P, n)
    # New stores, banded by their current listings.
    for sid, n in ((10, 1), (11, 500), (12, 7)):
        add(sid, C, n)
    # A row with an invalid date and one on another day belong to neither snapshot.
    add(13, 20150230, 1)
    add(14, 20150713, 1)
    return rows


def _expected(rows):
    prev, cur = Counter(), Counter()
    for r in rows:
        date, sid = r[10], r[8]
        if date == P:
            prev[sid] += 1
        elif date == C:
            cur[sid] += 1
    out = {label: [0, 0, 0] for label in store_size_labels()}
    for sid, n in prev.items():
        out[_band(n)][0 if sid in cur else 1] += 1
    for sid, n in cur.items():
        if sid not in prev:
            out[_band(n)][2] += 1
    return [(label, r, a, (a / (r + a)) if r + a else None, new) for label, (r, a, new) in out.items()]


def test_store_size_churn_matches_brute_force(spark):
    rows = _rows()
    root = write_raw(spark, tempfile.mkdtemp(prefix="churn-"), sku=rows)
    got = [tuple(r) for r in queries.store_size_churn(spark, root).collect()]
    assert got == _expected(rows)


def test_category_share_shift_sums_to_zero(spark):
    rows = [sku_row(1, 1, P, tid2=10, sales=10, price=100), sku_row(2, 2, P, tid2=20, sales=30, price=200),
            sku_row(3, 1, C, tid2=10, sales=30, price=100), sku_row(4, 3, C, tid2=None, sales=10, price=100),
            sku_row(5, 4, C, tid2=20, sales=None, price=100)]
    root = write_raw(spark, tempfile.mkdtemp(prefix="shift-"), sku=rows)
    got = {r.tid2: r for r in queries.category_share_shift(spark, root).collect()}
    assert set(got) == {10, 20, None}
    assert (got[10].n_prev, got[10].n_cur, got[20].n_cur, got[None].n_prev) == (1, 1, 1, 0)
    # Unknown sales are skipped: the current whole is 30 + 10 deals.
    assert (got[10].deal_share_cur, got[None].deal_share_cur, got[20].deal_share_cur) == (0.75, 0.25, 0.0)
    assert abs(got[10].deal_shift - (0.75 - 0.25)) < 1e-12
    assert got[20].value_prev == 60.0
    for col in ("listing_shift", "deal_shift", "value_shift"):
        assert abs(sum(getattr(r, col) for r in got.values())) < 1e-12

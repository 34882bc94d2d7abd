"""Test-data folders and comparison of Spark results with reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["sku_snapshot", "shop_snapshot", "category_snapshot", "sku_export"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, root: str) -> None:
    """The Spark result equals the reference SQL result as a multiset of rows."""
    cols, expected = duck_rows(sql, root)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g, e = as_bag(got), as_bag(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}; missing {missing}; extra {extra}")


def plan_lines(df) -> list[str]:
    """The operators of the physical plan as it is before it runs, the last one first."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def shuffles(df) -> list[str]:
    return [line for line in plan_lines(df) if "Exchange hashpartitioning" in line]

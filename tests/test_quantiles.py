"""Exact quantiles per group equal numpy's linear interpolation over the gathered values."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwatch.operators.quantiles import exact_quantiles

SCHEMA = StructType([StructField("g", StringType()), StructField("v", LongType())])
PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _expected(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: (len(vs), [float(np.percentile(vs, p * 100)) for p in PROBS]) for g, vs in groups.items()}


def _check(spark, rows):
    got = exact_quantiles(spark.createDataFrame(rows, SCHEMA), "g", "v", PROBS).collect()
    exp = _expected(rows)
    assert {r.g for r in got} == set(exp)
    for r in got:
        n, qs = exp[r.g]
        assert r.n == n
        for p, q in zip(PROBS, qs):
            got_q = r["q" + f"{p:g}".replace(".", "_")]
            assert abs(got_q - q) <= 1e-9 * max(1.0, abs(q)), (r.g, p, got_q, q)


def test_hot_group_with_ties_and_wide_values(spark):
    # A group holding most rows, many ties, negative and very large values, NULL group and NULL values.
    rows = [("hot", v % 7) for v in range(3000)] + [("hot", -(2 ** 40)), ("hot", 2 ** 50)]
    rows += [("one", 5), (None, 3), (None, 4), ("empty", None), ("pair", -1), ("pair", 10)]
    _check(spark, rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-70000, 70000), st.integers(-2 ** 60, 2 ** 60))),
                min_size=1, max_size=40))
def test_random_groups(spark, rows):
    _check(spark, rows)

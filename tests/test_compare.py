"""The pair-free comparison counts equal counting every pair of a key by brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwatch.operators.compare import compare_to_points

SCHEMA = StructType([StructField("g", StringType()), StructField("v", LongType())])

# Values that differ first at each of the four 16-bit digits, around zero and at the extremes.
EDGES = [0, 1, -1, 65535, 65536, -65536, -65537, 1 << 32, (1 << 32) - 1, -(1 << 32),
         1 << 48, (1 << 48) + 1, -(1 << 48), (1 << 58) + 3, -(1 << 58), 12, 13]


def brute(probes, points):
    out = {}
    for g, v in probes:
        if v is None:
            continue
        same = [p for h, p in points if h == g]
        known = [p for p in same if p is not None]
        lt = [p for p in known if p < v]
        gt = [p for p in known if p > v]
        out[(g, v)] = (len(same), len(lt), sum(lt), sum(1 for p in known if p == v), len(gt), sum(gt))
    return out


def run(spark, probes, points):
    pr = spark.createDataFrame(probes, SCHEMA)
    pt = spark.createDataFrame(points, SCHEMA)
    got = compare_to_points(pr, pt, "g", "v").collect()
    return {(r.g, r.v): (r._m, r._lt, r._lt_sum, r._eq, r._gt, r._gt_sum) for r in got}


def test_every_digit_level_and_null_keys(spark):
    keys = ["a", "b", None]
    points = [(k, v) for k in keys for v in EDGES] + [("a", 12), ("a", 12), (None, None), ("b", None), ("c", 5)]
    probes = [(k, v) for k in keys + ["d"] for v in EDGES + [7, -(1 << 40)]] + [("a", None), ("a", 12)]
    got = run(spark, probes, points)
    assert got == brute(probes, points)


def test_extreme_values_alone(spark):
    lo, hi = -(1 << 63), (1 << 63) - 1
    points = [("lo", lo), ("hi", hi), ("lo", None)]
    probes = [("lo", lo), ("lo", hi), ("hi", lo), ("hi", hi), ("hi", 0)]
    assert run(spark, probes, points) == brute(probes, points)


pairs = st.lists(st.tuples(st.sampled_from(["x", "y", None]),
                           st.one_of(st.none(), st.sampled_from(EDGES), st.integers(-70000, 70000))),
                 max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs, pairs)
def test_matches_brute_force(spark, probes, points):
    assert run(spark, probes, points) == brute(probes, points)


def test_one_key_with_many_values_takes_two_shuffles_and_running_sums(spark):
    rows = spark.range(1000).selectExpr("CAST(NULL AS STRING) AS g", "id AS v")
    plan = compare_to_points(rows, rows, "g", "v")._jdf.queryExecution().sparkPlan().toString()
    assert "unboundedfollowing" not in plan.lower()
    executed = compare_to_points(rows, rows, "g", "v")._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning") == 2

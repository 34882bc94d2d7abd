"""Vector and URL operators against plain versions, on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from shelfwatch.llm.near_vectors import linked, near_vectors
from shelfwatch.llm.top_products import top_products
from shelfwatch.llm.url_templates import judge_urls, merge_siblings, with_templates

ODD = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] + [1.0] * 7), (904, [None] + [1.0] * 7), (None, [1.0] * 8)]


def vectors(spark):
    """Clusters of near vectors, copies and odd ones."""
    r = np.random.default_rng(0)
    x = np.repeat(r.normal(size=(30, 8)), 5, axis=0) + r.normal(size=(150, 8)) * 0.25
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    return x, spark.createDataFrame([(i, v, "clash", 1) for i, v in rows + ODD], "vec_id long, embedding array<double>, node string, links int")


def test_near_vectors_in_several_tiles(spark):
    x, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in x:
        label = np.array([label[row].min() for row in near])
    got = {r["vec_id"]: r for r in near_vectors(table, tile=40).collect()}
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(len(x))] == [(int(n) - 1, int(c)) for n, c in zip(near.sum(1), label)]
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i, _ in ODD)
    assert near_vectors(table.limit(0)).count() == 0


def test_tiles_compare_few_pairs_exactly_and_each_pair_once():
    """Of made-up vectors with some near copies; one overflows when it is squared and links with nothing."""
    x = np.random.default_rng(1).normal(size=(1200, 32))
    x[600:610] = x[:10] * 1.01
    x[700] = 1e200
    pairs = [(int(a), int(b)) for r, c in linked(x, None, 0.9) for a, b in zip(r, c)]
    assert sorted(pairs) == [(i, 600 + i) for i in range(10)]
    assert [(int(a), int(b)) for r, c in linked(x[:10], x[600:], 0.9) for a, b in zip(r, c)] == [(i, i) for i in range(10)]


def test_near_vectors_of_single_precision(spark):
    """Zeros of either sign are equal, and rows with the same vector or the same id count one by one."""
    rows = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (2, [0.1, 1.0]), (3, [1.0, 0.0]), (4, None), (None, [0.0, 1.0]), (5, [float("inf"), 1.0])]
    for kind in ("float", "double"):
        got = near_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")).collect()
        assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in got) == [
            (0, 0, None, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True)]


def test_top_products_in_several_shards(spark):
    x, table = vectors(spark)
    whole = np.vstack([np.floor(x * 256), np.zeros(8)]).astype(int)
    ids = [*range(len(x)), 902]
    found = top_products(table, F.col("vec_id") % 10 == 0, shard=40).where("vec_id <> 901").collect()
    for q in range(0, len(x), 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in zip(ids, whole) if i != q)[:5]
        assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [(i, -s) for s, i in best]
    assert top_products(table.limit(0), F.lit(True)).count() == 0


def test_many_vectors_without_components(spark):
    table = spark.createDataFrame([(i, []) for i in range(300)] + [(900, [1.0])], "vec_id long, embedding array<double>")
    found = top_products(table, F.col("vec_id") == 2).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(i, 0) for i in (0, 1, 3, 4, 5)]


def test_templates_of_deep_paths(spark):
    paths = [f"/a/b/c/d/e/{k}/{i}" for k in "xy" for i in range(10)] + [f"/a/b/{i}/c/d/e" for i in range(10)] + ["/p/q/r/s/t/u", "", "/", "//"]
    rows = spark.createDataFrame([("h", p) for p in paths], "host string, path string")
    found = {r["path"]: r["template"] for r in with_templates(rows, "host", "path").collect()}
    assert found["/a/b/c/d/e/x/3"] == "/a/b/c/d/e/x/*" and found["/a/b/7/c/d/e"] == "/a/b/*/c/d/e" and found["/p/q/r/s/t/u"] == "/*" * 6


def test_siblings_merge_unless_their_rates_differ(spark):
    """Rates just around a round number merge, as do small samples; large samples with different rates don't."""
    rows = [("a", 0.199, 1000.0), ("b", 0.201, 1000.0), ("c", 0.3, 2.0), ("d", 0.4, 1000.0), ("e", 0.9, 1000.0)]
    table = spark.createDataFrame([("h", "", t, r, n) for t, r, n in rows], "host string, parent string, template string, rate double, labelled double")
    assert {r["template"]: r["group"] for r in merge_siblings(table).collect()} == {"a": 0, "b": 0, "c": 0, "d": 1, "e": 2}


def test_url_rules_and_templates(spark):
    urls = ["http://A.shop.example/bad/1?x", "https://shop.example/good/2#y", "http://shop.example/good", None, "no scheme", "ftp://other.example"]
    urls += [f"http://shop.example/bad/{i}" for i in range(20)] + [f"http://new.example/bad/{i}" for i in range(20)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in judge_urls(pages, ["shop.example/"], ["shop.example/bad/"]).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(6)] == [
        ("a.shop.example", "/bad/1", "shop.example/bad/", "block"), ("shop.example", "/good/2", "shop.example/", "allow"),
        ("shop.example", "/good", "shop.example/", "allow"), ("", "", None, got[3]["verdict"]), ("", "", None, got[4]["verdict"]),
        ("other.example", "", None, got[5]["verdict"])]
    assert got[30]["rule"] is None and got[30]["verdict"] == "block"  # its host is new, but its template is known
    assert judge_urls(pages.limit(0), ["a/"], ["b/"]).count() == 0

"""Fill-in-the-middle examples and ranked search against plain versions, on small made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import search
from shelfwatch.llm.fill_in_middle import fill_in_middle, restore
from shelfwatch.llm.search import search_documents

ODD = [None, "", " ", "a", "it's 5 o'clock\n", "Größe 北京 \U0001f600x", "has <P> in it", "<S", "<M", "x<", "P>", "\x00", "word " * 30_000]


def sentences(n, seed, vocabulary=60):
    r = random.Random(seed)
    return [" ".join(f"W{int(r.paretovariate(0.7)) % vocabulary}" for _ in range(r.randint(1, 60))) + "." for _ in range(n)]


def test_middles(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(ODD + sentences(150, 1))] + [(3, "again", None, None), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts string, n string")
    got = fill_in_middle(docs).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r["text"] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected
        assert (r["n"], r["restored"]) == (len(units), text)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"} and {r["cuts"] for r in got} == {"clash", None}
    assert fill_in_middle(docs.limit(0)).count() == 0


def ranking(docs, items, k=20):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = [(i, Counter(term.findall((t or "").translate(low)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total, held = len(counts), sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 25 + (25 * c.total() * n) // total
            worth = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m)) for t in c}
            scores.append((-sum(worth.get(t, 0) for t in term.findall((text or "").translate(low))), i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1))


@pytest.mark.parametrize("block", [2, 5000])
def test_search(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block)
    texts = ODD + sentences(300, 2) + ["W1 w2"] * 30 + ["ÄPFEL äpfel w9"]
    items = [(7, "w1 W2 w2 nowhere"), (8, None), (9, ""), (10, "?!"), (11, "äpfel w59"), (7, "w3"), (None, "Größe 5")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n string").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(map(tuple, search_documents(docs, queries).collect())) == Counter(ranking(list(enumerate(texts)), items))
    assert search_documents(docs.limit(0), queries).count() == search_documents(docs, queries.limit(0)).count() == 0

"""Document operators against plain versions, on small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import language, shingle_join
from shelfwatch.llm.common import word_count
from shelfwatch.llm.language import fit_languages
from shelfwatch.llm.lines import LineRuns, drop_repeated_lines
from shelfwatch.llm.mixing import mix_sources
from shelfwatch.llm.packing import best_fit, pack_documents
from shelfwatch.llm.shingle_join import drop_near_copies, similar_documents
from shelfwatch.llm.substrings import remove_repeated_substrings
from shelfwatch.llm.toxicity import fit_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string, component string, H long, row int"


def words(n, seed, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages and lines, odd texts, a repeated id, a NULL id, and clashing column names."""
    base, passage, line = words(60, 1), words(60, 2), "A Line that " + words(9, 3)
    near = base.split()
    near[30] = "changed"
    texts = [base, base, base.upper(), " ".join(near), None, "", "  \n ", "two words", "Two  words", "é" * 300, "a" * 500,
             words(5000, 4) + passage, *[f"{words(20, i)} {passage} {words(20, -i)}" for i in range(5, 8)],
             *[f"{words(9, 50 + i)}\n {line}\t\n{words(3, i)}\n{line.upper()}" for i in range(6)]]
    ids = [*range(len(texts) - 2), 3, None]
    rows = [(i, t, "xx", f"s{k % 3}" if k % 4 else None, "clash", "clash", k, k) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_lines(docs, rows):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key, held = lambda line: line.strip(" \t\n\v\f\r").translate(low), defaultdict(set)
    rank = lambda i: -1 if i is None else i
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                held[key(line)].add(rank(i))
    stays = lambda i, k: len(held[k]) < 5 or max(held[k]) == rank(i)
    expected = Counter((i, "\n".join(x for x in (t or "").split("\n") if stays(i, key(x)))) for i, t in rows)
    for batches in (1, 4, 9):
        got = drop_repeated_lines(docs, batches=batches)
        assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == expected
    assert got.agg(F.sum("n_dropped")).first()[0] > 5


def test_later_batches_read_runs_without_a_shuffle(spark):
    lines = spark.range(3000).selectExpr("id % 700 AS h", "CAST(id % 7 AS INT) AS g", "id AS doc")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with LineRuns(spark) as runs:
            for low in range(2500, -1, -500):
                runs.add(lines.where(f"doc >= {low} AND doc < {low + 500}"))
            assert [len(level) for level in runs.levels] == [0, 2]
            plan = runs.unseen(runs.save(lines.select("h", "g")))._jdf.queryExecution().executedPlan().toString()
            assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
            assert runs.frequent(5).count() == 200  # 3000 rows over 700 lines: 200 come five times
            names = runs.names
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not any(spark.catalog.tableExists(name) for name in names)


def test_substrings(docs, rows):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k:k + 200] for _, b in data for k in range(len(b) - 199))
    expected = Counter()
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        expected[i, len(b), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).digest()] += 1
    got = remove_repeated_substrings(docs).collect()
    assert Counter((r[0], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).digest()) for r in got) == expected


def shingle_groups(texts, threshold=0.9):
    """Size of the set of three-word shingles of each text, and a number for the group that links connect it to."""
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and group[a] != group[b] and len(x & y) >= threshold * len(x | y) - 1e-9:
                group = [group[b] if g == group[a] else g for g in group]
    return [len(x) for x in sets], group


@pytest.mark.parametrize("exact", [False, True])
def test_shingle_groups(docs, rows, exact):
    sizes, group = shingle_groups([t for _, t in rows])
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, n, least[g]) for (i, _), n, g in zip(rows, sizes, group))
    got = similar_documents(docs, words=3, threshold=0.9, exact=exact).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == expected
    kept = drop_near_copies(docs, words=3, threshold=0.9)
    assert kept.columns == docs.columns
    assert kept.where("doc_id IN (0, 1, 2)").count() == 1


@pytest.mark.parametrize("exact", [False, True])
def test_groups_of_a_block_too_large_for_one_task(spark, monkeypatch, exact):
    """Many near copies of one text, some linked only through others and some with nothing."""
    monkeypatch.setattr(shingle_join, "CHUNK", 15)
    monkeypatch.setattr(shingle_join, "PIVOTS", 2)
    base, r, texts = words(120, 1).split(), random.Random(5), []
    for i in range(150):
        copy = list(base if i % 3 else texts[r.randrange(len(texts))].split()) if texts else list(base)
        for _ in range(r.randint(0, 5)):
            copy[r.randrange(120)] = f"edit{r.randrange(30)}"
        texts.append(" ".join(copy))
    _, group = shingle_groups(texts)
    assert len(set(group)) > 10 and max(Counter(group).values()) > 30
    got = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 0.9, exact=exact).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: group.index(g) for i, g in enumerate(group)}


def test_a_block_twice_as_large_costs_twice_as_much(spark, monkeypatch):
    """Near copies with too many edits to link are compared in proportion to their number."""
    monkeypatch.setattr(shingle_join, "CHUNK", 50)
    counts, join = [], shingle_join._tree_join
    monkeypatch.setattr(shingle_join, "_tree_join", lambda dealt, *rest: (counts.append(dealt.count()), join(dealt, *rest))[1])
    base, r = words(200, 1).split(), random.Random(6)

    def dealt(n):
        copies = [[w if r.random() > 0.05 else f"edit{r.random()}" for w in base] for _ in range(n)]
        counts.clear()
        similar_documents(spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id long, text string"), 5, 0.8)
        return sum(counts)

    assert dealt(600) < 3 * dealt(300) + 100


def test_mixture_reaches_its_targets(docs):
    mix = mix_sources(docs, word_count(F.col("text"))).collect()
    assert len(mix) == docs.count()
    total = sum(r["size"] for r in mix)
    assert sum({r["source"]: r["target"] for r in mix}.values()) == pytest.approx(1.5 * total)
    assert all(0 <= r["times"] <= 2 and r["target"] <= 2 * r["source_size"] for r in mix)


def test_packing_places_every_word_once(docs):
    pieces = pack_documents(docs, word_count(F.col("text")), capacities=(64, 128, 256)).collect()
    assert sum(r["length"] for r in pieces) == docs.select(F.sum(word_count(F.col("text")))).first()[0]
    ends = defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r["sequence"], r["offset"])):
        assert r["offset"] == ends[r["sequence"]]
        ends[r["sequence"]] += r["length"]
        assert ends[r["sequence"]] <= r["capacity"]
    assert best_fit([60, 50, 30], [64, 100]) == ([0, 1, 1], [0, 0, 50], [64, 100])


def test_toxicity_finds_held_out_insults(spark):
    """Invented insults mark the toxic texts."""
    texts = [(i, words(40, i) + (" you zzinsult zzfool " if i % 5 == 0 else " you are here "), int(i % 5 == 0)) for i in range(400)]
    data = spark.createDataFrame([*texts, (400, None, None), (401, "", 0)], "doc_id long, text string, toxic int")
    model = fit_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"), F.col("doc_id") < 300)
    found = {r["doc_id"]: r["score"] for r in model.score(data.drop("toxic")).collect()}
    assert len(found) == 402 and all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] >= 0.5) == (i % 5 == 0) for i in range(300, 400)) >= 97
    assert found[400] < 0.5 and found[401] < 0.5


def test_language_of_held_out_texts(spark):
    data = spark.createDataFrame([(i, words(30, i, "abcde" if i % 2 else "defgh"), "one" if i % 2 else "two") for i in range(100)]
                                 + [(100, None, None), (101, "12 ½ ² !", "one"), (102, "abcde" * 2000, None)], "doc_id long, text string, lang string")
    model = fit_languages(data, F.col("doc_id") < 60, ["a", "ab", "b", "d", "de", "e", "gh", "h"])
    found = {r["doc_id"]: r["lang_pred"] for r in model.predict(data).collect()}
    assert all(found[i] == ("one" if i % 2 else "two") for i in range(60, 100))
    assert found[100] == found[101] == "und" and found[102] == "one"


def test_words_are_summed_over_all_segmentations():
    """Against listing them, for short words and, in logarithms, for one of more than 40 letters."""
    vocabulary, p = ["a", "ab", "abc", "b", "bcab"], np.array([[0.1], [0.2], [0.05], [0.15], [0.3], [0.2], [0]])

    def segmentations(word):
        return [[]] if not word else [[word[:k], *rest] for k in range(1, 5) if k <= len(word) and (word[:k] in vocabulary or k == 1)
                                      for rest in segmentations(word[k:])]

    number = lambda piece: vocabulary.index(piece) if piece in vocabulary else 5
    words = ["a", "abcab", "xabcabb", "zz", "abc" * 4 + "x" * 30]
    every = [[(s, np.prod([p[number(x), 0] for x in s])) for s in segmentations(w)] for w in words]
    totals = np.array([sum(q for _, q in e) for e in every])
    assert np.allclose(language.word_scores(words, language.Pieces(vocabulary), p)[:, 0], np.log(totals))
    times, expected = np.array([1.0, 2, 3, 4, 5]), np.zeros(6)
    for e, total, n in zip(every, totals, times):
        for s, q in e:
            np.add.at(expected, [number(x) for x in s], n * q / total)
    assert np.allclose(language.expected_counts(words, times, language.Pieces(vocabulary), p[:, 0]), expected)
    assert language.letters("½ ² ① 12 _ Ünï") == ["ünï"]


def test_empty_tables(docs):
    none, size = docs.limit(0), word_count(F.col("text"))
    results = [drop_repeated_lines(none), remove_repeated_substrings(none), similar_documents(none), mix_sources(none, size), pack_documents(none, size),
               fit_toxicity(none, none.withColumn("toxic", F.lit(1)), F.lit(True)).score(none), fit_languages(none, F.lit(True), ["a"]).predict(none)]
    assert [r.count() for r in results] == [0] * len(results)

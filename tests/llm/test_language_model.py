"""The language model: counts against a plain version, probabilities that add up, and better scores for held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import language_model
from shelfwatch.llm.language_model import WIDTH, fit_language_model, probabilities, weight_rows

ODD = [None, "", " \n", "New", "x", "x x x", "word " * 20_000]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, each in one of two vocabularies, so that the words before tell which words to expect."""
    r, out = random.Random(4), []
    for i in range(600):
        words = [f"{'ab'[i % 2]}{int(r.paretovariate(0.8)) % 300}{'xyz'[i % 3]}" for _ in range(r.randint(5, 80))]
        out.append(" ".join(words).replace("a1x", "A1x"))
    return out + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, rare string").repartition(3)


@pytest.fixture(scope="module", params=[0.02, 2e-6])
def model(docs, request):
    """Once with most counts in a table, once with all of them in every task."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "COMMON", request.param)
        return fit_language_model(docs, F.col("doc_id") % 4 != 0)


def test_counts_and_base_scores(docs, model, texts):
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total, words = counts.total(), len(counts)
    got = {r["doc_id"]: r for r in model.score(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (words + 1))) for w in t)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9)


def test_held_out_texts_are_likelier_than_by_counts(docs, model):
    held = model.score(docs.where("doc_id % 4 = 0 AND doc_id < 600"))
    gain, better = held.agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens")), F.avg((F.col("score") > F.col("base_score")).cast("int"))).first()
    assert gain > 0.05 and better > 0.9


def test_probabilities_of_all_words_add_up_to_one(spark, model):
    """All known words and a new one of each class, after the same beginning."""
    counts, v = model.counts.toPandas(), model.vocabulary
    context = np.array([[5], [7], [9], [11]], np.uint64)
    classes = probabilities(model.weights, weight_rows(context))[0]
    total = 0
    for kind in range(WIDTH):
        within = probabilities(model.weights, weight_rows(context[:2], np.array([kind])))[0]
        own = v.outputs[(v.kinds == kind) & (v.outputs > 0)]
        rest = counts[(counts["kind"] == kind) & ~counts["hash"].isin(v.hashes[v.outputs > 0].view(np.int64))]["count"]
        total += classes[kind] * (within[own].sum() + within[0] * ((rest + 0.1).sum() + 0.1) / v.rest[kind])
    assert total == pytest.approx(1, abs=1e-4)


def test_no_training_text(docs):
    model = fit_language_model(docs, F.lit(False))
    scored = model.score(docs).agg(F.count("score"), F.max("n_known"), F.max("train_tokens")).first()
    assert tuple(scored) == (docs.count(), 0, 0)
    assert model.score(docs.limit(0)).count() == 0

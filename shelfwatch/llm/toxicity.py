"""Toxicity scores from gradient-boosted trees over a few dense features of each text.

A lexicon is learned first: words that labelled toxic documents use far more
often than others.  The trees see how dense such words are, how many stand near
a second-person pronoun, and how much of the text is capitals, punctuation and
disguised words.  Isotonic regression on labelled rows that the trees did not
see turns their output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.common import checkpoint, fresh

#: Second-person pronouns of English, French, German and Spanish.
YOU = frozenset("you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer "
                "tú ti tuyo usted ustedes vosotros os vuestro".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[0134578@$!*]+[^\W\d_]+)+")
INSIDE = re.compile(r"[0134578@$!*](?=[^\W\d_])")  # found fast, and in every disguised word
SIGNS, CAPITALS = b"!?*#$%&@", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = 9


def word_list(text: str | None) -> tuple[list[str], int]:
    """Lower-case words, with disguised ones restored after them, and the number of those."""
    low = (text or "").lower()
    disguised = DISGUISED.findall(low) if INSIDE.search(low) else []
    return WORD.findall(low) + [w.translate(DISGUISES) for w in disguised], len(disguised)


def share(data: bytes, kind: bytes) -> float:
    """The share of the bytes that are of a kind."""
    return 1 - len(data.translate(None, kind)) / len(data)


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one text; all zero for a text without words."""
    words, disguised = word_list(text)
    if not words:
        return [0.0] * FEATURES
    hits = [i for i, w in enumerate(words) if w in lexicon]
    near = sum(any(w in YOU for w in words[max(0, i - 5):i + 6]) for i in hits)
    weight = sum(lexicon[words[i]] for i in hits)
    n, data = len(words), text.encode()
    return [len(hits) / n, weight / n, float(min(len(hits), 50)), float(min(len({words[i] for i in hits}), 50)), near / n,
            share(data, CAPITALS), share(data, SIGNS), disguised / n,
            float(min(n, 5000))]


def learn_lexicon(labelled: DataFrame, min_docs: int = 3, min_odds: float = 8.0, most_words: int = 1000) -> dict[str, float]:
    """Words by log odds: in ``min_docs`` toxic documents and at least ``min_odds`` times as common there.

    ``labelled`` has ``text, toxic``.  Document counts are added up in every
    task first; at most ``most_words`` words reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = {label: Counter() for label in (0, 1)}
            for text, toxic in zip(b["text"], b["toxic"]):
                found[int(toxic)].update(set(word_list(text)[0]) | {""})
            yield pd.DataFrame([(w, n * label, n * (1 - label)) for label, c in found.items() for w, n in c.items()],
                               columns=["word", "bad", "good"])

    words = labelled.select("text", "toxic").mapInPandas(count, "word string, bad long, good long")
    words = checkpoint(words.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where((F.col("bad") >= min_docs) | (F.col("word") == "")))
    totals = words.where("word = ''").first()
    if totals is None:
        return {}
    odds = F.log((F.col("bad") + 0.5) / (totals["bad"] + 1.0)) - F.log((F.col("good") + 0.5) / (totals["good"] + 1.0))
    best = (words.where("word <> ''").withColumn("odds", odds).where(F.exp("odds") >= min_odds)
            .orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "word").limit(most_words))
    return {r["word"]: r["odds"] for r in best.collect()}


class ToxicityModel:
    """A lexicon, trees and their calibration."""

    def __init__(self, lexicon: dict[str, float], trees: GBTClassificationModel | None = None, calibration: IsotonicRegressionModel | None = None):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def features(self, text: Column) -> Column:
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def dense(texts: pd.Series) -> pd.Series:
            return pd.Series([text_features(t, lexicon) for t in texts])

        return array_to_vector(dense(text))

    def raw(self, docs: DataFrame, text: str, margin: str) -> DataFrame:
        """``docs`` with the trees' probability before calibration."""
        features, probability = fresh(docs, "features"), fresh(docs, "probability")
        trees = self.trees.copy().setFeaturesCol(features).setProbabilityCol(probability).setPredictionCol("").setRawPredictionCol("")
        out = trees.transform(docs.withColumn(features, self.features(F.col(text))))
        return out.withColumn(margin, vector_to_array(probability)[1]).drop(features, probability)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``score``, the probability of being toxic (it replaces a column of that name).

        NULL and empty texts are scored like a text without words.  A model
        learned without labelled rows of both kinds scores 0.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(0.0))
        margin, kept = fresh(docs, "margin"), [c for c in docs.columns if c.lower() != "score"]
        out = self.calibration.copy().setFeaturesCol(margin).setPredictionCol("score").transform(self.raw(docs.select(*kept), text, margin))
        return out.drop(margin)


def fit_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column, max_rows: int = 30_000, doc_id: str = "doc_id",
                 text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents whose id passes ``allowed`` (a condition on ``doc_id``).

    At most about ``max_rows`` labelled documents are used, drawn by a hash of
    their ids.  Half of them give the lexicon, three tenths the trees, the rest the
    calibration.  A document with several labels counts as toxic if one says
    so; rows without an id or label are not used.
    """
    labels = (labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("toxic")).where(allowed & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    labels = checkpoint(labels)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / max(1, labels.count())))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(labels.where(drawn), "doc_id")
    rows = checkpoint(rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(10))))
    model = ToxicityModel(learn_lexicon(rows.where("part < 5")))
    known = checkpoint(rows.where("part >= 5").select(model.features(F.col("text")).alias("features"), F.col("toxic").cast("double").alias("toxic"), "part"))
    fit, held = known.where("part < 8"), known.where("part >= 8")
    if min(part.select("toxic").distinct().count() for part in (fit, held)) < 2:
        return model
    model.trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(fit)
    margins = model.trees.transform(held).select(vector_to_array("probability")[1].alias("margin"), "toxic")
    model.calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(margins)
    return model

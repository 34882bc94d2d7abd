"""A maximum-entropy language model with hashed features, trained and applied by all executors.

Words fall into classes by their last letters.  The probability of a word is that
of its class, given the words before it, times that of the word in its class.  Both
are softmax outputs over weights of hashed features: the words before, pairs of
them, words further back, and classes of these.  In each class the most frequent
words have an output each.  One more stands for all the rest, which share it by
their counts, new words included, so that all probabilities add up to 1.

Counts are taken over the whole training text and stay in a table.  The weights
have a fixed size: every task starts from the same ones, follows the gradient over
its own texts, and the changes are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.common import stored
from shelfwatch.llm.hashing import BASE, mix, text_buffer, words_of

WIDTH = 32  # classes, and outputs of each class
ROWS = 1 << 15  # of weights; features beyond the biases share them by hash
BLOCK = 1 << 12  # rows of weights that are averaged together
STEP = 2_048  # tokens between two updates of the weights
RATE = 0.1
LARGEST = 15  # of the weights, so that no sum of them leaves the range of exp()
COMMON = 2e-6  # share of all tokens from which every task holds a word's count; no more than 1 / COMMON words reach it
SMOOTHING = 0.1
END = np.uint64(1)  # the token that ends a text


@dataclass(frozen=True)
class Tokens:
    """Some texts' words in order, each text closed by the end token."""

    hashes: np.ndarray
    kinds: np.ndarray  # the class of each token
    starts: np.ndarray  # where each text's tokens start, and where the last one's end

    @classmethod
    def of(cls, column: pa.Array) -> Iterator[Tokens]:
        for words in words_of(*text_buffer(column)):
            last = words.data[words.end - 1].astype(np.uint64)
            before = np.where(words.end - words.begin > 1, words.data[np.maximum(words.end, 2) - 2], 0).astype(np.uint64)
            kinds = (mix(last * np.uint64(256) + before) % np.uint64(WIDTH)).astype(np.int64)
            ends = words.own[1:]
            yield cls(np.insert(words.hashes, ends, END), np.insert(kinds, ends, 0), words.own + np.arange(len(words.own)))

    def features(self) -> np.ndarray:
        """One line of hashes for each feature, with a value for each token."""
        place = np.arange(len(self.hashes)) - np.repeat(self.starts[:-1], np.diff(self.starts))

        def back(values: np.ndarray, n: int) -> np.ndarray:
            out = np.zeros(len(values), np.uint64)
            out[n:] = values[:-n]
            out[place < n] = 0
            return out

        word, kind = back(self.hashes, 1), [back(self.kinds.astype(np.uint64) + np.uint64(1), n) for n in (1, 2, 3)]
        found = [word, kind[1], kind[2], kind[0] * np.uint64(WIDTH + 1) + kind[1]]
        return mix(np.stack(found) + (np.arange(len(found), dtype=np.uint64)[:, None] << np.uint64(40)))


@dataclass(frozen=True)
class Vocabulary:
    """What the counts say about common words and about each class."""

    hashes: np.ndarray  # of the common words, ascending
    outputs: np.ndarray  # 0 for words without an output of their own
    counts: np.ndarray
    kinds: np.ndarray
    rest: np.ndarray  # smoothed number of all other tokens of each class
    tokens: int
    words: int

    def find(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (0 if it isn't common) and its output."""
        place = np.minimum(np.searchsorted(self.hashes, tokens.hashes), len(self.hashes) - 1)
        common = self.hashes[place] == tokens.hashes
        return self.counts[place] * common, self.outputs[place] * common

    def biases(self) -> np.ndarray:
        """Weights that give every token its share of the training text, whatever stands before it."""
        sizes = np.zeros((WIDTH, WIDTH))
        sizes[:, 0] = self.rest
        own = self.outputs > 0
        sizes[self.kinds[own], self.outputs[own]] = self.counts[own]
        sizes = np.vstack((sizes.sum(axis=1), sizes))
        return np.log(np.maximum(sizes / sizes.sum(axis=1, keepdims=True), math.exp(-LARGEST))).astype(np.float32)


def probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The softmax of the sums of some rows of weights."""
    out = weights[rows[0]]
    for row in rows[1:]:
        out += weights[row]
    np.exp(out, out=out)
    out /= (out @ np.ones(WIDTH, np.float32))[:, None]
    return out


def weight_rows(features: np.ndarray, kinds: np.ndarray | None = None) -> np.ndarray:
    """Rows of weights for the classes or, given each token's class, for the words of that class; one line for each feature."""
    rows = np.zeros((len(features) + 1, features.shape[1]), np.uint16)  # narrow, so that they sort fast
    if kinds is not None:
        rows[0] = kinds + 1
        features = (features + (kinds + 1).astype(np.uint64)) * np.uint64(BASE)  # spreads them enough for the upper bits
    rows[1:] = ((features >> np.uint64(32)) * np.uint64(ROWS - WIDTH - 1) >> np.uint64(32)) + np.uint64(WIDTH + 1)
    return rows


def descend(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, target: np.ndarray) -> None:
    """Move the weights against the gradient of the targets' log-probability, less where they have moved much."""
    error = probabilities(weights, rows)
    error[np.arange(len(target)), target] -= 1
    order = np.argsort(rows, axis=None, kind="stable")
    used = rows.ravel()[order]
    first = np.nonzero(np.concatenate(([True], used[1:] != used[:-1])))[0]
    gradient, used = np.add.reduceat(error[order % rows.shape[1]], first), used[first]
    squares[used] += np.einsum("ij,ij->i", gradient, gradient) / WIDTH
    weights[used] = np.clip(weights[used] - gradient * (RATE / np.sqrt(squares[used] + 1e-6))[:, None], -LARGEST, LARGEST)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``hash, kind, count`` of every token of a table with one text column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in Tokens.of(batch.column(0)):
                hashes, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
                yield pa.record_batch([hashes.view(np.int64), tokens.kinds[first], counts], ["hash", "kind", "count"])

    return docs.mapInArrow(count, "hash long, kind long, count long").groupBy("hash", "kind").agg(F.sum("count").alias("count"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Give the most frequent words of each class an output each, and list the common words."""
    order = Window.partitionBy("kind").orderBy(F.desc("count"), "hash")
    own = counts.withColumn("output", F.row_number().over(order)).where(F.col("output") < WIDTH)
    sizes = counts.groupBy("kind").agg(F.sum("count").alias("count"), F.count("*").alias("words")).toPandas().astype("int64")
    common = counts.where(F.col("count") >= COMMON * int(sizes["count"].sum())).withColumn("output", F.lit(0))
    own, common = own.toPandas().astype("int64"), common.toPandas().astype("int64")
    rest = np.zeros((2, WIDTH))
    rest[:, sizes["kind"]] = sizes[["count", "words"]].to_numpy().T
    np.subtract.at(rest[0], own["kind"], own["count"])
    np.subtract.at(rest[1], own["kind"], 1)
    common = pd.concat((own, common)).drop_duplicates("hash")
    common = common.assign(hash=common["hash"].to_numpy().view(np.uint64)).sort_values("hash")
    if common.empty:  # a word that no text has, so that look-ups need no special case
        common.loc[0] = 0
    return Vocabulary(common["hash"].to_numpy(np.uint64), *(common[c].to_numpy(np.int64) for c in ("output", "count", "kind")),
                      rest[0] + SMOOTHING * (rest[1] + 1), int(sizes["count"].sum()), int(sizes["words"].sum()))


def train_round(docs: DataFrame, weights: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The weights after each task has followed the gradient over its texts, averaged over the tasks that moved them."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, vocabulary))

    def descend_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, vocabulary = shared.value
        weights, squares = start.copy(), np.zeros(ROWS, np.float32)
        for batch in batches:
            for tokens in Tokens.of(batch.column(0)):
                features, (_, outputs) = tokens.features(), vocabulary.find(tokens)
                for at in range(0, len(outputs), STEP):
                    part = slice(at, at + STEP)
                    descend(weights, squares, weight_rows(features[:, part]), tokens.kinds[part])
                    descend(weights, squares, weight_rows(features[:2, part], tokens.kinds[part]), outputs[part])
        moved = np.column_stack((weights - start, squares > 0)).astype(np.float32)
        for block in range(0, ROWS if squares.any() else 0, BLOCK):
            yield pa.record_batch([pa.array([block]), pa.array([moved[block:block + BLOCK].tobytes()])], ["block", "moved"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(m, np.float32) for m in rows["moved"])
        return pd.DataFrame({"block": rows["block"][:1], "moved": [total.tobytes()]})

    moved = docs.mapInArrow(descend_all, "block long, moved binary")
    some = F.spark_partition_id() % max(1, math.isqrt(docs.rdd.getNumPartitions()))  # adding up in two steps keeps groups small
    moved = moved.groupBy("block", some).applyInPandas(add, "block long, moved binary").groupBy("block").applyInPandas(add, "block long, moved binary")
    weights = weights.copy()
    for block, change in moved.toLocalIterator():
        change = np.frombuffer(change, np.float32).reshape(-1, WIDTH + 1)
        weights[block:block + BLOCK] += change[:, :-1] / np.maximum(change[:, -1:], 1)
    return weights


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame  # of every token of the training text
    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Log-probabilities of whole texts to base 10, one row per row of ``docs``.

        Columns: ``doc_id``, ``n_tokens`` (words and the end), ``n_known``
        (those in the training text), ``train_tokens``, ``base_score`` (by
        smoothed counts alone) and ``score`` (by the model).  A NULL text is
        scored as an empty one.  Ids may be NULL or repeat.
        """
        shared = docs.sparkSession.sparkContext.broadcast((self.weights, self.vocabulary))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, vocabulary = shared.value
            scale = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.words + 1))
            for batch in batches:
                done = 0
                for tokens in Tokens.of(batch.column(1)):
                    features, (counts, outputs), kinds = tokens.features(), vocabulary.find(tokens), tokens.kinds
                    model = np.zeros(len(outputs))
                    for at in range(0, len(outputs), STEP):
                        part = slice(at, at + STEP)
                        for rows, target in ((weight_rows(features[:, part]), kinds[part]), (weight_rows(features[:2, part], kinds[part]), outputs[part])):
                            model[part] += np.log10(np.maximum(probabilities(weights, rows)[np.arange(len(target)), target], 1e-30))
                    rare, rest = counts == 0, outputs == 0
                    share = np.where(rare, 0, np.log10(counts + SMOOTHING))  # that of rare words is added when their counts are known
                    model[rest] += share[rest] - np.log10(vocabulary.rest[kinds[rest]])
                    texts, starts = len(tokens.starts) - 1, tokens.starts[:-1]
                    ends = np.concatenate(([0], np.cumsum(np.add.reduceat(rare, starts, dtype=np.int64)))).astype(np.int32)
                    yield pa.record_batch({
                        "doc_id": batch.column(0)[done:done + texts], "n_tokens": np.diff(tokens.starts),
                        "common": np.add.reduceat(~rare, starts, dtype=np.int64), "base": np.add.reduceat(share - scale, starts),
                        "model": np.add.reduceat(model, starts), "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.hashes[rare].view(np.int64)))})
                    done += texts

        kind = docs.schema[doc_id].dataType.simpleString()
        parts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
            score, f"doc_id {kind}, n_tokens long, common long, base double, model double, rare array<long>")
        parts = stored(parts.withColumn("row", F.monotonically_increasing_id()), "text-scores")
        rare = parts.select("row", F.explode("rare").alias("hash")).join(self.counts.select("hash", "count"), "hash", "left")
        rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("log"), F.count("count").alias("known"))
        shares = F.coalesce("log", F.lit(0.0))
        return parts.join(rare, "row", "left").select(
            "doc_id", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(self.vocabulary.tokens).cast("long").alias("train_tokens"),
            (F.col("base") + shares).alias("base_score"), (F.col("model") + shares).alias("score"))


def fit_language_model(docs: DataFrame, train: Column, rounds: int = 3, text: str = "text") -> LanguageModel:
    """Learn from the rows of ``docs`` for which ``train`` holds, all of them and their whole texts.

    Each of the ``rounds`` reads an equal share of the texts, dealt by hash.
    NULL texts count as empty, repeated rows count each time, and a model of
    no rows knows no words.
    """
    docs = docs.where(train).select(F.col(text).alias("text"))
    counts = stored(count_tokens(docs), "token-counts")
    vocabulary = read_vocabulary(counts)
    weights = np.zeros((ROWS, WIDTH), np.float32)
    weights[:WIDTH + 1] = vocabulary.biases()
    for i in range(rounds):
        weights = train_round(docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == i), weights, vocabulary)
    return LanguageModel(counts, vocabulary, weights)

"""Language of a text by unigram models over word pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.  A
word can be cut into pieces in many ways; the forward algorithm adds up the
probabilities of all of them.  Expectation maximisation over the words of
labelled documents learns the piece probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.common import checkpoint, fresh

WORD = regex.compile(r"\p{L}+")
DIRECT = 40  # letters; products of probabilities of longer words may be too small for a number, so their logarithms are used
TEXTS = 500  # scored together


def read_pieces(model_file: str) -> list[str]:
    """The lower-case letter pieces of a sentencepiece vocabulary, without word-start marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if WORD.fullmatch(p))


def letters(text: str | None) -> list[str]:
    """The lower-case words of a text."""
    return WORD.findall((text or "").lower())


class Pieces:
    """Finds pieces in many words at once.  The number after the last piece stands for any other single letter."""

    def __init__(self, pieces: list[str]):
        lengths = np.array([len(p) for p in pieces])
        self.longest, self.n = int(lengths.max()), len(pieces)
        codes = np.array(pieces, f"U{self.longest}").view(np.uint32).reshape(len(pieces), self.longest)
        hashes = np.zeros(len(pieces), np.uint64)
        for i in range(self.longest):
            hashes = np.where(lengths > i, self._next(hashes, codes[:, i]), hashes)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    @staticmethod
    def _next(h: np.ndarray, code: np.ndarray) -> np.ndarray:
        return (h + code.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def find(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length of a span, from 1 on, the piece at each start in equally long words; no piece has number ``n + 1``."""
        size, out = codes.shape[1], []
        h = np.zeros(codes.shape, np.uint64)
        for length in range(1, min(self.longest, size) + 1):
            h = self._next(h[:, :size - length + 1], codes[:, length - 1:])
            at = np.minimum(np.searchsorted(self.hashes, h), self.n - 1)
            out.append(np.where(self.hashes[at] == h, self.order[at], self.n if length == 1 else self.n + 1))
        return out


def arcs(found: list[np.ndarray], back: bool = False) -> Iterator[tuple[int, int, np.ndarray]]:
    """``first, end, piece`` for every span, by its end; ``back`` turns the order round."""
    size = found[0].shape[1]
    for end in range(size, 0, -1) if back else range(1, size + 1):
        for length in range(1, min(len(found), end) + 1):
            yield end - length, end, found[length - 1][:, end - length]


def by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letter codes of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(lengths):
        rows = np.nonzero(lengths == size)[0]
        yield rows, np.array([words[i] for i in rows], f"U{size}").view(np.uint32).reshape(len(rows), size)


def forward(found: list[np.ndarray], p: np.ndarray) -> np.ndarray:
    """The summed probability of all segmentations of each prefix, per language: prefix length x word x language."""
    alpha = np.zeros((found[0].shape[1] + 1, len(found[0]), p.shape[1]))
    alpha[0] = 1
    for first, end, piece in arcs(found):
        alpha[end] += alpha[first] * p[piece]
    return alpha


def log_sums(found: list[np.ndarray], log_p: np.ndarray, back: bool = False) -> np.ndarray:
    """As :func:`forward`, in logarithms; ``back`` sums over the segmentations of what follows each prefix instead."""
    sums = np.full((found[0].shape[1] + 1, len(found[0]), log_p.shape[1]), -np.inf)
    sums[-1 if back else 0] = 0
    for first, end, piece in arcs(found, back):
        source, target = (end, first) if back else (first, end)
        sums[target] = np.logaddexp(sums[target], sums[source] + log_p[piece])
    return sums


def logarithm(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(p)


def word_scores(words: Sequence[str], pieces: Pieces, p: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    out, log_p = np.zeros((len(words), p.shape[1])), logarithm(p)
    for rows, codes in by_length(words):
        found = pieces.find(codes)
        out[rows] = np.log(forward(found, p)[-1]) if codes.shape[1] <= DIRECT else log_sums(found, log_p)[-1]
    return out


def expected_counts(words: Sequence[str], times: np.ndarray, pieces: Pieces, p: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words of one language, over all segmentations."""
    counts, log_p = np.zeros(pieces.n + 2), logarithm(p)
    for rows, codes in by_length(words):
        found, size = pieces.find(codes), codes.shape[1]
        if size > DIRECT:
            before, after = (log_sums(found, log_p[:, None], back)[:, :, 0] for back in (False, True))
            for first, end, piece in arcs(found):
                counts += np.bincount(piece, times[rows] * np.exp(before[first] + log_p[piece] + after[end] - before[size]), len(counts))
            continue
        alpha = forward(found, p[:, None])[:, :, 0]
        beta = np.zeros((size + 1, len(rows)))
        beta[size] = times[rows] / alpha[size]
        for first, end, piece in arcs(found, back=True):
            step = p[piece] * beta[end]
            beta[first] += step
            counts += np.bincount(piece, alpha[first] * step, len(counts))
    return counts[:-1]


class LanguageModel:
    """Piece probabilities of each language; the last row is 0 and stands for spans that are no piece."""

    def __init__(self, languages: list[str], pieces: list[str], p: np.ndarray):
        self.languages, self.pieces, self.p = languages, pieces, p

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``lang_pred`` and ``score`` (its share of the probability), which replace columns of those names.

        A text that is NULL or has no letter is ``und`` with score 0, and so
        is every text if nothing was learned.  Ties go to the first language
        in code-point order.
        """
        languages, vocabulary, p = self.languages, self.pieces, self.p

        @F.pandas_udf("lang string, score double")
        def guess(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            pieces = Pieces(vocabulary)
            for texts in series:
                found = [part for i in range(0, len(texts), TEXTS) for part in guess_languages(texts.iloc[i:i + TEXTS], languages, pieces, p)]
                yield pd.DataFrame(found, columns=["lang", "score"])

        result = fresh(docs, "guess")
        kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
        found = guess(F.col(text)) if languages else F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
        return docs.select(*kept, found.alias(result)).select(*kept, F.col(f"{result}.lang").alias("lang_pred"), F.col(f"{result}.score").alias("score"))


def guess_languages(texts, languages: list[str], pieces: Pieces, p: np.ndarray) -> list[tuple[str, float]]:
    """Language and score of each text; every distinct word is scored once."""
    words = [letters(t) for t in texts]
    starts = np.cumsum([0, *map(len, words)])
    if not starts[-1]:
        return [("und", 0.0)] * len(words)
    code, distinct = pd.factorize(np.array([w for ws in words for w in ws], object))
    totals = np.vstack([np.zeros(len(languages)), np.cumsum(word_scores(distinct, pieces, p)[code], axis=0)])
    totals = totals[starts[1:]] - totals[starts[:-1]]
    share = np.exp(totals - totals.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    best = share.argmax(axis=1)
    return [(languages[b], float(share[i, b])) if words[i] else ("und", 0.0) for i, b in enumerate(best)]


def fit_languages(docs: DataFrame, allowed: Column, pieces: list[str], max_rows: int = 20_000, rounds: int = 2,
                  text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> LanguageModel:
    """Learn piece probabilities from labelled documents that pass ``allowed`` (a condition on columns of ``docs``).

    About ``max_rows`` documents are used, drawn by a hash of their ids.  Rows
    with a NULL language teach nothing.  The driver receives one number for
    each piece and language.
    """
    known = docs.where(F.coalesce(allowed, F.lit(False)) & F.col(lang).isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(doc_id, F.lit("language")), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for language, t in zip(batch["lang"], batch["text"]):
                found.setdefault(language, Counter()).update(letters(t))
            yield pd.DataFrame([(language, w, n) for language, c in found.items() for w, n in c.items()], columns=["lang", "word", "n"])

    words = known.select(F.col(lang).alias("lang"), F.col(text).alias("text")).mapInPandas(count, "lang string, word string, n long")
    words = checkpoint(words.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    p = np.full((len(pieces) + 2, len(languages)), 1 / (len(pieces) + 1))
    p[-1] = 0
    for _ in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], p=p) -> Iterator[pd.DataFrame]:
            found, finder = np.zeros((len(pieces) + 1, len(languages))), Pieces(pieces)
            for batch in batches:
                for language, part in batch.groupby("lang"):
                    k = languages.index(language)
                    found[:, k] += expected_counts(part["word"].to_numpy(), part["n"].to_numpy(float), finder, p[:, k])
            piece, k = np.nonzero(found)
            yield pd.DataFrame({"piece": piece, "k": k, "n": found[piece, k]})

        sums = words.mapInPandas(expect, "piece long, k long, n double").groupBy("piece", "k").agg(F.sum("n").alias("n")).toPandas()
        p = np.full(p.shape, 0.01)
        p[sums["piece"], sums["k"]] += sums["n"]
        p[-1] = 0
        p /= p.sum(axis=0)
    return LanguageModel(languages, pieces, p)

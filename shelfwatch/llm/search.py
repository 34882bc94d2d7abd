"""Rank all documents for each of a set of queries, by streaming the documents past the queries.

The queries are turned into an inverted index, term to queries, which every task
holds.  Each document's term counts pass through it once and update a heap of the
best documents of each query.  A task ends with one bounded heap for each query,
and these are merged.  The queries come in blocks of limited size, so that neither
the index nor the heaps outgrow a task.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.common import stored

#: Letters, digits and everything beyond ASCII, whose UTF-8 bytes are all 0x80 or more.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BLOCK_TERMS = 500_000  # terms of the queries that share an index
BLOCK_ITEMS = 5_000
STEP = 1 << 21  # scores held at once


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, with A-Z in lower case."""
    return TERM.findall((text or "").encode().lower())


def blocks_of(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[Counter]]]:
    """The queries and their term counts, in blocks that fit into every task."""
    ids, counts, size = [], [], 0
    for row in items.select(item_id, text).toLocalIterator():
        count = Counter(terms_of(row[1]))
        if ids and (size + len(count) > BLOCK_TERMS or len(ids) == BLOCK_ITEMS):
            yield ids, counts
            ids, counts, size = [], [], 0
        ids.append(row[0])
        counts.append(count)
        size += len(count)
    if ids:
        yield ids, counts


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times``: a document's number of terms, and how often it has each one of the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                counts = Counter(terms_of(text.as_py()))
                sizes.append(counts.total())
                found = [t for t in counts if t in number]
                terms.append([number[t] for t in found])
                times.append([counts[t] for t in found])
            yield pa.record_batch({"doc_id": batch.column(0), "n": pa.array(sizes, pa.int64()), "terms": pa.array(terms, pa.list_(pa.int32())),
                                   "times": pa.array(times, pa.list_(pa.int64()))})

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>").where("n > 0")


def best_of_partitions(counted: DataFrame, index: list[Counter], vocabulary: dict[bytes, int], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``item, doc_id, score``: the ``k`` best documents of each partition for each query, by number of the query."""
    postings = sorted((vocabulary[t], item, times) for item, counts in enumerate(index) for t, times in counts.items())
    term, item, times = np.array(postings, np.int64).reshape(-1, 3).T
    starts = np.searchsorted(term, np.arange(len(vocabulary) + 1))
    shared = counted.sparkSession.sparkContext.broadcast((starts, item, times * weights[term]))
    width = len(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, items, worth = shared.value
        heaps, least = [[] for _ in range(width)], np.ones(width, np.int64)
        for batch in batches:
            ids, n, lists, tf = (batch.column(i) for i in range(4))
            ids, n, length = ids.to_pylist(), n.to_numpy(), lists.value_lengths().to_numpy()
            row, terms, tf = np.repeat(np.arange(len(ids)), length), lists.flatten().to_numpy(), tf.flatten().to_numpy()
            norm = 75 + (25 * n * n_docs) // n_terms
            gain = (1_000_000_000 * tf) // (1000 * tf + 12 * norm[row])
            step = max(1, STEP // width)
            for first in range(0, len(ids), step):
                a, b = np.searchsorted(row, (first, first + step))
                reach = starts[terms[a:b] + 1] - starts[terms[a:b]]
                at = np.repeat(starts[terms[a:b]] - np.concatenate(([0], np.cumsum(reach)[:-1])), reach) + np.arange(reach.sum())
                cell = np.repeat(row[a:b] - first, reach) * width + items[at]
                scores = np.zeros(min(step, len(ids) - first) * width, np.int64)
                np.add.at(scores, cell, worth[at] * np.repeat(gain[a:b], reach))
                scores = scores.reshape(-1, width)
                for doc, query in zip(*np.nonzero(scores >= least)):
                    entry = (int(scores[doc, query]), -ids[first + doc])
                    if len(heaps[query]) < k:
                        heapq.heappush(heaps[query], entry)
                    else:
                        heapq.heappushpop(heaps[query], entry)
                        least[query] = heaps[query][0][0]
        found = [(query, -doc, score) for query, heap in enumerate(heaps) for score, doc in heap]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                     item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``item_id, rank, doc_id, score``.

    A term's weight falls with the share of documents that hold it; its
    occurrences count less the more there are and the longer the document is.
    All steps but the logarithm are in whole numbers, so reruns agree.  Equal
    scores rank by ascending ``doc_id``.

    Texts that are NULL or have no terms match nothing and don't count as
    documents.  Each row is a query or a document of its own, also where ids
    repeat; documents without an id are left out.  Other columns are ignored.
    No queries or no documents give an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    kind = items.schema[item_id].dataType.simpleString()
    results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for ids, index in blocks_of(items, item_id, item_text):
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*index)))}
        counted = stored(term_counts(docs, vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs or not vocabulary:
            continue
        held = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        best = best_of_partitions(counted, index, vocabulary, weights, n_docs, n_terms, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {kind}")
        results.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, results)

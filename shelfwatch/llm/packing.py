"""Pack documents into training sequences of several permitted lengths.

Documents longer than the largest sequence are cut into pieces that together
hold every word.  Each task packs an equal share of all pieces, the longest
first.  A piece goes to the open sequence that it fills best; if none has
room, a new one opens in the size whose cost for this piece is least.  In the
end each sequence shrinks to the smallest permitted length that holds it.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.common import stored

PIECES = 50_000  # in a task


def best_fit(lengths: list[int], capacities: list[int], attention: int = 8192) -> tuple[list[int], list[int], list[int]]:
    """The sequence and offset of each piece, and the final capacity of each sequence.

    ``lengths`` come in falling order and none exceeds the largest capacity.
    A sequence of ``c`` words costs ``c * (1 + c / attention)``: a linear part
    and one that grows with the pairs of its words.  The cost for a piece is
    that, shared by how many such pieces would fit.
    """
    capacities = sorted(capacities)
    room: list[tuple[int, int]] = []  # (free words, sequence), sorted
    filled: list[int] = []
    where, offset = [], []
    for n in lengths:
        at = bisect.bisect_left(room, (n, -1))
        if at < len(room):
            free, bin_ = room.pop(at)
        else:
            free = min((c for c in capacities if c >= n),
                       key=lambda c: (c * (1 + c / attention) / (c // n), c))
            bin_ = len(filled)
            filled.append(0)
        where.append(bin_)
        offset.append(filled[bin_])
        filled[bin_] += n
        if free > n:
            bisect.insort(room, (free - n, bin_))
    return where, offset, [capacities[bisect.bisect_left(capacities, n)] for n in filled]


def pack_documents(docs: DataFrame, length: Column, capacities=(512, 1024, 2048, 4096), doc_id: str = "doc_id",
                   pieces: int = PIECES) -> DataFrame:
    """Place every word of every document in a sequence.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` (the span
    of the document, in words), ``sequence`` (an id), ``offset`` (where the
    piece begins in it) and ``capacity`` (its final length).  No sequence
    holds more than its capacity.

    Documents of NULL or no length fill nothing and have no row.  Repeated
    rows and NULL ids are packed like any other row.  Other columns are
    ignored; an empty table gives an empty result.
    """
    largest = max(capacities)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), length.cast("long").alias("n")).where("n > 0")
    cuts = rows.select("doc_id", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(largest).cast("long"))).alias("start"))
    cuts = stored(cuts.select("doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(largest)).alias("length")), "pieces")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            part = pd.concat(parts).sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
            where, offset, final = best_fit(part["length"].tolist(), list(capacities))
            first = TaskContext.get().partitionId() << 32
            yield part.assign(sequence=[first + w for w in where], offset=offset, capacity=[final[w] for w in where])

    tasks = max(1, math.ceil(cuts.count() / pieces))
    return cuts.repartition(tasks).mapInPandas(pack, "doc_id long, start long, length long, sequence long, offset long, capacity long")

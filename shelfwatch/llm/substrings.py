"""Remove byte strings that occur more than once in a corpus, by sorting suffixes.

Sorting every suffix of a corpus would move all text many times.  Instead each
window of ``length`` bytes names an anchor inside it: the ``ANCHOR`` bytes with the
smallest hash.  Equal windows name equal anchors at the same place, so only
suffixes around anchors that occur twice need sorting, and only against each
other.

The sort is a mergesort.  Two suffixes are compared through polynomial hashes of
all prefixes: a binary search finds how far they agree, and the next byte
decides.  Neighbours that agree over the whole length are repeats, once their
bytes have been compared too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.common import stored
from shelfwatch.llm.hashing import Prefixes, mix, portions, text_buffer

ANCHOR = 48  # bytes
CROWD = 200  # surroundings of one anchor that are sorted together
TASK = 4_000  # surroundings in a sorting task
NO_ID = -(2**63)
ROW = "id long, h long, start int, windows int, lead int, anchor long, around long"


def anchors(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of consecutive windows that name the same anchor, for the texts in a buffer.

    ``text`` is the text's number, ``start`` the first window of the run in it,
    ``windows`` their number, ``lead`` the distance to the anchor, ``anchor`` its
    hash and ``around`` the hash of all bytes that the windows cover.
    """
    for first, last in portions(starts):
        at = starts[first:last + 1] - starts[first]
        part = data[starts[first]:starts[last]]
        if len(part) < length:
            continue
        prefixes = Prefixes(part)
        whole = mix(prefixes.of(slice(0, len(part) - ANCHOR + 1), slice(ANCHOR, len(part) + 1)))
        low = (whole & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(whole), dtype=np.uint64)
        span, width = 1, length - ANCHOR + 1
        while 2 * span <= width:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        if width > span:
            low = np.minimum(low[:span - width], low[width - span:])
        anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)  # of each window, the first of equal ones
        inside = np.zeros(len(part) + 1, np.int32)
        long = np.diff(at) >= length
        np.add.at(inside, at[:-1][long], 1)
        np.add.at(inside, at[1:][long] - length + 1, -1)
        window = np.nonzero(np.cumsum(inside)[:len(anchor)])[0]
        if len(window):
            run = np.nonzero(np.concatenate(([True], np.diff(anchor[window]) != 0)))[0]
            start, n = window[run], np.diff(np.concatenate((run, [len(window)])))
            text = np.searchsorted(at, start, "right") - 1
            yield {"text": first + text, "start": start - at[text], "windows": n, "lead": anchor[start] - start,
                   "anchor": whole[anchor[start]].view(np.int64), "around": mix(prefixes.of(start, start + n - 1 + length)).view(np.int64)}


class SuffixSorter:
    """Compares and sorts suffixes of a buffer by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.prefixes = data, length, Prefixes(data)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many of the first ``length`` bytes agree, by binary search over prefix hashes."""
        same = np.zeros(len(x), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            further = np.minimum(same + step, self.length)
            equal = self.prefixes.of(x, x + further) == self.prefixes.of(y, y + further)
            same = np.where(equal, further, same)
            step //= 2
        return same

    def precedes(self, x: np.ndarray, y: np.ndarray, ties: np.ndarray) -> np.ndarray:
        same = self.common(x, y)
        end = same == self.length
        same[end] = 0
        return np.where(end, ties, self.data[x + same] < self.data[y + same])

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """``at`` with the suffixes of each group in order; groups are consecutive.

        All groups are merged at once: each suffix finds its place in the
        neighbouring run by binary search.
        """
        slot = np.arange(len(at))
        first = np.nonzero(np.concatenate(([True], np.diff(group) != 0)))[0]
        sizes = np.diff(np.concatenate((first, [len(at)])))
        begin, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
        width = 1
        while width < sizes.max(initial=0):
            run = (slot - begin) // width
            other = np.minimum(begin + (run ^ 1) * width, end)
            low, high = other.copy(), np.minimum(other + width, end)
            open_ = np.nonzero(low < high)[0]
            while len(open_):
                middle = (low[open_] + high[open_]) // 2
                before = self.precedes(at[middle], at[open_], run[open_] % 2 == 1)
                low[open_[before]] = middle[before] + 1
                high[open_[~before]] = middle[~before]
                open_ = open_[low[open_] < high[open_]]
            merged = np.empty_like(at)
            merged[begin + run // 2 * 2 * width + (slot - begin) % width + low - other] = at
            at, width = merged, 2 * width
        return at

    def repeated(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The suffixes whose first ``length`` bytes another one of their group shares."""
        at = self.sort(at, group)
        x, y = at[:-1], at[1:]
        near = np.nonzero(group[:-1] == group[1:])[0]
        near = near[self.common(x[near], y[near]) == self.length]
        found, reach = [], np.arange(self.length)
        for i in range(0, len(near), 20_000):
            k = near[i:i + 20_000]
            k = k[(self.data[x[k][:, None] + reach] == self.data[y[k][:, None] + reach]).all(axis=1)]
            found += [x[k], y[k]]
        return np.unique(np.concatenate(found)) if found else at[:0]


def runs(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans that the windows starting at the sorted positions ``at`` cover, one for each run of positions."""
    edge = np.nonzero(np.diff(at) != 1)[0]
    return at[np.concatenate(([0], edge + 1))], at[np.concatenate((edge, [len(at) - 1]))] + length


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``id, h, start, stop``: spans of the rows ``id, h, text`` that lie in windows found elsewhere; they may overlap."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in anchors(*text_buffer(batch.column(2)), length):
                text = pa.array(found.pop("text"))
                ints = {k: pa.array(v.astype(np.int32)) for k, v in found.items() if k in ("start", "windows", "lead")}
                yield pa.record_batch({"id": batch.column(0).take(text), "h": batch.column(1).take(text), **ints,
                                       "anchor": pa.array(found["anchor"]), "around": pa.array(found["around"])})

    rows = stored(docs.select("id", "h", "text").mapInArrow(mark, ROW), "anchors")
    shared = rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")).where("n > 1")
    rows = stored(rows.join(shared.select("anchor", (F.col("low") == F.col("high")).alias("alike")), "anchor"), "shared-anchors")
    stop = F.col("start") + F.col("windows") - 1 + length
    span = ["id", "h", "start", stop.alias("stop")]
    # Where all surroundings of an anchor are the same bytes, there is nothing left to sort.
    same = rows.where("alike").select(*span)

    # Of the others, equal surroundings repeat each other, and one of them is sorted on behalf of all.
    rows = rows.where("NOT alike")
    kinds = stored(rows.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "h", "start", "windows", "lead")).alias("row")), "surroundings")
    same = same.unionByName(rows.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"]).select(*span))
    # A crowded anchor has too many to sort in one task; its single windows are dealt by their hashes instead.
    crowds = kinds.groupBy("anchor").agg((F.count("*") > CROWD).alias("crowd"))
    asked = (kinds.join(crowds, "anchor").groupBy("row.id", "row.h")
             .agg(F.collect_list(F.struct("row.start", "row.windows", "row.lead", "anchor", "crowd")).alias("asked")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column("text"))
            lists = batch.column("asked")
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            start, windows, lead, anchor, crowd = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(5))
            at = starts[text] + start
            once = np.nonzero(~crowd)[0]
            each = np.repeat(np.nonzero(crowd)[0], windows[crowd])
            step = np.arange(len(each)) - np.repeat(np.cumsum(windows[crowd]) - windows[crowd], windows[crowd])
            for i in range(0, len(each), 100_000):
                e, s = each[i:i + 100_000], step[i:i + 100_000]
                low = (at[e] + s).min() if len(e) else 0
                part = data[low:(at[e] + s).max() + length]
                name = mix(Prefixes(part).of(at[e] + s - low, at[e] + s - low + length)) ^ np.uint64(1)
                yield _cuts(batch, text[e], start[e] + s, np.ones(len(e)), np.zeros(len(e)), name.view(np.int64), [None] * len(e))
            for i in range(0, len(once), 10_000):
                e = once[i:i + 10_000]
                pieces = [data[a:a + n - 1 + length].tobytes() for a, n in zip(at[e], windows[e])]
                yield _cuts(batch, text[e], start[e], windows[e], lead[e], anchor[e], pieces)

    cuts = docs.select("id", "h", "text").join(asked, ["id", "h"]).mapInArrow(
        cut, "id long, h long, start int, windows int, lead int, anchor long, piece binary")
    cuts = stored(cuts, "cuts")
    single = cuts.where("piece IS NULL").select("id", "h", "start", "anchor")
    again = single.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    single = single.join(again, "anchor").select("id", "h", "start", (F.col("start") + length).alias("stop"))

    def sort(part: pd.DataFrame) -> pd.DataFrame:
        sizes = part["piece"].str.len().to_numpy()
        base, windows = np.cumsum(sizes) - sizes, part["windows"].to_numpy()
        row = np.repeat(np.arange(len(part)), windows)
        step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        lead = part["lead"].to_numpy()[row] - step
        order = np.lexsort((lead, part["anchor"].to_numpy()[row]))
        row, step, lead, anchor = row[order], step[order], lead[order], part["anchor"].to_numpy()[row[order]]
        group = np.cumsum(np.concatenate(([False], (np.diff(anchor) != 0) | (np.diff(lead) != 0))))
        several = np.bincount(group)[group] > 1
        data = np.frombuffer(b"".join(part["piece"]), np.uint8)
        at = SuffixSorter(data, length).repeated((base[row] + step)[several], group[several])
        if not len(at):
            return pd.DataFrame({"id": [], "h": [], "start": [], "stop": []})
        first, stop = runs(at, length)
        row = np.searchsorted(base, first, "right") - 1
        shift = part["start"].to_numpy()[row] - base[row]
        return pd.DataFrame({"id": part["id"].to_numpy()[row], "h": part["h"].to_numpy()[row], "start": first + shift, "stop": stop + shift})

    pieces = cuts.where("piece IS NOT NULL")
    tasks = max(1, math.ceil(pieces.count() / TASK))
    sorted_ = (pieces.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
               .applyInPandas(sort, "id long, h long, start int, stop int"))
    return same.unionByName(single).unionByName(sorted_)


def _cuts(batch, text, start, windows, lead, anchor, piece) -> pa.RecordBatch:
    text = pa.array(text)
    ints = {k: pa.array(np.asarray(v).astype(np.int32)) for k, v in (("start", start), ("windows", windows), ("lead", lead))}
    return pa.record_batch({"id": batch.column("id").take(text), "h": batch.column("h").take(text), **ints,
                            "anchor": pa.array(anchor), "piece": pa.array(piece, pa.binary())})


def without(data: bytes, spans) -> tuple[bytes, int, int]:
    """``data`` without the bytes in ``spans`` (start, stop, start, stop, ...), how many went and in how many runs."""
    if spans is None or not len(spans):
        return data, 0, 0
    kept, end, n = [], 0, 0
    for start, stop in np.asarray(spans).reshape(-1, 2)[np.lexsort(np.asarray(spans).reshape(-1, 2).T[::-1])]:
        if start > end or not n:
            n += 1
            kept.append(data[end:start])
        end = max(end, stop)
    kept.append(data[end:])
    kept = b"".join(kept)
    return kept, len(data) - len(kept), n


def remove_repeated_substrings(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Texts are UTF-8 bytes, matches stay inside a text but may overlap, and all
    are judged on the input.  Returns one row per input row: ``doc_id``,
    ``kept`` (the remaining bytes; a cut can fall inside a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes).

    NULL and short texts lose nothing; a NULL text is empty.  Rows that repeat
    a text, with the same id or not, are copies of each other.  Other columns
    are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("h"), text.alias("text"))
    spans = repeated_spans(rows, length).groupBy("id", "h").agg(F.flatten(F.collect_set(F.array("start", "stop"))).alias("spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        data = [t.encode() for t in texts]
        found = [without(d, s) for d, s in zip(data, spans)]
        out = pd.DataFrame(found, columns=["kept", "n_removed", "n_spans"])
        return out.assign(n_bytes=[len(d) for d in data])[["kept", "n_bytes", "n_removed", "n_spans"]]

    joined = rows.join(spans, ["id", "h"], "left").select("id", cut("text", "spans").alias("cut"))
    return joined.select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "cut.*")

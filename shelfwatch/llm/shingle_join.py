"""Join documents whose sets of word shingles are similar by Jaccard, with signature trees.

Bands of min-hashes deal the documents into blocks: documents with a band in
common, directly or through others, share a block.  Documents that merely quote
the same passage hardly ever agree in a whole band.  Two documents that link do,
but for a chance of one in a billion at the threshold and less above it.

A large block is dealt again by its rare shingles: a document that has more of
them to itself than a link allows is done with, and the others meet those with
which they share one.

Inside a block a signature tree finds the links.  Each node holds the OR of the
token bitmaps below it and their range of sizes.  The tree is descended against
itself, and a pair of nodes is left as soon as their bitmaps have too few bits in
common for any pair below them.  Sets are compared exactly at the leaves, unless
links found before already connect them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.common import Scratch, checkpoint, fresh
from shelfwatch.llm.components import connected_components
from shelfwatch.llm.hashing import mix, text_buffer, words_of

ROWS = 7  # min-hashes in a band
MISS = 1e-9  # chance that a link at the threshold shares no band
CHUNK = 4_000  # documents of a block in one task, with CHUNK_SHINGLES shingles at most on average
CHUNK_SHINGLES = 4_000_000
PIVOTS = 50  # the most typical documents of a large block, which every chunk of it sees
FANOUT = 8
NO_ID = -(2**63)

_ORDERS = np.random.default_rng(11).integers(0, 2**32, (2, 16_384), dtype=np.uint32)
_ORDERS[1] |= 1  # odd factors only reorder


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text in a buffer.

    A text with fewer words than a shingle has one hash for all of them, and
    one without words has none.
    """
    for hashes, own, *_ in words_of(data, starts):
        shingles = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for j in range(words):
            shingles += mix(hashes[j:j + len(shingles)] + np.uint64(j + 1))
        shingles = mix(shingles)
        for a, b in zip(own[:-1], own[1:]):
            if b - a >= words:
                yield np.unique(shingles[a:b - words + 1])
            elif b > a:
                yield mix(mix(hashes[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield hashes[:0]


def bands(threshold: float) -> int:
    """How many bands leave a link at the threshold less than ``MISS`` as its chance of having no band in common."""
    return math.ceil(math.log(MISS) / math.log1p(-(threshold ** ROWS))) if threshold < 1 else 1


def band_keys(tokens: np.ndarray, count: int) -> np.ndarray:
    """One key for each band of ``ROWS`` minima, each under its own reordering of the shingles."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    flip, factor = _ORDERS[:, :count * ROWS, None]
    least = np.full(count * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(least, ((short[i:i + 512] ^ flip) * factor).min(axis=1), out=least)
    place = np.arange(count * ROWS, dtype=np.uint64) << np.uint64(32)
    return mix(mix(least + place).reshape(count, ROWS).sum(axis=1))


def merge_keys(nodes: np.ndarray, keys: list[np.ndarray]) -> tuple[pa.ListArray, pa.ListArray]:
    """Leave each key of a batch to one row with the smallest node, and name that node as a mate to the other rows.

    However many rows of a batch share a key, one of them takes it into the shuffle.
    """
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    order = np.lexsort((owner, nodes[owner], flat))
    leads = np.concatenate(([True], np.diff(flat[order]) != 0))[:len(flat)]
    lead = np.empty(len(flat), np.int64)
    lead[order] = order[leads][np.cumsum(leads) - 1] if len(flat) else order
    mates = np.unique(np.stack((owner, nodes[owner[lead]])), axis=1)
    mates = mates[:, mates[1] != nodes[mates[0]]]
    stays = lead == np.arange(len(flat))

    def lists(rows: np.ndarray, values: np.ndarray) -> pa.ListArray:
        ends = np.cumsum(np.bincount(rows, minlength=len(keys))[:len(keys)])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values.view(np.int64)))

    return lists(owner[stays], flat[stays]), lists(*mates)


def signatures(docs: DataFrame, text: str, words: int, threshold: float) -> DataFrame:
    """``id, h, n_shingles, node, keys, mates`` for each row.

    ``node`` stands for the row's set of shingles, ``keys`` for its bands, and ``mates`` are nodes
    of the same batch that took over a key which they share with it.
    """
    count = bands(threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column(2))
            sizes, nodes, keys = [], [], []
            for tokens in shingle_sets(data, starts, words):
                sizes.append(len(tokens))
                nodes.append(int(mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0]))
                keys.append(band_keys(tokens, count) if len(tokens) else tokens)
            sizes, nodes = np.array(sizes, np.int64), np.array(nodes, np.int64)
            keys, mates = merge_keys(nodes, keys)
            yield pa.record_batch({"id": batch.column(0), "h": batch.column(1), "n_shingles": pa.array(sizes),
                                   "node": pa.array(nodes, mask=sizes == 0), "keys": keys, "mates": mates})

    ident = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(ident.alias("id"), F.xxhash64(text).alias("h"), text).mapInArrow(
        sign, "id long, h long, n_shingles long, node long, keys array<long>, mates array<long>")


def node_shingles(texts: DataFrame, words: int) -> DataFrame:
    """``block, node, token`` for each shingle of each ``block, node, text`` row."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, tokens in enumerate(shingle_sets(*text_buffer(batch.column(2)), words)):
                of = [batch.column(i)[row].as_py() for i in range(2)]
                yield pa.record_batch({"block": pa.array(np.full(len(tokens), of[0])), "node": pa.array(np.full(len(tokens), of[1])),
                                       "token": pa.array(tokens.view(np.int64))})

    return texts.select("block", "node", "text").mapInArrow(split, "block long, node long, token long")


def rare_shingles(tokens: DataFrame, threshold: float) -> DataFrame:
    """``block, node, common, core, keys``: the shingles that a node must share with others of its block to link with any.

    Two sets link only if they share one of the rarest shingles of each, as
    many as may be missing from the other set and one more.  Shingles that no
    other set of the block has can't be shared and are left out.  ``common``
    is how widespread the node's shingles are on average.  Of two sets that
    link, at least one is ``core``: it has less than half as many shingles to
    itself as a link allows both together.
    """
    spread = tokens.groupBy("block", "token").agg(F.count("*").alias("n"))
    rows = tokens.join(spread, ["block", "token"]).groupBy("block", "node").agg(
        F.avg(F.log("n")).alias("common"), F.count_if(F.col("n") == 1).alias("own"), F.array_sort(F.collect_list(F.struct("n", "token"))).alias("tokens"))
    size = F.size("tokens")
    first = F.slice("tokens", F.lit(1), size - F.ceil(size * threshold - 1e-6).cast("int") + 1)
    keys = F.transform(F.filter(first, lambda t: t["n"] > 1), lambda t: F.xxhash64("block", t["token"]))
    core = 2 * F.col("own") <= (1 / threshold - 1) * (size - F.col("own")) + 1e-6
    return rows.select("block", "node", "common", core.alias("core"), keys.alias("keys"))


def thin_keys(rows: DataFrame) -> DataFrame:
    """``node, keys, mates`` for ``node, keys`` rows, with :func:`merge_keys` applied to each batch."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.asarray(k.values).view(np.uint64) if len(k.values) else np.zeros(0, np.uint64) for k in batch.column(1)]
            keys, mates = merge_keys(np.asarray(batch.column(0)), lists)
            yield pa.record_batch({"node": batch.column(0), "keys": keys, "mates": mates})

    return rows.select("node", "keys").mapInArrow(merge, "node long, keys array<long>, mates array<long>")


def connect(rows: DataFrame) -> DataFrame:
    """``node, block`` for nodes that share a key or are mates, directly or through others.

    Keys are shuffled once.  Each node names the smallest node of every key
    it shares.  It is tied to the least of these, and they are tied to each
    other, so that a group of copies gives about as many edges as it has nodes.
    """
    keys = rows.where("node IS NOT NULL").select("node", F.explode("keys").alias("key")).repartition("key")
    lows = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").drop("high")
    near = keys.join(lows, "key").select("node", "low").unionByName(rows.select("node", F.explode("mates").alias("low")))
    near = near.groupBy("node").agg(F.array_sort(F.collect_set("low")).alias("lows"))
    found = connected_components(near.select(F.explode(F.array_union(F.array("node"), "lows")).alias("a"), F.col("lows")[0].alias("b")))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct()).withColumnRenamed("component", "block")


class SignatureTree:
    """Levels of nodes above sets; the lowest level has a bitmap for each set."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = 1 << max(6, int(2 * sizes.max()).bit_length())
        self.order = np.lexsort((np.array([s[0] for s in sets]), (np.log2(sizes) * 4).astype(int)))
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, i in enumerate(self.order):
            where = sets[i] & np.uint64(bits - 1)
            np.bitwise_or.at(maps[row], (where >> np.uint64(6)).astype(np.int64), np.uint64(1) << (where & np.uint64(63)))
        sizes = sizes[self.order]
        excess = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)  # shingles that share a bit with another
        self.levels = [(maps, sizes, sizes, excess)]
        while len(maps) > 1:
            at = np.arange(0, len(maps), FANOUT)
            steps = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
            self.levels.append(tuple(f.reduceat(x, at) for f, x in zip(steps, self.levels[-1])))
            maps = self.levels[-1][0]

    def pairs(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of sets that sizes and bitmaps can't rule out, from descending the tree against itself."""
        i, j = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            maps, low, high, excess = self.levels[level]
            most = np.minimum(high[i], high[j])
            need = (low[i] + low[j]) * threshold / (1 + threshold) - 1e-6
            keep = most >= need
            i, j, need = i[keep], j[keep], need[keep]
            step = max(1, (1 << 18) // maps.shape[1])
            common = [np.bitwise_count(maps[i[s:s + step]] & maps[j[s:s + step]]).sum(axis=1, dtype=np.int64) for s in range(0, len(i), step)]
            common = np.concatenate(common) if common else np.zeros(0, np.int64)
            keep = common + np.minimum(excess[i], excess[j]) >= need
            i, j = i[keep], j[keep]
            if level:
                n = len(self.levels[level - 1][0])
                step = np.arange(FANOUT)
                i, j = (np.broadcast_to(x, (len(i), FANOUT, FANOUT)).ravel()
                        for x in ((i[:, None] * FANOUT + step)[:, :, None], (j[:, None] * FANOUT + step)[:, None, :]))
                keep = (i <= j) & (j < n)
                i, j = i[keep], j[keep]
        keep = i < j
        return self.order[i[keep]], self.order[j[keep]]


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    both = len(a) + len(b) - len(np.union1d(a, b))
    return both >= threshold * (len(a) + len(b) - both) - 1e-9


def tree_links(sets: list[np.ndarray], group: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that connect sets as all their links would; sets of one ``group`` are connected already."""
    group, out = np.unique(group, return_inverse=True)[1], []
    i, j = SignatureTree(sets).pairs(threshold)
    while len(i):
        for a, b in zip(i[:500], j[:500]):
            if group[a] != group[b] and similar(sets[a], sets[b], threshold):
                group[group == group[b]] = group[a]
                out.append((a, b))
        i, j = i[500:], j[500:]
        apart = group[i] != group[j]
        i, j = i[apart], j[apart]
    return out


def _tree_join(dealt: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links ``a, b`` inside each ``tree`` of ``tree, node, known, text`` rows; several small trees share a task."""
    def join(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, rows in part.groupby("tree"):
            rows = rows.drop_duplicates("node")
            nodes = rows["node"].to_numpy()
            sets = list(shingle_sets(*text_buffer(pa.array(rows["text"], pa.large_string())), words))
            out += [(nodes[a], nodes[b]) for a, b in tree_links(sets, rows["known"].to_numpy(), threshold)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    tasks = max(1, math.ceil(dealt.count() / CHUNK))
    task = F.pmod(F.xxhash64("tree"), F.lit(4 * tasks))
    return dealt.groupBy(task.alias("task")).applyInPandas(join, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text",
                      exact: bool = False) -> DataFrame:
    """Group documents that links of at least ``threshold`` connect.

    A-Z are lower-cased and words are runs without white space.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links reach, itself included), and ``h`` (a hash of the
    text) and ``first`` (whether the row has the smallest id and, among rows
    of that id, the smallest ``h`` of its group).

    With ``exact`` no link depends on chance: documents share a block if they
    share one of their rarest shingles.  That takes a shuffle of all shingles,
    and blocks grow large where many documents quote the same passages.

    NULL and empty texts, and texts of white space, have no shingles and link
    with nothing.  A NULL id ranks below all others when a group's first row
    is chosen but is never a ``component_id`` unless the group has no other.
    Rows may share an id.  Other columns are ignored; an empty table gives an
    empty result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with Scratch(docs.sparkSession, "shingle-join") as scratch:
        rows = scratch.store(signatures(docs, "text", words, threshold), "signatures")
        groups = connected_components(_links(scratch, docs, rows, words, threshold, exact))
        rows = rows.select("id", "h", "n_shingles", "node").join(groups, "node", "left")
        rows = checkpoint(rows.select("id", "h", "n_shingles", F.coalesce("component", "node").alias("group")))
    named = F.when(F.col("id") != NO_ID, F.col("id"))
    firsts = checkpoint(rows.where("group IS NOT NULL").groupBy("group")
                        .agg(F.min(named).alias("component_id"), F.min(F.struct("id", "h")).alias("least")))
    return (rows.join(firsts, "group", "left")
            .select(named.alias("doc_id"), "n_shingles", F.coalesce("component_id", named).alias("component_id"), "h",
                    F.coalesce(F.struct("id", "h") == F.col("least"), F.lit(True)).alias("first")))


def _chunks(rows: DataFrame) -> DataFrame:
    """``block, chunks``: how many tasks the documents of each block fill."""
    fill = F.greatest(F.count("*") / CHUNK, F.sum("n_shingles") / CHUNK_SHINGLES)
    return rows.groupBy("block").agg(F.ceil(fill).cast("int").alias("chunks"))


def _meet(left: DataFrame, right: DataFrame) -> DataFrame:
    """``tree, node, known, text`` rows in which each row on the left meets each on the right of the same block."""
    parts = _chunks(left).withColumnRenamed("chunks", "parts").join(_chunks(right), "block")
    part, chunk = (F.pmod(F.xxhash64("node", F.lit(n)), F.col(n)).cast("int") for n in ("parts", "chunks"))
    every = {n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("parts", "chunks")}
    rows = (left.join(parts, "block").withColumns({"part": part, "chunk": every["chunks"]})
            .unionByName(right.join(parts, "block").withColumns({"chunk": chunk, "part": every["parts"]})))
    return rows.select(F.xxhash64("block", "chunk", "part").alias("tree"), "node", "known", "text")


def _links(scratch: Scratch, docs: DataFrame, rows: DataFrame, words: int, threshold: float, exact: bool) -> DataFrame:
    """Links ``a, b`` between nodes that connect them as all links would."""
    # One row of each set brings its text; the sets of other rows are the same.
    bearers = rows.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("id", "h", "n_shingles")).alias("row"))
    bearers = bearers.select("node", "row.*")
    blocks = bearers.select("node", F.lit(0).cast("long").alias("block")) if exact else connect(rows)
    blocks = bearers.join(blocks, "node")
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("h"), "text")
    texts = texts.join(blocks.join(_chunks(blocks), "block"), ["id", "h"]).drop("id", "h")
    texts = scratch.store(texts.select("block", "node", "text", "n_shingles", "chunks"), "texts")
    few = F.lit(False) if exact else F.col("chunks") == 1
    links = checkpoint(_tree_join(texts.where(few).select(F.col("block").alias("tree"), "node", F.col("node").alias("known"), "text"), words, threshold))
    large = texts.where(~few).drop("chunks")
    if large.isEmpty():
        return links

    # Large blocks are dealt again, by the shingles that are rare in them.
    rare = scratch.store(rare_shingles(node_shingles(large, words), threshold), "rare-shingles")
    large = large.drop("block").join(connect(thin_keys(rare)), "node").join(rare.select("node", "common", "core"), "node")
    large = scratch.store(large.join(_chunks(large), "block"), "large-blocks")
    typical = Window.partitionBy("block").orderBy(F.desc("common"), "node")
    pivots = large.select("block", "node", "common").withColumn("place", F.row_number().over(typical)).where(F.col("place") <= PIVOTS)
    chunk = F.pmod(F.xxhash64("node", F.lit("chunk")), F.col("chunks")).cast("int")
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    dealt = large.join(pivots.select("node", "place"), "node", "left")
    dealt = dealt.withColumn("chunk", F.explode(F.when(F.col("place").isNotNull(), every).otherwise(F.array(chunk))))
    dealt = dealt.select(F.xxhash64("block", "chunk").alias("tree"), "node", F.col("node").alias("known"), "text")
    links = checkpoint(links.unionByName(_tree_join(dealt, words, threshold)))

    # What the pivots don't tie to the main group of a block meets the rest of it, where one of both is core.
    large = large.where("chunks > 1").drop("chunks").join(connected_components(links), "node", "left")
    large = large.withColumn("known", F.coalesce("component", "node"))
    main = (large.groupBy("block", "known").agg(F.count("*").alias("size")).groupBy("block").agg(F.max(F.struct("size", "known")).alias("main"))
            .select("block", F.col("main.known").alias("main")))
    large = scratch.store(large.join(main, "block").select("block", "node", "known", "text", "n_shingles", "core", (F.col("known") != F.col("main")).alias("apart")), "apart")
    dealt = _meet(large.where("apart AND core"), large).unionByName(_meet(large.where("apart AND NOT core"), large.where("core")))
    return checkpoint(links.unionByName(_tree_join(dealt, words, threshold)))


def drop_near_copies(docs: DataFrame, words: int = 5, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of :func:`similar_documents`, that with the smallest id.

    Documents without words stay.  Rows that repeat both id and text count as one.
    """
    ident, h = fresh(docs, "id"), fresh(docs, "h")
    first = similar_documents(docs, words, threshold, doc_id, text).where("first")
    first = first.select(F.coalesce("doc_id", F.lit(NO_ID)).alias(ident), F.col("h").alias(h)).distinct()
    rows = docs.withColumns({ident: F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)), h: F.xxhash64(text)})
    return rows.join(first, [ident, h]).dropDuplicates([ident, h]).drop(ident, h)

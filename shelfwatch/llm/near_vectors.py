"""Near-duplicate vectors by cosine, from products of 8-bit tiles.

Every vector is scaled to unit length and rounded to 8-bit steps.  The
length of what rounding took away bounds the error of each product, so most
pairs are decided by the small integers; only pairs whose bound reaches
across the threshold are computed again in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.common import checkpoint
from shelfwatch.llm.components import connected_components

TILE = 8192  # vectors a side; a task holds two tiles
STRIP = 512  # rows of a tile that are multiplied at once
PAIRS = 4096  # pairs of a strip that are looked at once


def finite(vector: Column) -> Column:
    """Whether the vector is there and all its components are finite numbers."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(ok, F.lit(False))


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps (as exact floats), their scale, the length of the rounded vector and of the error."""
    scale = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / scale[:, None])
    rounded = steps * scale[:, None]
    return steps.astype(np.float32), scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(unit - rounded, axis=1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: 1,024 terms of at most 127 * 127 fit the 24 bits of a single-precision float."""
    out = a[:, :1024] @ b[:, :1024].T
    for i in range(1024, a.shape[1], 1024):
        out = out.astype(np.float64) + a[:, i:i + 1024] @ b[:, i:i + 1024].T
    return out


def linked(x: np.ndarray, y: np.ndarray | None, threshold: float):
    """Yield ``rows of x, rows of y``: the pairs with at least the threshold's cosine, some at a time.

    Without ``y`` the vectors of ``x`` are paired with each other, each pair once.
    """
    within, y = y is None, x if y is None else y
    length_x, length_y = (np.linalg.norm(v, axis=1) for v in (x, y))
    qx, sx, nx, ex = quantise(x / length_x[:, None])
    qy, sy, ny, ey = (qx, sx, nx, ex) if within else quantise(y / length_y[:, None])
    slack = 1e-5  # above the rounding of the single-precision steps below
    # One bound for a whole row (fmax passes over NaN, which overflowing lengths leave) rules out most pairs; the rest get their own.
    least = ((threshold - slack - nx * np.fmax.reduce(ey) - ex * np.fmax.reduce(ny + ey)) / sx).astype(np.float32)
    scale = sy.astype(np.float32)
    for i in range(0, len(x), STRIP):
        s, first = slice(i, i + STRIP), i if within else 0
        near = _product(qx[s], qy[first:])
        near *= scale[first:]
        likely = np.flatnonzero(near >= least[s, None])
        for k in range(0, len(likely), PAIRS):
            r, c = np.divmod(likely[k:k + PAIRS], near.shape[1])
            close = near[r, c] * sx[i + r]
            r, c = r + i, c + first
            error = nx[r] * ey[c] + ex[r] * (ny[c] + ey[c]) + slack
            keep = close - error >= threshold
            unsure = np.flatnonzero((close + error >= threshold) & ~keep)
            a, b = r[unsure], c[unsure]
            keep[unsure] = np.einsum("ij,ij->i", x[a], y[b]) / (length_x[a] * length_y[b]) >= threshold
            if within:
                keep &= r < c
            yield r[keep], c[keep]


def tile_links(a: pd.DataFrame, b: pd.DataFrame | None, threshold: float) -> pd.DataFrame:
    """For each vector with links between two tiles (or inside one): its links, and one linked vector of its cluster here.

    Every cluster is labelled by its lowest row.  A link between two clusters
    hands the lower label to the other cluster, so the links of a cluster
    shrink to one row for each vector.
    """
    both = a if b is None else pd.concat([a, b], ignore_index=True)
    x = np.stack(a["vector"].to_numpy()).astype(np.float64)
    y, shift = (None, 0) if b is None else (np.stack(b["vector"].to_numpy()).astype(np.float64), len(a))
    copies, n = both["copies"].to_numpy(np.int64), np.zeros(len(both), np.int64)
    label = np.arange(len(both))
    for r, c in linked(x, y, threshold):
        c = c + shift
        for side, other in ((r, c), (c, r)):
            n += np.bincount(side, copies[other], len(n)).astype(np.int64)
        while len(r):
            low, high = np.minimum(label[r], label[c]), np.maximum(label[r], label[c])
            apart = low < high
            r, c = r[apart], c[apart]
            np.minimum.at(label, high[apart], low[apart])
            while (label != label[label]).any():
                label = label[label]
    ids, found = both["node"].to_numpy(np.int64), n > 0
    return pd.DataFrame({"node": ids[found], "links": n[found], "to": ids[label[found]]})


def near_vectors(vectors: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding",
                 tile: int = TILE) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them by their links.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    that is the row's own id).  Equal vectors are compared once.  Every pair
    of tiles is one task, with a bounded number of vectors; vectors of
    different length are not compared.

    A vector that is NULL, empty, zero or not finite links with nothing, and
    neither does one without an id.  Rows that share an id count as separate
    vectors with that id.  Other columns are ignored; an empty table gives
    an empty result.
    """
    single = vectors.select(embedding).dtypes[0][1] == "array<float>"  # half the bytes to shuffle, and nothing is lost
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<float>" if single else "array<double>").alias("vector"))
    usable = finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))  # grouping and joining take -0.0 for 0.0
    classes = checkpoint(rows.where("vector IS NOT NULL").groupBy("vector")
                         .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    tiles = max(1, math.ceil(classes.count() / tile))
    own = F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    dealt = (classes.withColumn("own", own).withColumn("other", other)
             .select("*", F.size("vector").alias("dim"), F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        first = part["own"] == part["a"]
        if part["a"].iloc[0] == part["b"].iloc[0]:
            return tile_links(part.reset_index(drop=True), None, threshold)
        if first.all() or not first.any():
            return pd.DataFrame({"node": [], "links": [], "to": []})
        return tile_links(part[first].reset_index(drop=True), part[~first].reset_index(drop=True), threshold)

    found = checkpoint(dealt.groupBy("dim", "a", "b").applyInPandas(compare, "node long, links long, to long"))
    component = connected_components(found.select("node", "to"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (classes.join(links, "node", "left").join(component, "node", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    return (rows.join(classes, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

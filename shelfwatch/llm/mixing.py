"""Mix sources to target weights, with whole epochs and a weighted sample for the rest.

Every document draws the key ``-ln(u) / quality`` from a hash of its id and
text, so the smallest keys are a weighted sample without replacement and a
rerun draws the same ones.  A source is taken as often as its target allows;
what is left of the target goes to the documents with the smallest keys, whose
sizes are summed up to the budget.  Sums go bucket by bucket of key ranges, so
a source with most of the rows never has to fit one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.common import broadcast_if_small, checkpoint, fresh, stored

BUCKET_ROWS = 5_000  # rows of a source between two key limits, on average


def source_targets(sizes: DataFrame, weights=(3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The words to take of each source, for rows ``source, source_size``.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and
    divide ``share`` times all words.  None gets more than ``most`` times its
    size; the others divide the excess by weight.  In the order of size by
    weight, the sources before the first that stays below its limit are the
    limited ones, so two running sums give the result.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    rows = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
            .withColumn("limit", F.col("source_size") * most))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    used = F.sum("limit").over(before) - F.col("limit")
    free = F.sum("weight").over(everything) - F.sum("weight").over(before) + F.col("weight")
    level = (F.sum("source_size").over(everything) * share - used) / free
    rows = rows.withColumn("level", F.when(level < F.col("limit") / F.col("weight"), level))
    rows = rows.withColumn("level", F.first("level", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return rows.select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, quality: Column | None = None, weights=(3, 1, 2), share: float = 1.5,
                most: float = 2.0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Decide how often the mix takes each document.

    Adds ``size``, ``source_size`` and ``target`` (of the row's source) and
    ``times``, the number of times that the document is taken; they replace
    columns of those names.  Every document is taken in each complete epoch
    of its source.  The rest of the target is filled in key order while
    documents fit; then the one document that comes closest to the gap, if
    it brings the sum nearer to the target, closes it.

    ``quality`` (1 by default; NULL and values below 0.01 count as 1 and
    0.01) raises a document's chance of being in the sample.  A NULL source
    is a source of its own.  NULL and empty texts have size 0 and are taken
    in complete epochs only.  Equal rows are drawn together or follow each
    other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    key = fresh(docs, "row")
    ident = F.struct(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("i"), F.xxhash64(F.col(text), F.col(source)).alias("h"))
    uniform = (F.pmod(F.xxhash64("row", F.lit("mix")), F.lit(2**52)) + 1) / float(2**52 + 1)
    worth = F.greatest(F.coalesce(quality if quality is not None else F.lit(1.0), F.lit(1.0)).cast("double"), F.lit(0.01))
    rows = docs.select(ident.alias("row"), F.col(source).alias("source"), size.cast("long").alias("size"), worth.alias("worth"))
    rows = stored(rows.withColumn("key", -F.log(uniform) / F.col("worth")), "mix-rows")

    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    per_source = checkpoint(source_targets(per_source.drop("rows"), weights, share, most)
                            .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0)))
                            .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    buckets = max(1, math.ceil(rows.count() / BUCKET_ROWS))
    same = F.col("a.source").eqNullSafe(F.col("b.source"))

    # 1 - exp(-key) rises with the key and spreads the buckets evenly where quality is 1
    rows = rows.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * buckets))
    in_order = Window.partitionBy("source").orderBy("bucket")
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("sum"))
    sums = sums.withColumn("end", F.sum("sum").over(in_order)).withColumn("start", F.col("end") - F.col("sum"))
    sums = (sums.alias("a").join(broadcast_if_small(per_source).alias("b"), same)
            .select("a.*", F.when(F.col("end") <= F.col("budget"), "in").when(F.col("start") >= F.col("budget"), "out")
                    .otherwise("split").alias("state"), "budget"))
    bounds = checkpoint(sums.groupBy("source").agg(
        F.coalesce(F.min(F.when(F.col("state") != "in", F.col("bucket"))), F.lit(buckets + 1)).alias("open"),
        F.max("budget").alias("budget"),
        F.max(F.when(F.col("state") == "in", F.col("end"))).alias("full")))
    # Only the bucket in which a source's budget ends needs a sum row by row.
    split = (rows.alias("a").join(broadcast_if_small(bounds).alias("b"), same & (F.col("a.bucket") == F.col("b.open")))
             .select("a.*", F.col("budget") - F.coalesce("full", F.lit(0)).alias("left")).toDF(*rows.columns, "left"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0))
    split = split.withColumn("sum", running).where(F.col("sum") <= F.col("left"))
    last = split.groupBy("source").agg(F.max(F.struct("key", "row")).alias("last"), F.max("sum").alias("sum"))
    bounds = checkpoint(bounds.alias("a").join(last.alias("b"), same, "left").select(
        "a.source", "open", "last", (F.col("budget") - F.coalesce("full", F.lit(0)) - F.coalesce("sum", F.lit(0))).alias("gap")))
    inside = (F.col("bucket") < F.col("open")) | F.coalesce((F.col("bucket") == F.col("open")) & (F.struct("key", "row") <= F.col("last")), F.lit(False))
    rows = (rows.alias("a").join(broadcast_if_small(bounds).alias("b"), same)
            .select("a.*", "gap", (inside & (F.col("size") > 0)).alias("inside")))
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (rows.where(~F.col("inside") & (F.col("size") > 0) & (off < F.col("gap")))
               .groupBy("source").agg(F.min(F.struct(off.alias("off"), "key", "row")).alias("closing")))
    plan = checkpoint(per_source.alias("a").join(closing.alias("b"), same, "left").select("a.*", F.col("closing.row").alias("closing")))
    taken = (rows.alias("a").join(broadcast_if_small(plan).alias("b"), same)
             .select(F.col("row").alias(key), "size", "source_size", "target",
                     (F.col("epochs") + (F.col("inside") | F.coalesce(F.col("row") == F.col("closing"), F.lit(False))).cast("int")).alias("times"))
             .dropDuplicates([key]))
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "times")]
    return (docs.select(*kept, ident.alias(key)).join(taken, key).drop(key))

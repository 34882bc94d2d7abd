"""Categories that a store could add to its range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.sources.tables import CrawlTable


def category_likeness(carried: DataFrame) -> DataFrame:
    """``tid3, other, likeness``: cosine of the sets of stores that carry two small categories, each with itself included.

    A store meets itself once per pair of its categories, of which the
    category tree allows only so many; the pairs are counted where they arise.
    """
    pairs = carried.join(carried.withColumnRenamed("tid3", "other"), "sid").groupBy("tid3", "other").agg(F.count("*").alias("n"))
    alone = pairs.where("tid3 = other").select("tid3", F.col("n").alias("_n"))
    return (pairs.join(alone, "tid3").join(alone.toDF("other", "_n_other"), "other")
            .select("tid3", "other", (F.col("n") / F.sqrt(F.col("_n").cast("double") * F.col("_n_other"))).alias("likeness")))


def store_category_suggestions(sku: CrawlTable, current, k: int = 5) -> DataFrame:
    """The ``k`` small categories that go best with those each store carries, among the ones that it lacks.

    A category scores the sum of its likeness to all that the store carries.
    """
    carried = sku.at(current).where("sid IS NOT NULL AND tid3 IS NOT NULL").select("sid", "tid3").distinct().repartition("sid")
    scores = (carried.join(category_likeness(carried), "tid3")
              .groupBy("sid", F.col("other").alias("_candidate"))
              .agg(F.round(F.sum("likeness"), 8).alias("score"), F.bool_or(F.col("tid3") == F.col("other")).alias("_carried")))
    best = Window.partitionBy("sid").orderBy(F.desc("score"), "_candidate")
    return (scores.where("NOT _carried AND score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("sid", "rank", F.col("_candidate").alias("tid3"), "score"))

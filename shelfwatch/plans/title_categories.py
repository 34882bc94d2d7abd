"""Products' middle categories predicted from their titles."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.newest import newest_rows
from shelfwatch.sources.tables import CrawlTable

FOLDS = 4
FEATURES = 1 << 16


def title_features(title: Column) -> Column:
    """The distinct pairs and triples of neighbouring characters, without white space and in lower case.

    They also tell apart models by their numbers, which words alone would not.
    """
    dense = F.lower(F.regexp_replace(title, r"\s+", ""))
    return F.array_distinct(F.concat(*[F.regexp_extract_all(dense, F.lit(f"(?=({'.' * n}))"), F.lit(1)) for n in (2, 3)]))


def category_from_title(sku: CrawlTable, current) -> DataFrame:
    """The listed and the predicted middle category of every current product.

    Products are dealt into ``FOLDS`` parts by their id, and each part is
    predicted by a complement naive Bayes model of the others, so no product teaches the
    model that judges it.  Without a title, or without any other product to
    learn from, there is no prediction.
    """
    products = newest_rows(sku.at(current).where("gid IS NOT NULL"), ["gid"], ["tid2", "gname"])
    fold = F.pmod(F.xxhash64("gid"), F.lit(FOLDS))
    titled = products.where("gname IS NOT NULL").select("gid", "tid2", fold.alias("fold"), title_features(F.col("gname")).alias("terms"))
    titled = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True).transform(titled).drop("terms")
    known = titled.where("tid2 IS NOT NULL").withColumn("category", F.col("tid2").cast("string"))
    parts = [products.where("gname IS NULL").select("gid", "tid2", F.lit(None).cast("bigint").alias("predicted_tid2"))]
    for i in range(FOLDS):
        part, others = titled.where(F.col("fold") == i), known.where(F.col("fold") != i)
        if others.isEmpty():
            parts.append(part.select("gid", "tid2", F.lit(None).cast("bigint").alias("predicted_tid2")))
            continue
        index = StringIndexer(inputCol="category", outputCol="label").fit(others)
        model = Pipeline(stages=[NaiveBayes(modelType="complement", smoothing=0.1),
                                 IndexToString(inputCol="prediction", outputCol="name", labels=index.labels)]).fit(index.transform(others))
        parts.append(model.transform(part).select("gid", "tid2", F.col("name").cast("bigint").alias("predicted_tid2")))
    return reduce(DataFrame.unionByName, parts)

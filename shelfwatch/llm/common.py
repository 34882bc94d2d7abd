"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.storage import workspace

#: The white space that separates words and pads lines: blank, tab, line feed, vertical tab, form feed, return.
SPACE = " \t\n\x0b\f\r"


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, without its lineage."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        base = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(base)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet under the shared checkpoint folder, for larger intermediates."""
    return Scratch(df.sparkSession, name).store(df, name)


class Scratch:
    """Tables that one run of an operator writes under the shared checkpoint folder.

    As a context manager it deletes them at the end, so what leaves the
    block must be checkpointed or stored elsewhere.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, workspace(spark, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self.delete()

    def delete(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def fresh(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet (names compare without case)."""
    used = {c.lower() for c in df.columns}
    name = base
    while name.lower() in used:
        name += "_"
    return name


def shielded(docs: DataFrame, used: list[str], step: Callable[[DataFrame], DataFrame], added: Sequence[str] = ()) -> DataFrame:
    """The columns of ``docs`` after ``step``, which can't overwrite any but those ``used``, and the columns ``added`` by it."""
    names = [c if c in used else f"column_{i}_kept" for i, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(*names, *added).toDF(*docs.columns, *added)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for NULL.

    Each word and the white space after it shrink to one letter, so one
    pass of the pattern counts them without building an array.
    """
    lead = F.ltrim(text, F.lit(SPACE))
    return F.coalesce(F.length(F.regexp_replace(lead, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "x")), F.lit(0)).cast("long")


def broadcast_if_small(df: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """A checkpointed table of narrow rows, marked for broadcast if a count shows that it is small."""
    return F.broadcast(df) if df.count() <= most_rows else df

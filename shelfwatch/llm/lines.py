"""Drop lines that many documents repeat, keeping each in one document.

Lines are compared by hash.  Documents arrive in batches, the largest ids
first.  A batch counts its lines and merge-anti-joins the sorted runs of the
batches before it; the lines that no run holds become its own run, and for the
others only the count is kept.  When a level holds ``FANOUT`` runs they are
compacted into one run of the next level, so a line is looked up in few runs
however many batches came.  Runs are bucketed by line, so no batch shuffles them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.common import SPACE, Scratch, fresh, stored

FANOUT = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for a NULL document id, below every other id.
NO_ID = -(2**63)
RUN = "h long, g int, n long, last long"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def _fingerprint(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g"))


class LineRuns:
    """Sorted runs of ``h, g, n, last``: a line's hash, its number of documents in the batch that brought it and the largest of their ids.

    No two runs hold the same line.  As a context manager it deletes its tables at the end.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.scratch = spark, Scratch(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.names: list[str] = []
        self.levels: list[list[str]] = [[]]  # names of runs
        self.again: list[str] = []  # names of tables h, g, n: lines that an earlier batch brought

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *error) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.scratch.delete()

    def save(self, rows: DataFrame) -> str:
        """The name of a new table of ``rows`` in order, with one file for each bucket of lines."""
        name = f"line_run_{uuid.uuid4().hex}"
        self.names.append(name)
        (rows.repartition(self.buckets, "h", "g").write.bucketBy(self.buckets, "h", "g").sortBy("h", "g")
         .option("path", f"{self.scratch.root}/{name}").saveAsTable(name))
        return name

    def together(self, names: list[str], columns: str) -> DataFrame:
        """All rows of several tables, read as plain files: Spark 4.1 may group a union of bucketed tables wrongly."""
        return self.spark.read.schema(columns).parquet(*[f"{self.scratch.root}/{name}" for name in names])

    def unseen(self, name: str) -> DataFrame:
        """The rows of a saved table whose lines no run holds."""
        rows = self.spark.table(name)
        for run in (run for level in self.levels for run in level):
            rows = rows.join(self.spark.table(run).select("h", "g"), ["h", "g"], "left_anti")
        return rows

    def add(self, batch: DataFrame) -> None:
        """Add distinct ``h, g, doc`` rows, whose documents come before those of earlier batches."""
        new = counts = self.save(batch.groupBy("h", "g").agg(F.count("*").alias("n"), F.max("doc").alias("last")))
        if any(self.levels):
            new = self.save(self.unseen(counts))
            known = self.spark.table(counts).join(self.spark.table(new).select("h", "g"), ["h", "g"], "left_anti")
            self.again.append(self.save(known.select("h", "g", "n")))
        self.levels[0].append(new)
        for level, runs in enumerate(self.levels):
            if len(runs) == FANOUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self.save(self.together(runs, RUN)))
                self.levels[level] = []

    def frequent(self, min_docs: int) -> DataFrame:
        """``h, g, last`` of the lines found in at least ``min_docs`` documents."""
        # Tables of repeated lines lack the last column and read as NULL there.
        tables = self.together([run for level in self.levels for run in level] + self.again, RUN)
        total = tables.groupBy("h", "g").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
        return total.where(F.col("n") >= min_docs).select("h", "g", "last")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4,
                        text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Remove lines whose key has ``min_chars`` characters and occurs in ``min_docs`` documents.

    The document with the largest id among those that hold a line keeps it,
    every time it occurs there.  Shorter and rarer lines stay.  The result
    has the rows and columns of ``docs`` with the shortened text, and
    ``n_lines`` (before) and ``n_dropped``, which replace columns of those
    names.

    Rows that share an id count as one document.  A NULL id counts as one
    document below all others.  NULL and empty texts have one empty line and
    become empty.  An empty table gives an empty result.
    """
    doc, drop = fresh(docs, "doc"), fresh(docs, "drop")
    split = lambda c: F.split(F.coalesce(c, F.lit("")), "\n", -1)
    long_enough = lambda key: F.char_length(key) >= min_chars
    ident = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    keys = F.array_distinct(F.transform(F.filter(F.transform(split(F.col(text)), line_key), long_enough), _fingerprint))
    lines = docs.select(ident.alias("doc"), F.explode(keys).alias("key")).select("key.h", "key.g", "doc").distinct()
    lines = stored(lines, "line-keys")

    steps = [i / batches for i in range(1, batches)]
    cuts = sorted(set((steps and lines.agg(F.percentile_approx("doc", steps)).first()[0]) or []), reverse=True)
    with LineRuns(docs.sparkSession) as runs:
        for low, high in zip([*cuts, None], [None, *cuts]):  # (last cut, end), ..., (start, first cut)
            inside = (F.lit(True) if low is None else F.col("doc") > low) & (F.lit(True) if high is None else F.col("doc") <= high)
            runs.add(lines.where(inside))
        frequent = stored(runs.frequent(min_docs), "frequent-lines")

    repeated = (lines.join(frequent, ["h", "g"]).where("doc < last")
                .groupBy(F.col("doc").alias(doc)).agg(F.collect_list(F.struct("h", "g")).alias(drop)))
    joined = docs.withColumn(doc, ident).join(repeated, doc, "left")
    before = split(F.col(text))
    stays = lambda line: ~(long_enough(line_key(line)) & F.array_contains(F.col(drop), _fingerprint(line_key(line))))
    after = F.when(F.col(drop).isNull(), before).otherwise(F.filter(before, stays))
    return (joined.withColumns({"n_lines": F.size(before).cast("long"), "n_dropped": (F.size(before) - F.size(after)).cast("long")})
            .withColumn(text, F.when(F.col(drop).isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(F.array_join(after, "\n")))
            .drop(doc, drop))

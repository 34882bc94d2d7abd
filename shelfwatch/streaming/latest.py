"""The latest crawled row per product, kept by a stream of crawl files.

Spark's state store holds what is known of each product.  A micro-batch reads and
changes only the products that it has rows of, and writes just these, under its own
batch number.  So a replayed batch replaces what it wrote before, and the newest
batch with a product has its current state.  Largest (date, kid), earliest date and
set of dates don't depend on the order of arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.sources.clean import clean_sku
from shelfwatch.sources.storage import list_partitions
from shelfwatch.streaming.ingest import FILE, raw_file_stream

BATCH = "batch"
CARRIED = ["kid", "sales", "likes", "price", "sid", "tid2", "tid3"]
OUTPUT_COLUMNS = ["gid", "last_date", *CARRIED, "first_date", "n_dates"]


def latest_rows(clean_rows: DataFrame, until) -> DataFrame:
    """Per gid (NULL being one): the row with the largest (date, kid), the first date and the number of dates.

    Works on a stream as on a table.  The set of dates per product is bounded
    by the number of crawl dates.
    """
    rows = clean_rows.where(F.col("date").isNotNull() & (F.col("date") <= F.lit(until).cast("date")))
    per = rows.groupBy("gid").agg(F.max(F.struct("date", *CARRIED)).alias("last"), F.min("date").alias("first_date"),
                                  F.size(F.collect_set("date")).cast("long").alias("n_dates"))
    return per.select("gid", F.col("last.date").alias("last_date"), *[F.col(f"last.{c}").alias(c) for c in CARRIED], "first_date", "n_dates")


def start_latest_state(spark: SparkSession, source: str, state_path: str, checkpoint: str, until,
                       glob: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bring the product state up to date with each micro-batch of crawl rows.

    The state itself lies in ``checkpoint``, from which a restart goes on.
    """
    until = until if isinstance(until, dt.date) else dt.date.fromisoformat(str(until))

    def save(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_path.rstrip('/')}/{BATCH}={batch_id}")

    stream = raw_file_stream(spark, source, glob, max_files_per_trigger)
    return (latest_rows(clean_sku(stream.drop(FILE)), until).writeStream.outputMode("update").foreachBatch(save)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current state of each product: its row in the newest batch that has one."""
    if not list_partitions(spark, state_path, (BATCH,)):
        raise FileNotFoundError(f"no product state under {state_path}")
    changes = spark.read.parquet(state_path)
    current = changes.groupBy("gid").agg(F.max_by(F.struct(*OUTPUT_COLUMNS[1:]), BATCH).alias("row"))
    return current.select("gid", "row.*")

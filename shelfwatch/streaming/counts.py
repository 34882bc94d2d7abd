"""Running row counts per raw date code over a stream of crawl files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.aggregates import row_count
from shelfwatch.sources.storage import list_partitions
from shelfwatch.streaming.ingest import FILE, raw_file_stream

EPOCH = "epoch"


def start_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep counts per raw date code in checkpointed state and publish them after each batch.

    No watermark is set: a late file still adds to its code.  Each batch's
    full count table (one row per date code) is written under
    ``epoch=<batch>``, so a replayed batch rewrites the same epoch.
    """
    counts = (raw_file_stream(spark, source, glob, max_files_per_trigger).drop(FILE)
              .groupBy(F.col("date").alias("date_code")).agg(row_count().alias("n_rows")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/{EPOCH}={batch_id}")

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The most recently published counts."""
    epochs = [int(p[EPOCH]) for p in list_partitions(spark, out_path, (EPOCH,))]
    if not epochs:
        return spark.createDataFrame([], "date_code int, n_rows bigint")
    return spark.read.parquet(f"{out_path.rstrip('/')}/{EPOCH}={max(epochs)}").select("date_code", "n_rows")

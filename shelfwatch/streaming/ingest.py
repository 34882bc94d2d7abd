"""Streaming ingest of raw product crawl files into the clean product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.schemas import CLEAN_SKU, RAW_SKU
from shelfwatch.sources.clean import clean_sku
from shelfwatch.sources.storage import read_partitioned, write_partitioned

BATCH = "_batch"
FILE = "_file"


def raw_file_stream(spark: SparkSession, source: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw product crawl files under ``source`` as a stream, with the declared layout."""
    reader = spark.readStream.schema(RAW_SKU).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).withColumn(FILE, F.input_file_name())


def layout_matches(spark: SparkSession, path: str) -> bool:
    """Whether a crawl file's own columns are the raw product layout, by name and order."""
    return spark.read.parquet(path).columns == [f.name for f in RAW_SKU.fields]


def _ingest_batch(table_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = [r[0] for r in batch.select(FILE).distinct().collect()]
        rejected = [f for f in files if not layout_matches(spark, f)]
        rows = batch.where(~F.col(FILE).isin(rejected)) if rejected else batch
        clean = clean_sku(rows.drop(FILE)).withColumn(BATCH, F.lit(batch_id))
        # (date, batch) partitions: a replayed batch overwrites exactly what it wrote before.
        write_partitioned(clean, table_path, ("date", BATCH))
        if rejected:
            (spark.createDataFrame([(batch_id, f) for f in rejected], "batch long, file string")
             .write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/_rejected/batch={batch_id}"))
    return apply


def start_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start appending cleaned crawl rows to ``table_path``, partitioned by date.

    Files whose column layout differs from the raw product layout add no
    rows; their paths are recorded under ``_rejected`` in the table folder.
    """
    stream = raw_file_stream(spark, source, glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_ingest_batch(table_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean product table written by the ingest, columns as the clean layout."""
    return read_partitioned(spark, table_path, CLEAN_SKU)

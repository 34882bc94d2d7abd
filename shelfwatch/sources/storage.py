"""Date-partitioned snapshot tables and the job workspace.

Clean snapshot tables are Parquet partitioned by ``date`` and, below it, by the
raw date ``code``.  Invalid codes all have a NULL date but keep a partition each,
so one window's invalid rows can be replaced without another's.  Writers overwrite
only the partitions present in the data (dynamic partition overwrite), so reloading
one window or one date leaves every other date as it was and a rerun gives the same
table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the cluster's shared checkpoint folder.

    The base is ``spark.checkpoint.dir`` (or, where that is unset, the
    folder given to ``SparkContext.setCheckpointDir``), which names storage
    that every executor can reach; each run gets its own sub-folder, so runs
    never overwrite each other.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return f"{base.rstrip('/')}/shelfwatch/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_partitioned(df: DataFrame, path: str, partition_by=("date",), dealt: bool = False) -> None:
    """Write ``df`` partitioned by date, replacing only the partitions it holds.

    Rows are first dealt by partition, in tasks of even size, so a small
    partition gets one file and a large one as many as it fills.  ``dealt`` rows
    already lie together by partition and are written from where they are.
    """
    if not dealt:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


#: Partition columns of the clean snapshot tables, outermost first.
SNAPSHOT_PARTITIONS = ("date", "code")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partition(df: DataFrame, path: str, **values) -> None:
    """Replace the single partition with the given ``values`` (outermost first) of the table at ``path``.

    The partition is rewritten even when ``df`` is empty, so a date whose
    source rows disappeared ends up empty rather than stale.
    """
    target = "/".join([path.rstrip("/"), *(f"{c}={NULL_PARTITION if v is None else v}" for c, v in values.items())])
    df.drop(*values).write.mode("overwrite").parquet(target)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned table with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


def list_partitions(spark: SparkSession, path: str, columns=SNAPSHOT_PARTITIONS) -> list[dict[str, str | None]]:
    """The partitions of the table at ``path``, each as its values by column (none if the table is absent)."""
    if not path_exists(spark, path):
        return []
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([path.rstrip("/"), *(f"{c}=*" for c in columns)]))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    parts = [status.getPath().toString().split("/")[-len(columns):] for status in found or []]
    values = [[p.split("=", 1)[1] for p in part] for part in parts]
    return [{c: None if v == NULL_PARTITION else v for c, v in zip(columns, row)} for row in values]

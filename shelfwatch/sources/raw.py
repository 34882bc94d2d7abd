"""Raw crawl tables, named by position and checked against their layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.schemas import RAW_TABLES


class LayoutError(ValueError):
    """A raw table's column count differs from its declared layout."""


def raw_path(root: str, table: str) -> str:
    """Location of a raw table under a crawl folder: ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def validate_layout(df: DataFrame, layout: T.StructType, table: str = "raw table") -> DataFrame:
    """Name columns by position and cast them to the layout's types.

    The crawler's column names are not trusted, only their order, so any
    input whose column count differs from the layout is rejected.
    """
    if len(df.columns) != len(layout.fields):
        raise LayoutError(
            f"{table}: expected {len(layout.fields)} columns, found {len(df.columns)}"
        )
    named = df.toDF(*[f.name for f in layout.fields])
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in layout.fields])


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw crawl table stored as Parquet under ``root``.

    Only the file footer is consulted to check the layout; filters on the
    returned frame (such as a raw date window) reach the Parquet scan.
    """
    layout = RAW_TABLES[table]
    return validate_layout(spark.read.parquet(raw_path(root, table)), layout, table)

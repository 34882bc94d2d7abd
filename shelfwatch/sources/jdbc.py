"""Parallel read of a raw crawl table from a relational database.

The read is split by ranges of a numeric column.  Spark's range split makes
the first and last ranges open-ended and adds ``IS NULL`` to the first, so no
row is lost or read twice for any number of splits.  Address, login and
character set are run-time options and never stored.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwatch.schemas import RAW_SKU
from shelfwatch.sources.raw import validate_layout

_SQL_TYPES = {T.LongType: "BIGINT", T.IntegerType: "INT", T.StringType: "STRING"}


def custom_schema(layout: T.StructType) -> str:
    """The layout as a JDBC ``customSchema`` string, so column types are declared, not inferred."""
    return ", ".join(f"{f.name} {_SQL_TYPES[type(f.dataType)]}" for f in layout.fields)


def split_options(table: str, column: str, lower: int, upper: int, num_partitions: int) -> dict[str, str]:
    """Options for a range-split read; bounds only shape the ranges, they filter nothing."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if upper < lower:
        lower, upper = upper, lower
    return {
        "dbtable": table,
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(max(upper, lower + 1)),
        "numPartitions": str(num_partitions),
    }


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  options: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database (one row)."""
    probe = (spark.read.format("jdbc").options(**options).option("url", url)
             .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").load())
    row = probe.collect()[0]
    lo, hi = row["lo"], row["hi"]
    return (int(lo), int(hi)) if lo is not None else (0, 1)


def jdbc_scan(spark: SparkSession, url: str, table: str, options: Mapping[str, str],
              layout: T.StructType = RAW_SKU, split_column: str = "kid", num_partitions: int = 64,
              bounds: tuple[int, int] | None = None, where: str | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries, in raw layout order.

    ``options`` carries the login, driver and character set (for MySQL,
    ``characterEncoding``); ``where`` is an optional condition the database
    applies, such as the extract's raw date window.
    """
    lo, hi = bounds if bounds is not None else column_bounds(spark, url, table, split_column, options)
    source = f"(SELECT * FROM {table} WHERE {where}) AS t" if where else table
    df = (spark.read.format("jdbc").options(**options).option("url", url)
          .options(**split_options(source, split_column, lo, hi, num_partitions))
          .option("customSchema", custom_schema(layout)).load())
    return validate_layout(df, layout, table)

"""The newest of several crawl rows of one key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_rows(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``keys`` and ``columns`` of the row with the largest ``kid`` for each combination of keys."""
    newest = F.max(F.struct("kid", *columns)).alias("_row")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[f"_row.{c}" for c in columns])

"""Aggregate and arithmetic column builders with the reports' NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_count() -> Column:
    """Rows of the group, NULLs included."""
    return F.count(F.lit(1))


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL when any input is NULL, and 0 over no rows.

    Spark's ``sum`` skips NULLs, so the strict form compares the non-NULL
    count with the row count.
    """
    x = _c(c)
    return F.when(F.count(x) == row_count(), F.coalesce(F.sum(x), F.lit(0)))


def mean_skip_null(c: Column | str) -> Column:
    """Mean over the non-NULL values, NULL when there are none.

    Computed as an exact integer sum over the non-NULL count so that
    results do not depend on the order in which partial sums combine.
    """
    x = _c(c)
    return ratio(F.sum(x), F.count(x))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point quotient; a zero or NULL denominator gives NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def distinct_count(c: Column | str) -> Column:
    """Exact distinct count in which NULL counts as one value."""
    x = _c(c)
    return F.count_distinct(x) + F.coalesce(F.max(F.when(x.isNull(), 1)), F.lit(0))

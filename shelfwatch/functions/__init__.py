"""Column builders shared by the operators and reports."""

from shelfwatch.functions.aggregates import (
    distinct_count,
    mean_skip_null,
    ratio,
    row_count,
    strict_sum,
)
from shelfwatch.functions.bands import GRADE_BAND_LABELS, grade_band
from shelfwatch.functions.dates import is_sunday, parse_yyyymmdd

__all__ = [
    "GRADE_BAND_LABELS",
    "distinct_count",
    "grade_band",
    "is_sunday",
    "mean_skip_null",
    "parse_yyyymmdd",
    "ratio",
    "row_count",
    "strict_sum",
]

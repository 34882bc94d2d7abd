"""Shop grade bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.schemas import GRADE_BREAKS

# Band labels in ascending order, one per pair of consecutive breaks.
GRADE_BAND_LABELS = [f"({lo},{hi}]" for lo, hi in zip(GRADE_BREAKS, GRADE_BREAKS[1:])]


def grade_band(grade: Column | str) -> Column:
    """Right-closed band label of a grade; NULL outside (-1, 500] or for NULL.

    A chain of ``when`` clauses keeps the bands right-closed; Spark's
    ``Bucketizer`` would make them left-closed.
    """
    g = F.col(grade) if isinstance(grade, str) else grade
    expr = None
    for lo, hi, label in zip(GRADE_BREAKS, GRADE_BREAKS[1:], GRADE_BAND_LABELS):
        cond = (g > lo) & (g <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr

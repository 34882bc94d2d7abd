"""Date helpers for the crawler's integer ``yyyymmdd`` codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(code: Column | str) -> Column:
    """Read an integer ``yyyymmdd`` code as a calendar date.

    Codes that are not a real calendar date written with eight digits
    (``20150732``, ``20150229``, ``2015719``, ``0``) and NULL give NULL.
    ``try_to_date`` never raises under ANSI mode, unlike ``to_date``.
    """
    c = F.col(code) if isinstance(code, str) else code
    eight_digits = c.between(10000101, 99991231)
    return F.when(eight_digits, F.try_to_date(c.cast("string"), "yyyyMMdd"))


def is_sunday(day: Column | str) -> Column:
    """True on Sundays, the weekly crawl day (``dayofweek`` counts from Sunday = 1)."""
    c = F.col(day) if isinstance(day, str) else day
    return F.dayofweek(c) == 1

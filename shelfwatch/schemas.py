"""Table layouts, status levels and the compared period."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Raw crawl layouts, in the positional order the crawler delivers them.
RAW_SKU = T.StructType([
    T.StructField("kid", T.LongType()),
    T.StructField("type2", T.StringType()),
    T.StructField("gid", T.LongType()),
    T.StructField("gname", T.StringType()),
    T.StructField("likes", T.LongType()),
    T.StructField("sales", T.LongType()),
    T.StructField("promotion", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("sid", T.LongType()),
    T.StructField("sname", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("type3", T.StringType()),
    T.StructField("tid2", T.LongType()),
    T.StructField("tid3", T.LongType()),
])

RAW_SHOP = T.StructType([
    T.StructField("kid", T.LongType()),
    T.StructField("sid", T.LongType()),
    T.StructField("sname", T.StringType()),
    T.StructField("likes", T.LongType()),
    T.StructField("grade", T.IntegerType()),
    T.StructField("sales", T.LongType()),
    T.StructField("ngoods", T.LongType()),
    T.StructField("date", T.IntegerType()),
])

RAW_CATEGORY = T.StructType([
    T.StructField("kid", T.LongType()),
    T.StructField("type2", T.StringType()),
    T.StructField("type3", T.StringType()),
    T.StructField("tid2", T.LongType()),
    T.StructField("tid3", T.LongType()),
    T.StructField("type1", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("ext", T.StringType()),
])

# The spreadsheet export carries the product layout with every field as text.
RAW_EXPORT = T.StructType([T.StructField(f.name, T.StringType()) for f in RAW_SKU.fields])

# Clean snapshot columns, in output order.
CLEAN_SKU_COLUMNS = ["kid", "date", "gid", "gname", "sales", "likes", "price",
                     "tid2", "tid3", "type2", "type3", "sid", "sname"]
CLEAN_SHOP_COLUMNS = ["kid", "date", "sid", "sname", "grade", "ngoods", "sales", "likes"]
CLEAN_CATEGORY_COLUMNS = ["kid", "date", "tid1", "tid2", "tid3", "type2", "type3"]



def _clean_schema(raw: T.StructType, columns, renames=None) -> T.StructType:
    renames = renames or {}
    types = {f.name: f.dataType for f in raw.fields}
    return T.StructType([
        T.StructField(c, T.DateType() if c == "date" else types[renames.get(c, c)]) for c in columns])


CLEAN_SKU = _clean_schema(RAW_SKU, CLEAN_SKU_COLUMNS)
CLEAN_SHOP = _clean_schema(RAW_SHOP, CLEAN_SHOP_COLUMNS)
CLEAN_CATEGORY = _clean_schema(RAW_CATEGORY, CLEAN_CATEGORY_COLUMNS, {"tid1": "type1"})

# Raw table name -> layout.  The table name is also the
# file or directory name under a raw crawl folder.
RAW_TABLES = {
    "sku_snapshot": RAW_SKU,
    "shop_snapshot": RAW_SHOP,
    "category_snapshot": RAW_CATEGORY,
    "sku_export": RAW_EXPORT,
}

# Lifecycle labels: in both snapshots, current only, previous only.
CLASSICAL = "classical"
NEW = "new"
OFFSHELF = "offshelf"
STATUS_LEVELS = [CLASSICAL, NEW, OFFSHELF]

CURRENT = "current"
PREVIOUS = "previous"

# Right-closed shop grade bands: (-1,1], (1,400], ..., (490,500].
GRADE_BREAKS = [-1, 1, 400, 450, 460, 470, 480, 490, 500]


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    """The two compared snapshot dates."""

    previous: dt.date
    current: dt.date

    @classmethod
    def of(cls, previous="2015-07-12", current="2015-07-19") -> "Period":
        return cls(_as_date(previous), _as_date(current))

    def extract_bounds(self, slack_days: int = 6) -> tuple[int, int]:
        """Raw integer date bounds of the extract window.

        The window runs from the previous date to the current date plus
        ``slack_days`` calendar days, both written as ``yyyymmdd`` integers.
        """
        hi = self.current + dt.timedelta(days=slack_days)
        return yyyymmdd(self.previous), yyyymmdd(hi)


def yyyymmdd(day) -> int:
    """A calendar date as the crawler's integer date code."""
    d = _as_date(day)
    return d.year * 10000 + d.month * 100 + d.day


DEFAULT_PERIOD = Period.of()

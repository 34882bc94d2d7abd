"""The spreadsheet export of the catalogue: every field as text.

Numbers may carry thousands separators and blanks around them, a missing
number is written as an empty field, ``NA`` or ``-``, and dates come as
``2015-07-19``, ``2015/7/19`` or ``20150719``.  Parsing uses only built-in
column functions, so it runs inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.schemas import CLEAN_SKU_COLUMNS, RAW_EXPORT
from shelfwatch.sources.raw import validate_layout

NUMERIC = ["kid", "gid", "likes", "sales", "price", "sid", "tid2", "tid3"]
TEXT = ["type2", "gname", "sname", "type3"]

# Accepted date spellings: ISO with dashes, slashes with one- or two-digit
# month and day, and eight digits.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{8}$", "yyyyMMdd"),
]


def read_export_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", header: bool = True) -> DataFrame:
    """Read export CSV files as text with the declared column list.

    Every column is read as a string, so no value is lost to type inference.
    A quote inside a quoted field is written twice, as spreadsheets do.
    Legacy encodings such as GBK need ``spark.sql.legacy.javaCharsets``.
    """
    return (spark.read.schema(RAW_EXPORT).option("header", header).option("encoding", encoding)
            .option("multiLine", True).option("escape", "\"").csv(path))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_number(c: Column) -> Column:
    """Blanks around the value ignored, every ',' removed, read as a whole number, else NULL."""
    return F.regexp_replace(_strip(c), ",", "").try_cast("bigint")


def parse_date(c: Column) -> Column:
    """A real calendar date in one of ``DATE_FORMATS`` (blanks ignored), else NULL."""
    s = _strip(c)
    expr = None
    for pattern, fmt in DATE_FORMATS:
        cond = s.rlike(pattern)
        parsed = F.try_to_date(s, fmt)
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr


def parse_export(text: DataFrame) -> DataFrame:
    """Typed export rows in clean product column order plus ``_bad_date``.

    ``_bad_date`` marks rows whose date cannot be read; they belong in
    quarantine, not in the typed table.
    """
    t = validate_layout(text, RAW_EXPORT, "sku_export")
    cols = {}
    for c in NUMERIC:
        cols[c] = parse_number(F.col(c))
    for c in TEXT:
        cols[c] = F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))
    cols["date"] = parse_date(F.col("date"))
    typed = t.select(*[cols[c].alias(c) for c in CLEAN_SKU_COLUMNS], *[F.col(c).alias(f"_raw_{c}") for c in t.columns])
    return typed.withColumn("_bad_date", F.col("date").isNull())


def split_export(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with a readable date, quarantined rows with their original text)."""
    parsed = parse_export(text)
    typed = parsed.where(~F.col("_bad_date")).select(*CLEAN_SKU_COLUMNS)
    raw_cols = [c for c in parsed.columns if c.startswith("_raw_")]
    quarantine = parsed.where(F.col("_bad_date")).select(*[F.col(c).alias(c[len("_raw_"):]) for c in raw_cols])
    return typed, quarantine

"""Load and data-quality checks over the raw crawl tables.

These run before the reports: what each load delivered per date, repeated
rows and keys, missing values, invalid date codes and rows that fall
outside the compared dates.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import distinct_count, row_count
from shelfwatch.functions.dates import parse_yyyymmdd
from shelfwatch.schemas import Period, yyyymmdd


def date_range_scan(raw_sku: DataFrame, period: Period, slack_days: int = 6) -> DataFrame:
    """Raw rows of the extract window, compared as raw integer codes.

    The bounds are literals, so the condition is pushed into the source scan.
    """
    lo, hi = period.extract_bounds(slack_days)
    return raw_sku.where(F.col("date").between(lo, hi))


def dedupe_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct row, NULL equal to NULL and text compared exactly.

    Copies share their ``kid``.  Rows are dealt by it as they are read, since
    few are copies and gathering all of a file split first would take much memory.
    The given number of parts keeps Spark from merging them into large ones.
    """
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return raw.repartition(parts, "kid").distinct()


def invalid_dates(raw: DataFrame, table: str) -> DataFrame:
    """Rows whose date code is missing or not a real calendar date, with a reason."""
    bad = raw.where(parse_yyyymmdd("date").isNull())
    return bad.select(
        F.lit(table).alias("table"), "*",
        F.when(F.col("date").isNull(), F.lit("missing")).otherwise(F.lit("invalid")).alias("reason"))


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    return quarantined.select("table", "kid", F.col("date").alias("raw_date"), "reason")


def _clean_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", parse_yyyymmdd("date"))


def snapshot_counts(raw_sku: DataFrame, raw_shop: DataFrame) -> DataFrame:
    """Rows per table and clean date; invalid and NULL codes share the NULL date."""
    parts = [_clean_date(r).groupBy("date").agg(row_count().alias("n_rows")).select(F.lit(t).alias("table"), "date", "n_rows")
             for t, r in (("sku", raw_sku), ("shop", raw_shop))]
    return parts[0].unionByName(parts[1]).orderBy("table", F.asc_nulls_last("date"))


def key_audit(raw_sku: DataFrame, raw_shop: DataFrame) -> DataFrame:
    """Rows against distinct keys per table and clean date."""
    parts = []
    for t, r, key in (("sku", raw_sku, "gid"), ("shop", raw_shop, "sid")):
        parts.append(_clean_date(r).groupBy("date").agg(
            row_count().alias("n_rows"), distinct_count(key).alias("n_keys"))
            .select(F.lit(t).alias("table"), "date", "n_rows", "n_keys",
                    (F.col("n_rows") - F.col("n_keys")).alias("n_extra")))
    return parts[0].unionByName(parts[1]).orderBy("table", F.asc_nulls_last("date"))


def snapshot_null_profile(raw_sku: DataFrame) -> DataFrame:
    """Missing values per raw column and clean date, in one pass over the table.

    The per-column NULL counts are aggregated side by side, then unpivoted
    with ``stack``; the data is read once whatever the column count.
    """
    cols = [c for c in raw_sku.columns if c != "date"]
    per_date = _clean_date(raw_sku).groupBy("date").agg(
        row_count().alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols])
    pairs = ", ".join(f"'{c}', _null_{c}" for c in cols)
    return (per_date.selectExpr("date", "n_rows", f"stack({len(cols)}, {pairs}) AS (column_name, n_null)")
            .select("date", "column_name", "n_rows", "n_null")
            .orderBy(F.asc_nulls_last("date"), "column_name"))


def out_of_window_rows(raw_sku: DataFrame, period: Period, slack_days: int = 6) -> DataFrame:
    """Rows per raw date code inside the extract window but on neither compared date."""
    compared = [yyyymmdd(period.previous), yyyymmdd(period.current)]
    rows = date_range_scan(raw_sku, period, slack_days).where(~F.col("date").isin(compared))
    return (rows.groupBy(F.col("date").alias("date_code")).agg(row_count().alias("n_rows"))
            .orderBy("date_code"))


def snapshot_quality_checks(raw_sku: DataFrame, raw_shop: DataFrame, period: Period) -> DataFrame:
    """Rows, keys, repeated rows and missing key and counters for both compared dates.

    Rows with the same ``kid`` are copies, so rows are first folded by it
    with a count, which gives both the repeat count and every NULL count in a
    second aggregation, and long columns such as titles are not read.  Always
    four rows.
    """
    spark = raw_sku.sparkSession
    codes = [yyyymmdd(period.previous), yyyymmdd(period.current)]
    parts = []
    for t, r, key in (("sku", raw_sku, "gid"), ("shop", raw_shop, "sid")):
        distinct_rows = r.where(F.col("date").isin(codes)).groupBy("date", "kid", key, "sales", "likes").agg(row_count().alias("_n"))
        n = F.col("_n")
        parts.append(_clean_date(distinct_rows).groupBy("date").agg(
            F.sum(n).alias("n_rows"),
            distinct_count(key).alias("n_keys"),
            (F.sum(n) - row_count()).alias("n_repeats"),
            F.sum(F.when(F.col(key).isNull(), n).otherwise(0)).alias("n_null_key"),
            F.sum(F.when(F.col("sales").isNull(), n).otherwise(0)).alias("n_null_sales"),
            F.sum(F.when(F.col("likes").isNull(), n).otherwise(0)).alias("n_null_likes"),
        ).withColumn("table", F.lit(t)))
    counts = parts[0].unionByName(parts[1])
    grid = spark.createDataFrame(
        [(i, t, d) for i, (t, d) in enumerate((t, d) for t in ("sku", "shop") for d in (period.previous, period.current))],
        "_pos int, table string, date date")
    metrics = ["n_rows", "n_keys", "n_repeats", "n_null_key", "n_null_sales", "n_null_likes"]
    return (F.broadcast(grid).join(counts, ["table", "date"], "left")
            .select("table", "date", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in metrics], "_pos")
            .orderBy("_pos").drop("_pos"))

"""Product history across dates: relisted products and store moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.schemas import Period
from shelfwatch.sources.tables import CrawlTable


def relisted_products(sku: CrawlTable, period: Period) -> DataFrame:
    """Products new for the period that had rows before the previous date.

    One aggregation per gid over rows up to the current date; the set of
    prior dates is counted from distinct (gid, date) rows, never collected.
    """
    p = F.lit(period.previous).cast("date")
    c = F.lit(period.current).cast("date")
    rows = sku.until(period.current).where(F.col("gid").isNotNull()).select("gid", "date").distinct()
    per = rows.groupBy("gid").agg(
        F.max(F.col("date") == c).alias("_on_c"),
        F.max(F.col("date") == p).alias("_on_p"),
        F.max(F.when(F.col("date") < p, F.col("date"))).alias("last_seen"),
        F.count(F.when(F.col("date") < p, 1)).alias("n_prior_dates"))
    return (per.where(F.col("_on_c") & ~F.col("_on_p") & F.col("last_seen").isNotNull())
            .select("gid", "last_seen", "n_prior_dates"))


def _sid_set(on: F.Column) -> F.Column:
    """Ascending distinct sids of the rows where ``on`` holds, NULL last when present."""
    vals = F.array_sort(F.collect_set(F.when(on, F.col("sid"))))
    has_null = F.max(on & F.col("sid").isNull())
    return F.when(has_null, F.concat(vals, F.array(F.lit(None).cast("long")))).otherwise(vals)


def product_store_moves(sku: CrawlTable, period: Period) -> DataFrame:
    """Products on both dates whose set of seller stores changed.

    Rows are deduplicated to (gid, date, sid) first; each product's store
    set is the handful of stores that list it.
    """
    c = F.lit(period.current).cast("date")
    rows = (sku.on([period.previous, period.current]).where(F.col("gid").isNotNull())
            .select("gid", "date", "sid").distinct())
    on_c = F.col("date") == c
    per = rows.groupBy("gid").agg(
        _sid_set(~on_c).alias("prev_sids"), _sid_set(on_c).alias("cur_sids"),
        F.max(~on_c).alias("_on_p"), F.max(on_c).alias("_on_c"))
    return (per.where(F.col("_on_p") & F.col("_on_c") & (F.col("prev_sids") != F.col("cur_sids")))
            .select("gid", "prev_sids", "cur_sids"))

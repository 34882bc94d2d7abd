"""Week-by-week series over every consecutive pair of weekly snapshots.

Weekly dates are the valid Sundays on which the product crawl has rows.  All
pairs are computed in one plan: every row is tagged with the pair it belongs
to (``_pair``, the current date of that pair) on the current side, or the
pair whose previous date it carries on the previous side, and the
operators group and join on ``_pair`` together with their usual key.  No
loop over dates runs on the driver.  The table of pairs, and every per-week
result joined onto it, has one row per week, so those are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import distinct_count, row_count
from shelfwatch.functions.dates import is_sunday
from shelfwatch.operators.delta import W, weighted_delta
from shelfwatch.operators.keys import join_folded
from shelfwatch.operators.lifecycle import distinct_lifecycle
from shelfwatch.plans.products import SKU_CURRENT_COLUMNS, SKU_DELTAS, gmv, mprice, product_measures
from shelfwatch.schemas import CLASSICAL, CURRENT, NEW, OFFSHELF, PREVIOUS
from shelfwatch.sources.tables import CrawlTable

PAIR = "_pair"


def weekly_pairs(sku_rows: DataFrame) -> DataFrame:
    """(previous, date) for every weekly date except the earliest; previous = date - 7.

    The weeks, a few dozen a year, are read once and become constants of the
    plan, so the many uses of this table don't scan the crawls again.
    """
    weeks = sorted(r["date"] for r in sku_rows.select("date").where(is_sunday("date")).distinct().collect())
    dates = F.array(*[F.lit(day) for day in weeks[1:]]).cast("array<date>")
    return (sku_rows.sparkSession.range(1).select(F.explode(dates).alias("date"))
            .select(F.date_sub("date", 7).alias("previous"), "date"))


def paired_sides(rows: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows tagged with their pair: as the current side and as the previous side."""
    p = F.broadcast(pairs)
    cur = rows.join(p.select(F.col("date").alias(PAIR)), rows["date"] == F.col(PAIR), "inner")
    prev = rows.join(p.select(F.col("previous").alias("_p"), F.col("date").alias(PAIR)),
                     rows["date"] == F.col("_p"), "inner").drop("_p")
    return cur, prev


def _weekly_weighted(sku: CrawlTable) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    rows = sku.all().select(*SKU_CURRENT_COLUMNS)
    pairs = weekly_pairs(rows)
    cur, prev = paired_sides(rows, pairs)
    wd = weighted_delta(cur, prev.select(PAIR, "gid", "sales", "likes"), "gid", SKU_DELTAS, by=[PAIR])
    return wd, cur, prev, pairs


def weekly_trend_series(sku: CrawlTable) -> DataFrame:
    """The marketplace overview for every consecutive weekly pair."""
    wd, cur, prev, pairs = _weekly_weighted(sku)
    m = product_measures()
    per = wd.groupBy(PAIR).agg(
        *[v.alias(k) for k, v in m.items()],
        distinct_count("tid2").alias("nmtype"),
        distinct_count("tid3").alias("nstype"),
        distinct_count("sid").alias("nstore"),
        F.coalesce(F.sum(F.when(F.col("status") == CLASSICAL, F.col(W))), F.lit(0)).cast("long").alias("classical"),
        F.count_if(F.col("status") == NEW).alias("newgoods"),
    )
    gone = (join_folded(prev.select(PAIR, "gid"), cur.select(PAIR, "gid").distinct(), "gid", [PAIR], "left_anti")
            .groupBy(PAIR).agg(row_count().alias("offshelf")))
    # ``per`` and ``gone`` hold at most one row per week, so they are the broadcast sides.
    out = (pairs.join(F.broadcast(per), pairs["date"] == per[PAIR], "left")
           .join(F.broadcast(gone), pairs["date"] == gone[PAIR], "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "previous", pairs["date"], F.coalesce("ngoods", zero).alias("ngoods"), "totdeals", "newdeals",
        mprice().alias("mprice"), gmv().alias("gmv"), "totlikes", "newlikes",
        F.coalesce("nmtype", zero).alias("nmtype"), F.coalesce("nstype", zero).alias("nstype"),
        F.coalesce("nstore", zero).alias("nstore"), F.coalesce("classical", zero).alias("classical"),
        F.coalesce("newgoods", zero).alias("newgoods"), F.coalesce("offshelf", zero).alias("offshelf"),
    ).orderBy("date")


def store_weekly_churn(sku: CrawlTable) -> DataFrame:
    """Retained, new and abandoned stores for every consecutive weekly pair."""
    rows = sku.all().select("date", "sid")
    pairs = weekly_pairs(rows)
    cur, prev = paired_sides(rows, pairs)
    lc = distinct_lifecycle(cur.select(PAIR, "sid"), prev.select(PAIR, "sid"), "sid", by=[PAIR])
    counts = lc.groupBy(PAIR).agg(
        F.count_if((F.col("side") == CURRENT) & (F.col("status") == CLASSICAL)).alias("classical"),
        F.count_if((F.col("side") == CURRENT) & (F.col("status") == NEW)).alias("new"),
        F.count_if((F.col("side") == PREVIOUS) & (F.col("status") == OFFSHELF)).alias("offshelf"))
    out = pairs.join(F.broadcast(counts), pairs["date"] == counts[PAIR], "left")
    zero = F.lit(0).cast("long")
    return out.select("previous", "date", *[F.coalesce(c, zero).alias(c) for c in ("classical", "new", "offshelf")]
                      ).orderBy("date")


def category_weekly_gmv(sku: CrawlTable) -> DataFrame:
    """New deals and GMV per middle category for every consecutive weekly pair."""
    wd, _, _, _ = _weekly_weighted(sku)
    m = product_measures()
    per = wd.groupBy(PAIR, "tid2").agg(m["ngoods"].alias("ngoods"), m["newdeals"].alias("newdeals"),
                                        m["_gmv_cents"].alias("_gmv_cents"))
    return (per.select(F.col(PAIR).alias("date"), "tid2", "ngoods", "newdeals", gmv().alias("gmv"))
            .orderBy("date", F.asc_nulls_last("tid2")))


def listing_survival_cohorts(sku: CrawlTable) -> DataFrame:
    """Products by first weekly listing date and how many are listed on each later week.

    Each product's weekly dates are at most the number of weeks, so they are
    gathered per gid in one aggregation and exploded into (cohort, week)
    counts.  The (cohort, week) grid comes from the small week table.
    """
    rows = sku.all().select("gid", "date").where(is_sunday("date"))
    weeks = rows.select("date").distinct()
    listed = rows.where(F.col("gid").isNotNull()).distinct()
    per_gid = listed.groupBy("gid").agg(F.min("date").alias("cohort"), F.collect_list("date").alias("_weeks"))
    sizes = per_gid.groupBy("cohort").agg(row_count().alias("n_cohort"))
    present = (per_gid.select("cohort", F.explode("_weeks").alias("week"))
               .groupBy("cohort", "week").agg(row_count().alias("n_listed")))
    w = F.broadcast(weeks.select(F.col("date").alias("week")))
    grid = sizes.join(w, F.col("week") >= F.col("cohort"), "inner")
    return (grid.join(present, ["cohort", "week"], "left")
            .select("cohort", "week", "n_cohort", F.coalesce("n_listed", F.lit(0)).cast("long").alias("n_listed"))
            .orderBy("cohort", "week"))

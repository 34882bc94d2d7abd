"""Store reports: stores are the distinct ``sid`` values among product rows.

Per-store metrics aggregate the weighted product delta by ``sid``; Spark's
partial aggregation folds even the largest store to one row per map task
before the shuffle.  Whole-table values come from a one-row global
aggregate attached by broadcast, never from an unpartitioned window over
the per-store table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import distinct_count, ratio, row_count, strict_sum
from shelfwatch.operators.delta import W
from shelfwatch.operators.keys import null_safe_match, prefixed
from shelfwatch.operators.lifecycle import distinct_lifecycle
from shelfwatch.operators.ranking import top_k
from shelfwatch.operators.summary import IS_TOTAL, attach_totals, frequency_table, summary_with_total, with_whole
from shelfwatch.plans.products import gmv, mprice, product_measures, weighted_sku_delta
from shelfwatch.schemas import CLASSICAL, CURRENT, NEW, PREVIOUS, STATUS_LEVELS, Period
from shelfwatch.sources.tables import CrawlTable

STORE_METRIC_COLUMNS = ["sid", "date", "ngoods", "goodsratio", "totdeals", "newdeals", "meannewdeals",
                        "dealratio", "mprice", "gmv", "meangmv", "gmvratio", "totlikes", "newlikes",
                        "meannewlikes"]


def store_lifecycle(sku: CrawlTable, period: Period) -> DataFrame:
    """Stores of both snapshots, labelled by whether their sid sells on the other date."""
    cur = sku.at(period.current).select("sid")
    prev = sku.at(period.previous).select("sid")
    return distinct_lifecycle(cur, prev, "sid").select("side", "sid", "status")


def store_metrics_cents(sku: CrawlTable, period: Period, wd: DataFrame | None = None) -> DataFrame:
    """Per-store metrics plus ``gmv_cents``, the exact GMV used by later sums."""
    wd = weighted_sku_delta(sku, period) if wd is None else wd
    m = product_measures()
    per_store = wd.groupBy("sid").agg(*[v.alias(k) for k, v in m.items()])
    totals = per_store.agg(*[strict_sum(c).alias(f"whole_{c.lstrip('_')}") for c in ("ngoods", "newdeals", "_gmv_cents")])
    s = attach_totals(per_store, totals)
    g = gmv()
    whole_gmv = F.col("whole_gmv_cents").cast("double") / F.lit(100.0)
    return s.select(
        "sid", F.lit(period.current).cast("date").alias("date"), "ngoods",
        ratio("ngoods", "whole_ngoods").alias("goodsratio"),
        "totdeals", "newdeals", ratio("newdeals", "ngoods").alias("meannewdeals"),
        ratio("newdeals", "whole_newdeals").alias("dealratio"),
        mprice().alias("mprice"), g.alias("gmv"), ratio(g, "ngoods").alias("meangmv"),
        ratio(g, whole_gmv).alias("gmvratio"),
        "totlikes", "newlikes", ratio("newlikes", "ngoods").alias("meannewlikes"),
        F.col("_gmv_cents").alias("gmv_cents"),
    )


def store_metrics(sku: CrawlTable, period: Period) -> DataFrame:
    """One row per current store: counts, sums, means and shares."""
    return store_metrics_cents(sku, period).select(*STORE_METRIC_COLUMNS)


def store_by_status(sku: CrawlTable, period: Period, metrics: DataFrame | None = None, stores: DataFrame | None = None) -> DataFrame:
    """Store metrics per store status, with shares, plus a total row.

    ``metrics`` may be a saved ``store_metrics_cents`` table for the period;
    it is computed when omitted, and so is ``stores``, a saved
    :func:`store_lifecycle`.  Both sides of the status join hold one row
    per store.
    """
    sm = metrics if metrics is not None else store_metrics_cents(sku, period)
    if "gmv_cents" not in sm.columns:
        raise ValueError("saved store metrics need the exact column gmv_cents")
    stores = store_lifecycle(sku, period) if stores is None else stores
    status = stores.where(F.col("side") == CURRENT).select("sid", "status")
    st = prefixed(status, ["sid"], "_s_")
    rows = sm.join(st, null_safe_match(sm, st, ["sid"], "_s_"), "left")
    measures = {
        "nstore": row_count(),
        "ngoods": F.sum("ngoods"),
        "totdeals": strict_sum("totdeals"),
        "newdeals": strict_sum("newdeals"),
        "_gmv_cents": strict_sum("gmv_cents"),
        "totlikes": strict_sum("totlikes"),
        "newlikes": strict_sum("newlikes"),
        "_mean_newdeals": ratio(strict_sum("newdeals"), row_count()),
        "_mean_gmv": ratio(strict_sum("gmv_cents"), row_count()) / F.lit(100.0),
        "_mean_newlikes": ratio(strict_sum("newlikes"), row_count()),
    }
    total_only = {
        "_mean_newdeals": ratio(F.sum("newdeals"), F.count("newdeals")),
        "_mean_gmv": ratio(F.sum("gmv_cents"), F.count("gmv_cents")) / F.lit(100.0),
        "_mean_newlikes": ratio(F.sum("newlikes"), F.count("newlikes")),
    }
    s = summary_with_total(rows, "status", measures, total_only)
    s = with_whole(s, ["nstore", "ngoods", "newdeals", "_gmv_cents"])
    g = F.col("_gmv_cents").cast("double") / F.lit(100.0)
    whole_gmv = F.col("whole__gmv_cents").cast("double") / F.lit(100.0)
    return s.select(
        "status", F.lit(period.current).cast("date").alias("date"), "nstore",
        ratio("nstore", "whole_nstore").alias("storeratio"), "ngoods",
        ratio("ngoods", "whole_ngoods").alias("goodsratio"), "totdeals", "newdeals",
        F.col("_mean_newdeals").alias("meanndpstore"), ratio("newdeals", "whole_newdeals").alias("dealratio"),
        g.alias("gmv"), F.col("_mean_gmv").alias("meangmv"), ratio(g, whole_gmv).alias("gmvratio"),
        "totlikes", "newlikes", F.col("_mean_newlikes").alias("meannewlikes"), IS_TOTAL,
    ).orderBy(IS_TOTAL, F.asc_nulls_last("status"))


def store_new_distribution(sku: CrawlTable, period: Period, stores: DataFrame | None = None) -> DataFrame:
    """Current stores per store status; always three rows."""
    side = (store_lifecycle(sku, period) if stores is None else stores).where(F.col("side") == CURRENT)
    return frequency_table(side, "status", STATUS_LEVELS)


def store_abandoned_distribution(sku: CrawlTable, period: Period, stores: DataFrame | None = None) -> DataFrame:
    """Previous stores per store status; always three rows."""
    side = (store_lifecycle(sku, period) if stores is None else stores).where(F.col("side") == PREVIOUS)
    return frequency_table(side, "status", STATUS_LEVELS)


def store_top_gmv(sku: CrawlTable, period: Period, k: int = 10) -> DataFrame:
    """The k stores with the largest GMV, with all their metrics."""
    return top_k(store_metrics(sku, period), [F.desc_nulls_last("gmv"), F.asc_nulls_last("sid")], k)


def category_breadth(sku: CrawlTable, period: Period) -> DataFrame:
    """Distinct middle and small categories per current store."""
    wd = weighted_sku_delta(sku, period)
    return wd.groupBy("sid").agg(distinct_count("tid2").alias("nmtype"), distinct_count("tid3").alias("nstype"))


def status_crosstab(sku: CrawlTable, period: Period) -> DataFrame:
    """Delta rows by product status and by their store's status; always four rows.

    The weighted delta is folded to (sid, status) before the join with the
    one-row-per-store status table, so the largest store costs a few rows.
    """
    wd = weighted_sku_delta(sku, period)
    per_store = wd.groupBy("sid", "status").agg(F.sum(W).alias("n"))
    status = store_lifecycle(sku, period).where(F.col("side") == CURRENT).select("sid", F.col("status").alias("store_status"))
    st = prefixed(status, ["sid"], "_s_")
    joined = per_store.join(st, null_safe_match(per_store, st, ["sid"], "_s_"), "left")
    counts = joined.groupBy(F.col("status").alias("product_status"), "store_status").agg(F.sum("n").alias("n"))
    spark = sku.frame.sparkSession
    grid = spark.createDataFrame(
        [(i, p, s) for i, (p, s) in enumerate([(a, b) for a in (CLASSICAL, NEW) for b in (CLASSICAL, NEW)])],
        "_pos int, product_status string, store_status string")
    return (F.broadcast(grid).join(counts, ["product_status", "store_status"], "left")
            .select("product_status", "store_status", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "_pos")
            .orderBy("_pos").drop("_pos"))




# Store size bands by listing count, right-closed: (0,1], (1,5], (5,20],
# (20,100], (100,500] and (500,inf).
STORE_SIZE_BREAKS = [0, 1, 5, 20, 100, 500]


def store_size_labels(breaks=STORE_SIZE_BREAKS) -> list[str]:
    return [f"({lo},{hi}]" for lo, hi in zip(breaks, breaks[1:])] + [f"({breaks[-1]},inf)"]


def store_size_band(n: Column | str, breaks=STORE_SIZE_BREAKS) -> Column:
    """Right-closed band label of a listing count."""
    x = F.col(n) if isinstance(n, str) else n
    labels = store_size_labels(breaks)
    expr = F.when(x > breaks[-1], labels[-1])
    for lo, hi, label in zip(breaks, breaks[1:], labels):
        expr = expr.when((x > lo) & (x <= hi), label)
    return expr


def store_size_churn(sku: CrawlTable, period: Period, breaks=STORE_SIZE_BREAKS) -> DataFrame:
    """Retained, abandoned and new stores per store-size band, to see where churn concentrates.

    Stores of the previous date are banded by their previous listings and
    split into retained and abandoned (``abandon_rate`` is the abandoned
    share of the band); new stores are banded by their current listings.
    Listings are counted per store on each date with partial aggregation,
    so the full outer join meets one row per store and date, and every band
    is listed from the fixed band list.
    """
    cur = sku.at(period.current).groupBy("sid").agg(row_count().alias("_n_cur"))
    prev = sku.at(period.previous).groupBy("sid").agg(row_count().alias("_n_prev"))
    p = prefixed(prev, ["sid"], "_p_")
    j = cur.join(p, null_safe_match(cur, p, ["sid"], "_p_"), "full_outer")
    seen_cur, seen_prev = F.col("_n_cur").isNotNull(), F.col("_n_prev").isNotNull()
    band = F.when(seen_prev, store_size_band("_n_prev", breaks)).otherwise(store_size_band("_n_cur", breaks))
    counts = j.groupBy(band.alias("band")).agg(
        F.count_if(seen_prev & seen_cur).alias("retained"),
        F.count_if(seen_prev & ~seen_cur).alias("abandoned"),
        F.count_if(~seen_prev).alias("new"))
    spark = sku.frame.sparkSession
    levels = spark.createDataFrame(list(enumerate(store_size_labels(breaks))), "_pos int, band string")
    zero = F.lit(0).cast("long")
    # At most one count row per band, so the broadcast side is bounded by the band list.
    out = levels.join(F.broadcast(counts), "band", "left").select(
        "_pos", "band", *[F.coalesce(F.col(c), zero).alias(c) for c in ("retained", "abandoned", "new")])
    return (out.select("band", "retained", "abandoned",
                       ratio("abandoned", F.col("retained") + F.col("abandoned")).alias("abandon_rate"),
                       "new", "_pos")
            .orderBy("_pos").drop("_pos"))

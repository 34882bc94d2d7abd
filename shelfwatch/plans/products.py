"""Product reports: the period delta, marketplace overview, status and top-k.

All reports take a product ``CrawlTable`` and a ``Period``.  Aggregating
reports read the weighted delta (one row per current product row, see
``shelfwatch.operators.delta``), so they never enumerate pairs of repeated
keys; the row-level delta table and the top-k lists produce exactly the
rows they report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import distinct_count, ratio, row_count, strict_sum
from shelfwatch.operators.delta import W, pair_join, weighted_delta
from shelfwatch.operators.keys import join_folded, null_safe_match, prefixed, with_keys_of
from shelfwatch.operators.lifecycle import label_current, label_previous
from shelfwatch.operators.ranking import candidates_per_key, top_k, top_k_per_group
from shelfwatch.operators.summary import IS_TOTAL, summary_with_total, with_whole
from shelfwatch.schemas import CLASSICAL, CURRENT, NEW, OFFSHELF, PREVIOUS, Period
from shelfwatch.sources.tables import CrawlTable

SKU_DELTAS = {"sales": "newsales", "likes": "newlikes"}
SKU_CURRENT_COLUMNS = ["date", "gid", "sales", "likes", "price", "tid2", "tid3", "sid"]
SKU_CARRY = ["sales", "likes", "price"]
TOP_K = 10


def _day(period_day) -> Column:
    return F.lit(period_day).cast("date")


# -- derived tables ---------------------------------------------------------

def sku_lifecycle(sku: CrawlTable, period: Period) -> DataFrame:
    """Rows of both product snapshots labelled by whether their gid is on the other date."""
    cols = ["kid", "date", "gid"]
    cur = sku.at(period.current).select(*cols)
    prev = sku.at(period.previous).select(*cols)
    c = label_current(cur, prev, "gid").select(F.lit(CURRENT).alias("side"), *cols, "status")
    p = label_previous(prev, cur, "gid").select(F.lit(PREVIOUS).alias("side"), *cols, "status")
    return c.unionByName(p)


def sku_delta(sku: CrawlTable, period: Period) -> DataFrame:
    """Current product rows with status, previous counters and period changes.

    Each current row pairs with every previous row of its gid (NULL matching
    NULL); new rows get a zero baseline, so their whole cumulative count
    counts as this period's.
    """
    cur = sku.at(period.current).select(*SKU_CURRENT_COLUMNS)
    prev = sku.at(period.previous).select("gid", *SKU_CARRY)
    return pair_join(cur, prev, "gid", SKU_CARRY, SKU_DELTAS)


def weighted_sku_delta(sku: CrawlTable, period: Period) -> DataFrame:
    """``sku_delta`` folded to one row per current row (``_w`` delta rows each)."""
    cur = sku.at(period.current).select(*SKU_CURRENT_COLUMNS)
    prev = sku.at(period.previous).select("gid", "sales", "likes")
    return weighted_delta(cur, prev, "gid", SKU_DELTAS)


# -- measures over weighted delta rows ---------------------------------------

def product_measures() -> dict[str, Column]:
    """Aggregates over weighted delta rows equal to those over the delta rows."""
    w = F.col(W)
    price = F.col("price")
    return {
        "ngoods": F.coalesce(F.sum(w), F.lit(0)).cast("long"),
        "totdeals": strict_sum(F.col("sales") * w),
        "newdeals": strict_sum("newsales"),
        "_price_sum": F.sum(price * w),
        "_price_n": F.sum(F.when(price.isNotNull(), w)),
        "_gmv_cents": strict_sum(gmv_cents()),
        "totlikes": strict_sum(F.col("likes") * w),
        "newlikes": strict_sum("newlikes"),
    }


def gmv_cents() -> Column:
    """New deals times price, as a decimal: sums over many rows outgrow 64 bits."""
    return (F.col("newsales").cast("decimal(20,0)") * F.col("price").cast("decimal(18,0)")).cast("decimal(38,0)")


def mprice() -> Column:
    """Mean of the non-NULL prices, in currency units."""
    return ratio("_price_sum", "_price_n") / F.lit(100.0)


def gmv() -> Column:
    """Exact GMV in cents, divided by 100 last."""
    return F.col("_gmv_cents").cast("double") / F.lit(100.0)


# -- reports -----------------------------------------------------------------

def sku_overview(sku: CrawlTable, period: Period, wd: DataFrame | None = None) -> DataFrame:
    """One-row marketplace summary of the period.

    ``wd`` is the period's ``weighted_sku_delta`` when it is already saved;
    otherwise it is computed here.  The same holds for the other reports
    that take it.
    """
    wd = weighted_sku_delta(sku, period) if wd is None else wd
    m = product_measures()
    summary = wd.agg(
        *[v.alias(k) for k, v in m.items()],
        distinct_count("tid2").alias("nmtype"),
        distinct_count("tid3").alias("nstype"),
        distinct_count("sid").alias("nstore"),
        F.coalesce(F.sum(F.when(F.col("status") == CLASSICAL, F.col(W))), F.lit(0)).cast("long").alias("classical"),
        F.count_if(F.col("status") == NEW).alias("newgoods"),
    )
    gone = sku_offshelf_count(sku, period)
    return summary.crossJoin(gone).select(
        _day(period.current).alias("date"), "ngoods", "totdeals", "newdeals",
        mprice().alias("mprice"), gmv().alias("gmv"), "totlikes", "newlikes",
        "nmtype", "nstype", "nstore", "classical", "newgoods", "offshelf")


def sku_offshelf_count(sku: CrawlTable, period: Period) -> DataFrame:
    """One row: previous product rows whose gid is absent from the current snapshot."""
    cur = sku.at(period.current).select("gid").distinct()
    gone = join_folded(sku.at(period.previous).select("gid"), cur, "gid", how="left_anti")
    return gone.agg(row_count().alias("offshelf"))


def sku_offshelf_summary(sku: CrawlTable, period: Period) -> DataFrame:
    """Off-shelf products of the previous snapshot and their share of it."""
    lc = sku_lifecycle(sku, period).where(F.col("side") == PREVIOUS)
    return lc.agg(row_count().alias("n_prev"),
                  F.count_if(F.col("status") == OFFSHELF).alias("offshelf")).select(
        _day(period.previous).alias("date"), "n_prev", "offshelf",
        ratio("offshelf", "n_prev").alias("offshelf_ratio"))


def _product_summary(wd: DataFrame, key: str, period: Period) -> DataFrame:
    m = product_measures()
    m["nstore"] = distinct_count("sid")
    s = summary_with_total(wd, key, m)
    s = with_whole(s, ["ngoods", "newdeals", "_gmv_cents"])
    g = gmv()
    whole_gmv = F.col("whole__gmv_cents").cast("double") / F.lit(100.0)
    return s.select(
        key, _day(period.current).alias("date"), "ngoods",
        ratio("ngoods", "whole_ngoods").alias("goodsratio"),
        "totdeals", "newdeals", ratio("newdeals", "whole_newdeals").alias("dealratio"),
        mprice().alias("mprice"), g.alias("gmv"), ratio(g, whole_gmv).alias("gmvratio"),
        "totlikes", "newlikes", "nstore", IS_TOTAL)


def sku_by_status(sku: CrawlTable, period: Period, wd: DataFrame | None = None) -> DataFrame:
    """Product metrics per status with shares of the whole, plus a total row."""
    out = _product_summary(weighted_sku_delta(sku, period) if wd is None else wd, "status", period)
    return out.orderBy(IS_TOTAL, F.asc_nulls_last("status"))


def sku_by_category(sku: CrawlTable, period: Period, wd: DataFrame | None = None) -> DataFrame:
    """Product metrics per middle category, a total row and the category label.

    A tid2 with several labels among current rows repeats its row, one per
    label; the total row's label is NULL.
    """
    s = _product_summary(weighted_sku_delta(sku, period) if wd is None else wd, "tid2", period)
    labels = prefixed(sku.at(period.current).select("tid2", "type2").distinct(), ["tid2", "type2"], "_l_")
    cond = null_safe_match(s, labels, ["tid2"], "_l_") & ~s[IS_TOTAL]
    out = s.join(labels, cond, "left")
    cols = [c for c in s.columns if c != IS_TOTAL]
    return (out.select(*[s[c] for c in cols], F.col("_l_type2").alias("type2"), s[IS_TOTAL])
            .orderBy(IS_TOTAL, F.asc_nulls_last("tid2"), F.asc_nulls_last("type2")))


def sku_by_large_category(sku: CrawlTable, category: CrawlTable, period: Period) -> DataFrame:
    """Product metrics per large category label from the category tree, plus a total.

    A product row counts under every distinct large label of its small
    category on the current date (none: NULL); the total counts each row
    once.
    """
    wd = weighted_sku_delta(sku, period)
    tree = (category.at(period.current).where(F.col("tid3").isNotNull())
            .select("tid3", "tid1").distinct())
    tree = prefixed(tree, ["tid3"], "_t_")
    labelled = wd.join(tree, wd["tid3"] == tree["_t_tid3"], "left")
    m = product_measures()
    m["nstore"] = distinct_count("sid")
    aggs = [v.alias(k) for k, v in m.items()]
    groups = labelled.groupBy("tid1").agg(*aggs).withColumn(IS_TOTAL, F.lit(False))
    total = (wd.agg(*aggs).where(F.col("ngoods") > 0)
             .select(F.lit(None).cast("string").alias("tid1"), "*").withColumn(IS_TOTAL, F.lit(True)))
    s = with_whole(groups.unionByName(total), ["ngoods", "newdeals", "_gmv_cents"])
    g = gmv()
    whole_gmv = F.col("whole__gmv_cents").cast("double") / F.lit(100.0)
    return s.select(
        "tid1", _day(period.current).alias("date"), "ngoods",
        ratio("ngoods", "whole_ngoods").alias("goodsratio"),
        "totdeals", "newdeals", ratio("newdeals", "whole_newdeals").alias("dealratio"),
        mprice().alias("mprice"), g.alias("gmv"), ratio(g, whole_gmv).alias("gmvratio"),
        "totlikes", "newlikes", "nstore", IS_TOTAL,
    ).orderBy(IS_TOTAL, F.asc_nulls_last("tid1"))


# -- top-k -------------------------------------------------------------------

def deal_order() -> list[Column]:
    """Most new deals first; ties by gid, then price and new likes, ascending."""
    return [F.desc_nulls_last("newsales"), F.asc_nulls_last("gid"),
            F.asc_nulls_last("price"), F.asc_nulls_last("newlikes")]


def top_delta_candidates(sku: CrawlTable, period: Period, k: int = TOP_K) -> DataFrame:
    """Delta rows that can reach any top-k in ``deal_order``.

    For a current row with known sales, its delta rows rank by previous
    sales ascending, then previous likes descending; with unknown sales, by
    previous likes descending only.  Keeping the first k previous rows of
    each gid under both orders, and joining each current row to the set for
    its case, yields every row of every top-k without pairing all repeated
    keys.  The second order is applied only to the gids that have a current
    row with unknown sales.
    """
    cur = sku.at(period.current).select(*SKU_CURRENT_COLUMNS)
    prev = sku.at(period.previous).select("gid", *SKU_CARRY)
    by_sales = candidates_per_key(prev, "gid", [F.asc_nulls_last("sales"), F.desc_nulls_last("likes")], k)
    known = pair_join(cur.where(F.col("sales").isNotNull()), by_sales, "gid", SKU_CARRY, SKU_DELTAS)
    without_sales = cur.where(F.col("sales").isNull())
    by_likes = candidates_per_key(with_keys_of(prev, without_sales, "gid"), "gid", [F.desc_nulls_last("likes")], k)
    unknown = pair_join(without_sales, by_likes, "gid", SKU_CARRY, SKU_DELTAS)
    return known.unionByName(unknown)


TOP_COLUMNS = ["date", "gid", "newsales", "price", "newlikes", "status"]


def _with_names(top: DataFrame, sku: CrawlTable, period: Period) -> DataFrame:
    """Add product, category and store names from every current row of the gid.

    ``top`` holds at most k rows, so it is broadcast.  Every chosen row
    comes from the current snapshot, so its gid always finds a row there and
    an inner join loses nothing.
    """
    names = sku.at(period.current).select("gid", "gname", "type2", "type3", "sname")
    t = prefixed(top.select(*TOP_COLUMNS), ["gid"], "_t_")
    joined = names.join(F.broadcast(t), null_safe_match(names, t, ["gid"], "_t_"), "inner")
    return joined.select(
        "date", F.col("_t_gid").alias("gid"), "newsales", "price", "newlikes", "status",
        "gname", "type2", "type3", "sname").orderBy(*deal_order())


def rows_of(top: DataFrame, sku: CrawlTable, period: Period) -> DataFrame:
    """The current rows of the few products in ``top``, from which several reports can take names."""
    rows = sku.at(period.current)
    t = prefixed(top.select("gid").distinct(), ["gid"], "_t_")
    return rows.join(F.broadcast(t), null_safe_match(rows, t, ["gid"], "_t_"), "left_semi")


def top_deals_by_status(sku: CrawlTable, period: Period, k: int = TOP_K) -> DataFrame:
    """The first k delta rows of every status; the first k of all rows are among them."""
    return top_k_per_group(top_delta_candidates(sku, period, k), "status", deal_order(), k)


def sku_top_deals(sku: CrawlTable, period: Period, k: int = TOP_K, status: str | None = None, ranked: DataFrame | None = None) -> DataFrame:
    """The k delta rows with the most new deals (optionally of one status), with names.

    ``ranked`` is a saved :func:`top_deals_by_status`, where several reports share it.
    """
    rows = top_delta_candidates(sku, period, k) if ranked is None else ranked
    if status is not None:
        rows = rows.where(F.col("status") == status)
    return _with_names(top_k(rows, deal_order(), k), sku, period)


def sku_top_classical(sku: CrawlTable, period: Period, k: int = TOP_K, ranked: DataFrame | None = None) -> DataFrame:
    return sku_top_deals(sku, period, k, CLASSICAL, ranked)


def sku_top_new(sku: CrawlTable, period: Period, k: int = TOP_K, ranked: DataFrame | None = None) -> DataFrame:
    return sku_top_deals(sku, period, k, NEW, ranked)


def sku_top_deals_per_status(sku: CrawlTable, period: Period, k: int = TOP_K) -> DataFrame:
    """The first k delta rows of every status, ranked, in one pass."""
    return top_deals_by_status(sku, period, k).select("status", "rank", "date", "gid", "newsales", "price", "newlikes")


def category_top_deals(sku: CrawlTable, period: Period, k: int = TOP_K) -> DataFrame:
    """The first k delta rows of every middle category, ranked."""
    ranked = top_k_per_group(top_delta_candidates(sku, period, k), "tid2", deal_order(), k)
    return ranked.select("tid2", "rank", "gid", "newsales", "price", "newlikes", "status")

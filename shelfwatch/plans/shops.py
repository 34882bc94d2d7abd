"""Graded-shop reports over the shop crawl, keyed by ``sid``.

Aggregating reports use the weighted shop delta; the row-level delta and
the top-k lists build exactly the delta rows they return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import ratio, row_count, strict_sum
from shelfwatch.functions.bands import GRADE_BAND_LABELS, grade_band
from shelfwatch.operators.delta import W, pair_join, weighted_delta
from shelfwatch.operators.keys import null_safe_match, prefixed, with_keys_of
from shelfwatch.operators.lifecycle import lifecycle
from shelfwatch.operators.ranking import candidates_per_key, top_k, top_k_per_group
from shelfwatch.operators.summary import IS_TOTAL, frequency_table, summary_with_total, with_whole
from shelfwatch.schemas import CLASSICAL, NEW, PREVIOUS, STATUS_LEVELS, Period
from shelfwatch.sources.tables import CrawlTable

SHOP_DELTAS = {"ngoods": "newgoods", "sales": "newsales", "likes": "newlikes"}
SHOP_CURRENT_COLUMNS = ["kid", "date", "sid", "sname", "grade", "ngoods", "sales", "likes"]
SHOP_CARRY = ["ngoods", "sales", "likes"]
TOP_K = 10


def shop_lifecycle(shop: CrawlTable, period: Period) -> DataFrame:
    """Rows of both shop snapshots labelled by whether their sid is on the other date."""
    cur = shop.at(period.current)
    prev = shop.at(period.previous)
    return lifecycle(cur, prev, "sid", ["kid", "sid"])


def shop_delta(shop: CrawlTable, period: Period) -> DataFrame:
    """Current shop rows with status, previous counters and period changes."""
    cur = shop.at(period.current).select(*SHOP_CURRENT_COLUMNS)
    prev = shop.at(period.previous).select("sid", *SHOP_CARRY)
    return pair_join(cur, prev, "sid", SHOP_CARRY, SHOP_DELTAS)


def weighted_shop_delta(shop: CrawlTable, period: Period) -> DataFrame:
    cur = shop.at(period.current).select(*SHOP_CURRENT_COLUMNS)
    prev = shop.at(period.previous).select("sid", *SHOP_CARRY)
    return weighted_delta(cur, prev, "sid", SHOP_DELTAS)


def _mean_of_rows(total: Column, count: Column) -> Column:
    return ratio(F.sum(total), F.sum(count))


def shop_summary(wd: DataFrame, key: str, period: Period) -> DataFrame:
    """Shop metrics per ``key`` with shares and a total row.

    Group means divide strict sums by the group's delta rows; the total
    row's means average the non-NULL delta-row values instead.
    """
    w = F.col(W)
    ngoods = F.col("ngoods")
    measures = {
        "nstore": F.sum(w),
        "totgoods": strict_sum(ngoods * w),
        "newgoods": strict_sum("newgoods"),
        "totdeals": strict_sum(F.col("sales") * w),
        "newdeals": strict_sum("newsales"),
        "totlikes": strict_sum(F.col("likes") * w),
        "newlikes": strict_sum("newlikes"),
        "_m_totgoods": ratio(strict_sum(ngoods * w), F.sum(w)),
        "_m_newgoods": ratio(strict_sum("newgoods"), F.sum(w)),
        "_m_newdeals": ratio(strict_sum("newsales"), F.sum(w)),
        "_m_newlikes": ratio(strict_sum("newlikes"), F.sum(w)),
    }
    total_only = {
        "_m_totgoods": ratio(F.sum(ngoods * w), F.sum(F.when(ngoods.isNotNull(), w))),
        "_m_newgoods": _mean_of_rows(F.col("newgoods_nn_sum"), F.col("newgoods_nn")),
        "_m_newdeals": _mean_of_rows(F.col("newsales_nn_sum"), F.col("newsales_nn")),
        "_m_newlikes": _mean_of_rows(F.col("newlikes_nn_sum"), F.col("newlikes_nn")),
    }
    s = summary_with_total(wd, key, measures, total_only)
    s = with_whole(s, ["nstore", "totgoods", "newgoods", "newdeals", "newlikes"])
    return s.select(
        key, F.lit(period.current).cast("date").alias("date"), "nstore",
        ratio("nstore", "whole_nstore").alias("nstoreratio"),
        "totgoods", F.col("_m_totgoods").alias("mtotgoods"), ratio("totgoods", "whole_totgoods").alias("totgoodsratio"),
        "newgoods", F.col("_m_newgoods").alias("mnewgoods"), ratio("newgoods", "whole_newgoods").alias("newgoodsratio"),
        "totdeals", "newdeals", F.col("_m_newdeals").alias("meandeals"), ratio("newdeals", "whole_newdeals").alias("dealratio"),
        "totlikes", "newlikes", F.col("_m_newlikes").alias("meanlikes"), ratio("newlikes", "whole_newlikes").alias("likeratio"),
        IS_TOTAL,
    ).orderBy(IS_TOTAL, F.asc_nulls_last(key))


def shop_by_status(shop: CrawlTable, period: Period, wd: DataFrame | None = None) -> DataFrame:
    return shop_summary(weighted_shop_delta(shop, period) if wd is None else wd, "status", period)


def shop_by_grade(shop: CrawlTable, period: Period, wd: DataFrame | None = None) -> DataFrame:
    return shop_summary(weighted_shop_delta(shop, period) if wd is None else wd, "grade", period)


def shop_by_grade_band(shop: CrawlTable, period: Period) -> DataFrame:
    wd = weighted_shop_delta(shop, period).withColumn("band", grade_band("grade"))
    return shop_summary(wd, "band", period)


def shop_new_distribution(shop: CrawlTable, period: Period, wd: DataFrame | None = None) -> DataFrame:
    """Shop delta rows per status (repeated previous keys count each time)."""
    wd = weighted_shop_delta(shop, period) if wd is None else wd
    return frequency_table(wd, "status", STATUS_LEVELS, count=F.sum(W))


def shop_abandoned_distribution(shop: CrawlTable, period: Period) -> DataFrame:
    side = shop_lifecycle(shop, period).where(F.col("side") == PREVIOUS)
    return frequency_table(side, "status", STATUS_LEVELS)


def grade_profile(shop: CrawlTable, period: Period) -> DataFrame:
    """Shop delta rows per exact grade, with the overall grade range on every row."""
    wd = weighted_shop_delta(shop, period)
    per_grade = wd.groupBy("grade").agg(F.sum(W).alias("n"))
    # One row per distinct grade value: a small domain, so a global window is cheap.
    everything = Window.partitionBy()
    return per_grade.select(
        "grade", F.col("n").cast("long").alias("n"),
        F.min("grade").over(everything).alias("min_grade"),
        F.max("grade").over(everything).alias("max_grade"),
    ).orderBy(F.asc_nulls_last("grade"))


def grade_histogram(shop: CrawlTable, period: Period) -> DataFrame:
    """Shop delta rows per right-closed grade band; all eight bands listed."""
    wd = weighted_shop_delta(shop, period).withColumn("band", grade_band("grade"))
    return frequency_table(wd.where(F.col("band").isNotNull()), "band", GRADE_BAND_LABELS,
                           count=F.sum(W), name="n")


def shop_grade_transitions(shop: CrawlTable, period: Period) -> DataFrame:
    """Retained shop delta rows per (previous grade, current grade).

    Both snapshots are first counted per (sid, grade); pairing those counts
    costs the product of distinct grades per shop, not of rows.
    """
    cur = shop.at(period.current).groupBy("sid", "grade").agg(row_count().alias("_nc"))
    prev = shop.at(period.previous).groupBy("sid", F.col("grade").alias("prev_grade")).agg(row_count().alias("_np"))
    p = prefixed(prev, ["sid"], "_p_")
    pairs = cur.join(p, null_safe_match(cur, p, ["sid"], "_p_"), "inner")
    return (pairs.groupBy("prev_grade", "grade").agg(F.sum(F.col("_nc") * F.col("_np")).alias("n"))
            .orderBy(F.asc_nulls_last("prev_grade"), F.asc_nulls_last("grade")))


# -- top-k -------------------------------------------------------------------

def sales_order() -> list[Column]:
    return [F.desc_nulls_last("newsales"), F.asc_nulls_last("sid"), F.asc_nulls_last("kid"),
            F.asc_nulls_last("ngoods_prev"), F.asc_nulls_last("likes_prev"), F.asc_nulls_last("sales_prev")]


def grade_order() -> list[Column]:
    return [F.desc_nulls_last("grade"), F.asc_nulls_last("sid"), F.asc_nulls_last("kid"),
            F.asc_nulls_last("ngoods_prev"), F.asc_nulls_last("sales_prev"), F.asc_nulls_last("likes_prev")]


def _candidates_by_sales(shop: CrawlTable, period: Period, k: int) -> DataFrame:
    """Shop delta rows that can reach a top-k in ``sales_order``.

    With known current sales a row's partners rank by previous sales, then
    previous listings and likes; with unknown sales by listings and likes.
    """
    cur = shop.at(period.current).select(*SHOP_CURRENT_COLUMNS)
    prev = shop.at(period.previous).select("sid", *SHOP_CARRY)
    asc = F.asc_nulls_last
    by_sales = candidates_per_key(prev, "sid", [asc("sales"), asc("ngoods"), asc("likes")], k)
    known = pair_join(cur.where(F.col("sales").isNotNull()), by_sales, "sid", SHOP_CARRY, SHOP_DELTAS)
    without_sales = cur.where(F.col("sales").isNull())
    by_rest = candidates_per_key(with_keys_of(prev, without_sales, "sid"), "sid", [asc("ngoods"), asc("likes"), asc("sales")], k)
    unknown = pair_join(without_sales, by_rest, "sid", SHOP_CARRY, SHOP_DELTAS)
    return known.unionByName(unknown)


def top_sales_by_status(shop: CrawlTable, period: Period, k: int = TOP_K) -> DataFrame:
    """The first k shop delta rows of every status by new sales."""
    return top_k_per_group(_candidates_by_sales(shop, period, k), "status", sales_order(), k).drop("rank")


def shop_top_by_sales(shop: CrawlTable, period: Period, status: str, k: int = TOP_K, ranked: DataFrame | None = None) -> DataFrame:
    """The k delta rows of one status with the most new sales, from a saved :func:`top_sales_by_status` if given."""
    rows = _candidates_by_sales(shop, period, k) if ranked is None else ranked
    return top_k(rows.where(F.col("status") == status), sales_order(), k)


def shop_top_classical(shop: CrawlTable, period: Period, k: int = TOP_K, ranked: DataFrame | None = None) -> DataFrame:
    return shop_top_by_sales(shop, period, CLASSICAL, k, ranked)


def shop_top_new(shop: CrawlTable, period: Period, k: int = TOP_K, ranked: DataFrame | None = None) -> DataFrame:
    return shop_top_by_sales(shop, period, NEW, k, ranked)


def shop_top_grade(shop: CrawlTable, period: Period, k: int = TOP_K) -> DataFrame:
    """The k shop delta rows with the highest grade."""
    cur = shop.at(period.current).select(*SHOP_CURRENT_COLUMNS)
    prev = shop.at(period.previous).select("sid", *SHOP_CARRY)
    asc = F.asc_nulls_last
    cands = candidates_per_key(prev, "sid", [asc("ngoods"), asc("sales"), asc("likes")], k)
    return top_k(pair_join(cur, cands, "sid", SHOP_CARRY, SHOP_DELTAS), grade_order(), k)



"""Category reports: the category list, tree changes, label conflicts and
per-category audits of retained products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import distinct_count, ratio, row_count
from shelfwatch.operators.compare import COUNT_COLUMNS, compare_to_points
from shelfwatch.operators.keys import join_folded, null_safe_match, prefixed
from shelfwatch.operators.summary import IS_TOTAL, summary_with_total, with_whole
from shelfwatch.schemas import CLASSICAL, NEW, OFFSHELF, Period
from shelfwatch.sources.tables import CrawlTable


def category_list(sku: CrawlTable, period: Period) -> DataFrame:
    """Distinct current (tid2, tid3) pairs with labels from their lowest-kid row."""
    cur = sku.at(period.current)
    first = cur.groupBy("tid2", "tid3").agg(
        F.min_by(F.struct("type2", "type3"), "kid").alias("_labels"))
    return (first.select("tid2", F.col("_labels.type2").alias("type2"), "tid3",
                         F.col("_labels.type3").alias("type3"))
            .orderBy(F.asc_nulls_last("tid2"), F.asc_nulls_last("tid3")))


def category_lifecycle(category: CrawlTable, period: Period) -> DataFrame:
    """Small categories added, retired or relabelled between the two dates.

    Distinct label combinations are compared per tid3 by counting on which
    dates each occurs, in one aggregation; nothing is collected per key.
    """
    rows = category.on([period.previous, period.current]).withColumn(
        "_on_c", F.col("date") == F.lit(period.current).cast("date"))
    combos = rows.groupBy("tid3", "tid1", "tid2", "type2", "type3").agg(
        F.max(F.when(~F.col("_on_c"), 1).otherwise(0)).alias("_p"),
        F.max(F.when(F.col("_on_c"), 1).otherwise(0)).alias("_c"))
    per = combos.groupBy("tid3").agg(
        F.max("_p").alias("_p"), F.max("_c").alias("_c"),
        F.max(F.when(F.col("_p") != F.col("_c"), 1).otherwise(0)).alias("_diff"))
    classical = (F.col("_p") == 1) & (F.col("_c") == 1)
    return per.select(
        "tid3",
        F.when(classical, F.lit(CLASSICAL)).when(F.col("_c") == 1, F.lit(NEW)).otherwise(F.lit(OFFSHELF)).alias("status"),
        (classical & (F.col("_diff") == 1)).alias("relabelled"),
    ).orderBy(F.asc_nulls_last("tid3"))


def category_label_conflicts(sku: CrawlTable, period: Period) -> DataFrame:
    """Middle categories with two or more distinct labels among current products."""
    cur = sku.at(period.current).where(F.col("tid2").isNotNull())
    per = cur.groupBy("tid2").agg(
        distinct_count("type2").alias("n_labels"),
        F.array_sort(F.collect_set("type2")).alias("labels"),
        F.max(F.col("type2").isNull()).alias("has_null"))
    return per.where(F.col("n_labels") >= 2).orderBy("tid2")


def _compared(sku: CrawlTable, period: Period, value: str) -> DataFrame:
    """Per distinct (gid, current ``value``): how the gid's previous rows compare.

    Counts come from ``compare_to_points``, so a gid with many distinct
    values on both dates never pairs them.
    """
    cur = sku.at(period.current).select("gid", value)
    prev = sku.at(period.previous).select("gid", value)
    return compare_to_points(cur, prev, "gid", value)


def _with_counts(folded: DataFrame, compared: DataFrame, value: str, prefix: str) -> DataFrame:
    """Attach the comparison counts of each row's (gid, ``value``), many to one."""
    c = prefixed(compared, ["gid", value, *COUNT_COLUMNS], prefix)
    return folded.join(c, null_safe_match(folded, c, ["gid", value], prefix), "left")


def negative_delta_audit(sku: CrawlTable, period: Period) -> DataFrame:
    """Retained delta rows per middle category whose sales or likes fell.

    A current row pairs with every previous row of its gid; the pair has
    fallen sales when the previous sales are greater.  Current rows are
    folded to distinct (gid, tid2, sales, likes) with a row count, and each
    carries the previous row count of its gid and the number of greater
    previous sales and likes, so the pairs are counted without being formed.
    """
    cur = sku.at(period.current).groupBy("gid", "tid2", "sales", "likes").agg(row_count().alias("_nc"))
    prev_n = sku.at(period.previous).groupBy("gid").agg(row_count().alias("_np"))
    rows = join_folded(cur, prev_n, "gid", how="inner")
    rows = _with_counts(rows, _compared(sku, period, "sales"), "sales", "_s_")
    rows = _with_counts(rows, _compared(sku, period, "likes"), "likes", "_l_")
    nc = F.col("_nc")
    zero = F.lit(0).cast("long")
    return rows.groupBy("tid2").agg(
        F.sum(nc * F.col("_np")).alias("n_rows"),
        F.coalesce(F.sum(nc * F.col("_s__gt")), zero).alias("n_neg_sales"),
        F.coalesce(F.sum(nc * F.col("_l__gt")), zero).alias("n_neg_likes"),
    ).orderBy(F.asc_nulls_last("tid2"))


def price_change_by_category(sku: CrawlTable, period: Period) -> DataFrame:
    """Retained delta rows per middle category whose price rose, fell or stayed.

    Only pairs with a price on both dates count; a category appears when it
    has at least one such pair.
    """
    cur = sku.at(period.current).where(F.col("price").isNotNull()).groupBy("gid", "tid2", "price").agg(
        row_count().alias("_nc"))
    rows = _with_counts(cur, _compared(sku, period, "price"), "price", "_c_")
    nc = F.col("_nc")
    zero = F.lit(0).cast("long")
    per = rows.groupBy("tid2").agg(
        F.coalesce(F.sum(nc * F.col("_c__lt")), zero).alias("n_up"),
        F.coalesce(F.sum(nc * F.col("_c__gt")), zero).alias("n_down"),
        F.coalesce(F.sum(nc * F.col("_c__eq")), zero).alias("n_same"),
    )
    return per.where(F.col("n_up") + F.col("n_down") + F.col("n_same") > 0).orderBy(F.asc_nulls_last("tid2"))


def _known_sum_where(side: Column, x: Column) -> Column:
    """Sum of the known values of ``x`` over the rows where ``side`` holds; 0 over none."""
    return F.coalesce(F.sum(F.when(side, x)), F.lit(0))


def category_share_shift(sku: CrawlTable, period: Period) -> DataFrame:
    """Each middle category's share of listings, cumulative deals and their value on both dates.

    Shares are of the date's whole; ``*_shift`` is the current share minus
    the previous one, so categories gaining ground are positive.  A category
    seen on one date only has a share of 0 on the other.  Deals are the
    cumulative sales counters, and value is deals times the listed price.
    Both sums skip rows whose counter or price is unknown, so shares are of
    the known whole of each date.  One scan reads both dates, one rollup
    gives every category and the whole of each date, and the whole reaches
    each category row through a window over the (small) category summary.
    """
    rows = sku.on([period.previous, period.current]).select("date", "tid2", "sales", "price")
    cur = F.col("date") == F.lit(period.current)
    prev = ~cur
    measures = {
        "n_prev": F.count_if(prev), "n_cur": F.count_if(cur),
        "deals_prev": _known_sum_where(prev, F.col("sales")),
        "deals_cur": _known_sum_where(cur, F.col("sales")),
        "_value_prev": _known_sum_where(prev, F.col("sales") * F.col("price")),
        "_value_cur": _known_sum_where(cur, F.col("sales") * F.col("price")),
    }
    s = with_whole(summary_with_total(rows, "tid2", measures), list(measures))
    out = []
    for name, num in (("listing", "n"), ("deal", "deals"), ("value", "_value")):
        a = ratio(f"{num}_prev", f"whole_{num}_prev")
        b = ratio(f"{num}_cur", f"whole_{num}_cur")
        out += [a.alias(f"{name}_share_prev"), b.alias(f"{name}_share_cur"), (b - a).alias(f"{name}_shift")]
    value = [(F.col(f"_value_{d}").cast("double") / F.lit(100.0)).alias(f"value_{d}") for d in ("prev", "cur")]
    return (s.where(~F.col(IS_TOTAL))
            .select("tid2", "n_prev", "n_cur", "deals_prev", "deals_cur", *value, *out)
            .orderBy(F.asc_nulls_last("tid2")))

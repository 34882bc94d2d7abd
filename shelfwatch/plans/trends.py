"""Price, sales and title trends: where prices rise, how new products sell on, and which terms spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import row_count
from shelfwatch.schemas import Period
from shelfwatch.sources.tables import CrawlTable

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def category_price_index(sku: CrawlTable, period: Period) -> DataFrame:
    """Exact quartiles of retained products' price ratio per middle category.

    A ratio of 1.1 is a rise of a tenth.  The ``*_changed`` columns leave out
    the pairs whose price stayed.  Pairs are counted by distinct prices of a
    product and then by distinct ratios of a category, so the ranks come from
    running sums over distinct ratios.
    """
    cur = (sku.at(period.current).where("gid IS NOT NULL AND price IS NOT NULL")
           .groupBy("gid", "tid2", "price").agg(row_count().alias("_nc")))
    prev = (sku.at(period.previous).where("gid IS NOT NULL AND price > 0")
            .groupBy("gid", F.col("price").alias("_before")).agg(row_count().alias("_np")))
    pairs, changed = F.col("_nc") * F.col("_np"), F.col("price") != F.col("_before")
    ratio = F.col("price").cast("double") / F.col("_before").cast("double")
    ratios = cur.join(prev, "gid").groupBy("tid2", ratio.alias("_ratio")).agg(
        F.sum(pairs).alias("n"), F.sum(F.when(changed, pairs).otherwise(0)).alias("n_changed"))

    category = Window.partitionBy("tid2")
    up_to = category.orderBy("_ratio").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ["n", "n_changed"]
    ranked = ratios.select("*", *[F.sum(c).over(up_to).alias(f"_end_{c}") for c in counts],
                           *[F.sum(c).over(category).alias(f"_all_{c}") for c in counts])
    aggs = []
    for c in counts:
        end = F.col(f"_end_{c}")
        for name, p in QUARTILES.items():
            at = (F.col(f"_all_{c}") - 1) * F.lit(p)
            low, high = (F.max(F.when((end - F.col(c) <= rank) & (rank < end), F.col("_ratio"))) for rank in (F.floor(at), F.ceil(at)))
            aggs.append((low + (high - low) * F.max(at - F.floor(at))).alias(name + c[1:]))
    per = ranked.groupBy("tid2").agg(*[F.sum(c).alias(c) for c in counts], *aggs)
    return per.select("tid2", "n", *QUARTILES, "n_changed", *[f"{q}_changed" for q in QUARTILES])


def new_product_sales_ramp(sku: CrawlTable) -> DataFrame:
    """Deals and their value per week for the products first listed in each week.

    In its first week a product counts with all sales so far, later with the
    change since the week before; where a value is missing, its deals are
    unknown and not counted.  Products of the earliest week may be old and
    form no cohort.  A product's row with the largest ``kid`` of a date counts.
    """
    rows = sku.all().where(F.dayofweek("date") == 1)
    weeks = rows.select(F.col("date").alias("week")).distinct()
    latest = (rows.where("gid IS NOT NULL").groupBy("gid", "date")
              .agg(F.max_by(F.struct("sales", "price"), "kid").alias("_row")).select("gid", "date", "_row.*"))
    in_order = Window.partitionBy("gid").orderBy("date")
    cohort = F.min("date").over(in_order)
    since = F.when(F.lag("date").over(in_order) == F.date_sub("date", 7), F.col("sales") - F.lag("sales").over(in_order))
    deals = latest.select(cohort.alias("cohort"), "date", "price",
                          F.when(F.col("date") == cohort, F.col("sales")).otherwise(since).alias("deals"))
    cents = F.col("deals").cast("decimal(19,0)") * F.col("price").cast("decimal(19,0)")
    sums = deals.groupBy("cohort", "date").agg(F.count("deals").alias("n_products"), F.sum("deals").alias("newdeals"),
                                               F.sum(cents).alias("_cents"))
    # One small map per cohort, so that weeks without any of its products show up too.
    per = sums.groupBy("cohort").agg(F.map_from_entries(F.collect_list(
        F.struct("date", F.struct("n_products", "newdeals", "_cents")))).alias("_weeks"))
    known = weeks.withColumn("_earliest", F.min("week").over(Window.partitionBy()))
    found = F.try_element_at("_weeks", F.col("week"))
    return (per.join(F.broadcast(known), (F.col("week") >= F.col("cohort")) & (F.col("cohort") > F.col("_earliest")))
            .select("cohort", "week", *[F.coalesce(found[c], F.lit(0)).alias(c) for c in ("n_products", "newdeals")],
                    (F.coalesce(found["_cents"], F.lit(0)).cast("double") / 100).alias("gmv")))


def title_terms(title: Column) -> Column:
    """The distinct pairs of adjacent Chinese characters in a title; none for NULL."""
    pairs = F.regexp_extract_all(title, F.lit("(?=([一-鿿]{2}))"), F.lit(1))
    return F.coalesce(F.array_distinct(pairs), F.array().cast("array<string>"))


def title_term_trends(sku: CrawlTable, period: Period) -> DataFrame:
    """Listings per title term on both dates, and the new deals of retained products that carry it.

    A product's row with the largest ``kid`` of a date counts.  New products
    add listings but no deals.
    """
    on_current = F.col("date") == F.lit(period.current).cast("date")
    row = F.struct("gname", "sales")
    products = sku.on([period.previous, period.current]).where("gid IS NOT NULL").groupBy("gid").agg(
        F.max_by(row, F.when(~on_current, F.col("kid"))).alias("_p"),
        F.max_by(row, F.when(on_current, F.col("kid"))).alias("_c"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def entries(title: Column, n_prev: Column, n_cur: Column, deals: Column) -> Column:
        return F.transform(title_terms(title), lambda t: F.struct(
            t.alias("term"), n_prev.alias("n_prev"), n_cur.alias("n_cur"), deals.alias("newdeals")))

    both = F.concat(entries(F.col("_p.gname"), one, zero, zero),
                    entries(F.col("_c.gname"), zero, one, F.coalesce(F.col("_c.sales") - F.col("_p.sales"), zero)))
    return (products.select(F.explode(both).alias("_t")).select("_t.*").groupBy("term")
            .agg(*[F.sum(c).alias(c) for c in ("n_prev", "n_cur", "newdeals")]))

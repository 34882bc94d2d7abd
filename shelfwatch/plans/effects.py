"""What goes along with more deals: price changes of products, and traits of graded shops."""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement
from math import factorial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.operators.newest import newest_rows
from shelfwatch.schemas import Period
from shelfwatch.sources.tables import CrawlTable

PREDICTORS = ["grade", "ngoods", "likes", "sales"]


def price_change_effect(sku: CrawlTable) -> DataFrame:
    """Mean weekly deals before and after price cuts and rises, per middle category.

    The week of the change itself counts in neither.  ``effect`` is the change
    in deals beyond that of the category's products whose price stayed, which
    takes out seasons and the usual decline of a listing.
    """
    weeks = newest_rows(sku.all().where("dayofweek(date) = 1 AND gid IS NOT NULL"), ["gid", "date"], ["sales", "price", "tid2"])
    in_order = Window.partitionBy("gid").orderBy("date")
    week = F.struct("date", "sales", "price", "tid2")
    cases = weeks.select(week.alias("d4"), *[F.lag(week, 4 - i).over(in_order).alias(f"d{i}") for i in (1, 2, 3)])
    cases = cases.where(F.col("d1.date") == F.date_sub("d4.date", 21))  # then all four Sundays are there
    price = F.col("d3.price") - F.col("d2.price")
    cases = cases.select(
        "d3.tid2", F.when(price < 0, "cut").when(price > 0, "rise").when(price == 0, "same").alias("direction"),
        (F.col("d2.sales") - F.col("d1.sales")).alias("before"), (F.col("d4.sales") - F.col("d3.sales")).alias("after"))
    means = cases.where("direction IS NOT NULL AND before IS NOT NULL AND after IS NOT NULL").groupBy("tid2", "direction").agg(
        F.count("*").alias("n_cases"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"))
    change = F.col("mean_after") - F.col("mean_before")
    stayed = F.max(F.when(F.col("direction") == "same", change)).over(Window.partitionBy("tid2"))
    return means.withColumn("effect", change - stayed)


def explained(spread: np.ndarray, chosen: tuple[int, ...]) -> float:
    """R-squared of a linear fit on the ``chosen`` predictors; the last row and column of the correlations are the response's."""
    if not chosen:
        return 0.0
    x, y = spread[np.ix_(chosen, chosen)], spread[list(chosen), -1]
    return float(y @ np.linalg.solve(x, y))


def shop_deal_drivers(spark: SparkSession, shop: CrawlTable, period: Period) -> DataFrame:
    """Linear fit of graded shops' new deals on their state a period earlier, with each predictor's share of R-squared.

    Deals, listings, likes and past sales enter as logarithms of one more than
    the value.  A share is what the predictor adds to R-squared, averaged over
    all orders of adding them, so related predictors divide what they explain
    together.  Only the variables' means and covariances leave the cluster.
    Coefficients and shares are NULL if the fit isn't unique or all shops have
    the same new deals.
    """
    before = newest_rows(shop.at(period.previous).where("sid IS NOT NULL"), ["sid"], PREDICTORS)
    after = newest_rows(shop.at(period.current).where("sid IS NOT NULL"), ["sid"], ["sales"]).withColumnRenamed("sales", "_now")
    shops = before.join(after, "sid").withColumn("deals", F.col("_now") - F.col("sales"))
    names = [*PREDICTORS, "deals"]
    for c in names:
        shops = shops.where(F.col(c) >= 0)
    used = shops.select(*[F.col(c).cast("double") if c == "grade" else F.log1p(c).alias(c) for c in names])
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = used.agg(F.count("*"), *[F.avg(c) for c in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs],
                    *[F.min(c) < F.max(c) for c in names]).first()
    n, means, varies = sums[0], sums[1:6], all(sums[-5:])
    coefficients, shares = [None] * 5, [None] * 5
    if varies:
        spread = np.zeros((5, 5))
        for (i, j), v in zip(pairs, sums[6:-5]):
            spread[i, j] = spread[j, i] = v
        scale = np.sqrt(np.diag(spread))
        alike = spread / np.outer(scale, scale)
        if np.linalg.eigvalsh(alike[:4, :4])[0] > 1e-10:
            slopes = np.linalg.solve(alike[:4, :4], alike[:4, -1]) * scale[-1] / scale[:4]
            coefficients = [float(means[-1] - slopes @ np.array(means[:4])), *map(float, slopes)]
            for p in range(4):
                others = [i for i in range(4) if i != p]
                shares[p + 1] = sum(factorial(size) * factorial(3 - size) / factorial(4) * (explained(alike, (*chosen, p)) - explained(alike, chosen))
                                    for size in range(4) for chosen in combinations(others, size))
    rows = [(term, c, s, n) for term, c, s in zip(["intercept", *PREDICTORS], coefficients, shares)]
    return spark.createDataFrame(rows, "term string, coefficient double, importance double, n_shops bigint")

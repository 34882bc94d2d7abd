"""The saved product history: hand-worked periods, and loads in any order against a rebuild (all rows are made up)."""

import datetime as dt
import random

from fixtures import sku_row
from pyspark.sql import functions as F
from support import plan_lines

from shelfwatch.plans.product_history import crawl_days, dealt, periods, read_history, update_history
from shelfwatch.schemas import RAW_SKU
from shelfwatch.sources.clean import clean_sku


def day(code):
    return dt.datetime.strptime(str(code), "%Y%m%d").date()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [str(v) for v in r])


def test_periods(spark, tmp_path):
    rows = [sku_row(1, 1, 20150705, price=5), sku_row(2, 1, 20150712, price=5), sku_row(3, 1, 20150715, price=6), sku_row(4, 1, 20150715, price=5),
            sku_row(5, 1, 20150726, price=5),  # missed the crawl of the 19th
            sku_row(6, 2, 20150712, price=None), sku_row(7, 2, 20150719, price=None), sku_row(8, 2, 20150726, price=None, sid=9),
            sku_row(9, None, 20150719), sku_row(10, 3, 20150732), sku_row(11, 3, None)]
    got = update_history(spark, clean_sku(spark.createDataFrame(rows + rows[:2], RAW_SKU)), str(tmp_path))
    rest = (1, 10, 1001)
    assert rows_of(got) == [(1, day(20150705), day(20150715), 5, *rest), (1, day(20150726), day(20150726), 5, *rest),
                            (2, day(20150712), day(20150719), None, *rest), (2, day(20150726), day(20150726), None, 9, 10, 1001)]


def test_loads_in_any_order_equal_a_rebuild(spark, tmp_path):
    r = random.Random(3)
    dates = [20150705, 20150712, 20150715, 20150719, 20150726, 20150802]
    rows = [sku_row(k, r.choice([*range(30), None]), r.choice(dates), price=r.choice([5, 6, None]), sid=r.choice([1, 1, 1, 2])) for k in range(400)]
    rows += [sku_row(1000, None, 20150809)]
    rebuilt = rows_of(update_history(spark, clean_sku(spark.createDataFrame(rows, RAW_SKU)), f"{tmp_path}/all"))
    r.shuffle(dates)
    loads = [[x for x in rows if x[10] == d and x[0] % 7] for d in dates] + [[x for x in rows if not x[0] % 7 or x[0] == 1000], rows[:50]]
    for load in loads:
        update_history(spark, clean_sku(spark.createDataFrame(load, RAW_SKU)), f"{tmp_path}/steps", buckets=4)
    assert rows_of(read_history(spark, f"{tmp_path}/steps")) == rebuilt


def test_an_update_leaves_other_partitions_alone(spark, tmp_path):
    rows = [sku_row(k, k, d) for k, d in enumerate([20150705] * 40)]
    update_history(spark, clean_sku(spark.createDataFrame(rows, RAW_SKU)), str(tmp_path), buckets=8)
    files = set(tmp_path.glob("periods/*/*.parquet"))
    update_history(spark, clean_sku(spark.createDataFrame([sku_row(99, 5, 20150705)], RAW_SKU)), str(tmp_path), buckets=8)
    kept = files & set(tmp_path.glob("periods/*/*.parquet"))
    assert len(files) - len(kept) == 1
    assert read_history(spark, str(tmp_path)).where(F.col("gid") == 5).count() == 1


def test_days_are_shuffled_once_to_drop_repeats_and_once_to_build_their_periods(spark):
    rows = clean_sku(spark.createDataFrame([sku_row(1, 1, 20150705)], RAW_SKU))
    built = periods(dealt(crawl_days(rows), 16), [day(20150705)])
    assert sum("Exchange" in line for line in plan_lines(built)) == 2
    assert built.rdd.getNumPartitions() == 16


def test_a_load_without_usable_rows_changes_nothing(spark, tmp_path):
    load = lambda *rows: update_history(spark, clean_sku(spark.createDataFrame(rows, RAW_SKU)), str(tmp_path), buckets=4)
    first = rows_of(load(sku_row(1, 1, 20150705), sku_row(2, 2, 20150712)))
    assert rows_of(load(sku_row(3, None, 20150712), sku_row(4, 1, None), sku_row(5, 1, 20150732))) == first

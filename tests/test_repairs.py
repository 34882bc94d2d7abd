"""Repaired product weeks are dealt and sorted once (made-up rows)."""

from fixtures import C, sku_row
from support import plan_lines, shuffles

from shelfwatch.plans.repairs import filled_weeks
from shelfwatch.schemas import RAW_SKU
from shelfwatch.sources.clean import clean_sku
from shelfwatch.sources.tables import CrawlTable


def test_one_shuffle_and_one_sort(spark):
    rows = [sku_row(1, 1, 20150705, sales=3), sku_row(2, 1, 20150715, sales=4), sku_row(3, 1, C, sales=None)]
    weeks = filled_weeks(CrawlTable(spark.createDataFrame(rows, RAW_SKU), clean_sku))
    assert len(shuffles(weeks)) == 1 and sum(" Sort [" in line for line in plan_lines(weeks)) == 1
    assert [(str(r.date), r.listed, r.sales) for r in weeks.orderBy("date").collect()] == [("2015-07-05", True, 3), ("2015-07-19", True, 4)]


def test_a_missing_week_takes_the_value_of_the_last_crawl_before_it(spark):
    rows = [sku_row(1, 1, 20150705, sales=3), sku_row(2, 1, 20150708, sales=5), sku_row(3, 1, C, sales=9), sku_row(4, 2, 20150712), sku_row(5, 2, 20150715)]
    weeks = filled_weeks(CrawlTable(spark.createDataFrame(rows, RAW_SKU), clean_sku)).where("gid = 1").orderBy("date").collect()
    assert [(str(r.date), r.listed, r.sales) for r in weeks] == [("2015-07-05", True, 3), ("2015-07-12", False, 5), ("2015-07-19", True, 9)]

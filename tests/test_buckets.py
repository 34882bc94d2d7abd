"""Bucketed snapshots: the same reports, without a shuffle by id."""

import re

import pytest
from fixtures import C, sku_row
from support import data_dir

from shelfwatch import Period
from shelfwatch.plans import products, shops
from shelfwatch.schemas import RAW_SKU
from shelfwatch.sources.buckets import bucket_snapshots
from shelfwatch.sources.clean import clean_sku
from shelfwatch.sources.tables import CrawlTable, CrawlTables, crawl_tables


@pytest.fixture
def large_plans(spark):
    """Plans as for large inputs, without broadcasts by size."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_weekly_deltas_need_no_shuffle(spark, tmp_path, large_plans):
    period, plain = Period.of(), crawl_tables(spark, data_dir("sf0.001"))
    tables = bucket_snapshots(spark, plain, period, str(tmp_path), 4, "weekly")
    for build, entity in ((products.weighted_sku_delta, "sku"), (shops.weighted_shop_delta, "shop")):
        bucketed, direct = (build(getattr(t, entity), period) for t in (tables, plain))
        exchanges = [len(re.findall("Exchange hashpartitioning", df._jdf.queryExecution().executedPlan().toString())) for df in (bucketed, direct)]
        assert exchanges[0] == 0 < exchanges[1]
        assert rows_of(bucketed) == rows_of(direct)


def test_a_rerun_replaces_its_dates_and_a_new_session_finds_them(spark, tmp_path):
    period, whole = Period.of(), crawl_tables(spark, data_dir("sf0.001"))
    bucket_snapshots(spark, whole, period, str(tmp_path), 4, "rerun")
    spark.sql("DROP TABLE rerun_sku")  # an external table: the files stay, as after the end of a session without a metastore
    one = CrawlTable(spark.createDataFrame([sku_row(1, 5, C)], RAW_SKU), clean_sku)
    later = Period.of("2015-07-19", "2015-07-26")
    tables = bucket_snapshots(spark, CrawlTables(one, whole.shop, whole.category), later, str(tmp_path), 4, "rerun")
    assert [r.gid for r in tables.sku.at("2015-07-19").collect()] == [5]
    assert rows_of(tables.sku.at("2015-07-12")) == rows_of(whole.sku.at("2015-07-12"))

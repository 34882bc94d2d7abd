"""Physical plans: filters reach the scan, columns are pruned, no Python UDFs, no global window per store."""

import pytest
from support import data_dir, plan_lines

from shelfwatch import Period, queries
from shelfwatch.plans import products
from shelfwatch.sources.tables import crawl_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_snapshot_dates_are_pushed_into_the_parquet_scan(spark):
    plan = _formatted(queries.sku_by_status(spark, data_dir("sf0.001")))
    assert "EqualTo(date,20150719)" in plan and "EqualTo(date,20150712)" in plan
    assert "promotion" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_extract_window_is_pushed_into_the_scan(spark):
    plan = _formatted(queries.date_range_scan(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date,20150712)" in plan and "LessThanOrEqual(date,20150725)" in plan


@pytest.mark.parametrize("name", ["sku_overview", "sku_by_category", "store_by_status", "shop_by_grade",
                                  "sku_top_deals", "category_top_deals", "weekly_trend_series",
                                  "snapshot_null_profile",
                                  "category_share_shift", "store_size_churn", "shop_grade_vs_deals"])
def test_no_python_udfs(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_store_metrics_has_no_window(spark):
    plan = _plan(queries.store_metrics(spark, data_dir("sf0.001")))
    assert "Window" not in plan


def test_weighted_join_reads_previous_side_aggregated(spark):
    plan = _formatted(queries.sku_by_status(spark, data_dir("sf0.001")))
    # The previous snapshot is folded to one row per gid before it meets the current rows.
    assert "partial_count(1), partial_sum(sales" in plan


def test_top_k_keeps_at_most_k_partners_per_key(spark):
    plan = _plan(queries.sku_top_deals(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_folded_previous_side_is_shuffled_once_and_rows_without_key_stay(spark):
    # With broadcasts off, as for large inputs: the join on known keys reuses the fold's hash partitioning,
    # and rows without a gid meet their one folded row by a broadcast.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(products.weighted_sku_delta(crawl_tables(spark, data_dir("sf0.001")).sku, Period.of("2015-07-12", "2015-07-19")))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    known, unknown = plan.split("BroadcastHashJoin")
    assert known.count("Exchange hashpartitioning(gid") == 2, plan  # the current rows and the fold
    current, folded = unknown.split("BroadcastExchange")
    assert "Exchange" not in current and "isnull(gid" in current, plan
    assert folded.count("Exchange hashpartitioning(gid") == 1, plan


def test_second_ranking_reads_only_keys_with_unknown_sales(spark):
    plan = products.sku_top_deals(crawl_tables(spark, data_dir("sf0.001")).sku, Period.of("2015-07-12", "2015-07-19"))
    assert "LeftSemi" in _plan(plan)


def test_rows_are_dealt_before_copies_are_dropped(spark):
    lines = plan_lines(queries.dedupe_snapshot_rows(spark, data_dir("sf0.001")))
    dealt = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(kid" in line)
    assert any("Aggregate" in line for line in lines[:dealt]) and not any("Aggregate" in line for line in lines[dealt:])

"""Tables stored as folders of part files, and totals beyond 64 bits."""

import os

import pytest
from pyspark.sql import functions as F
from support import data_dir

from shelfwatch import Period, queries
from shelfwatch.plans import extract


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The small tables, the product crawls as a folder of part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("sku_snapshot", "shop_snapshot", "category_snapshot"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", ["streaming_snapshot_counts", "snapshot_stream_ingest", "latest_product_state"])
def test_streams_read_every_part_file(spark, folders, name):
    run = getattr(queries, name)
    rows = lambda root: sorted(map(str, run(spark, root).collect()))
    expected = rows(data_dir("sf0.001"))
    assert expected and rows(folders) == expected


@pytest.mark.parametrize("name", ["sku_overview", "store_metrics", "store_by_status", "gmv_by_shop_grade"])
def test_value_totals_beyond_64_bits(spark, tmp_path, name):
    """Made-up prices of 10**15 cents push the total past 2**63."""
    for table in ("sku_snapshot", "shop_snapshot", "category_snapshot"):
        rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
        if table == "sku_snapshot":
            rows = rows.withColumns({"price": F.lit(10**15), "sales": F.when(F.col("date") == 20150719, 20_000).otherwise(0).cast("long")})
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    gmv = [r["gmv"] for r in getattr(queries, name)(spark, str(tmp_path)).collect() if r["gmv"] is not None]
    assert max(gmv) * 100 > 2**63


def test_extract_into_a_used_folder_shows_only_its_own_rows(spark, tmp_path):
    raw, out, period = str(tmp_path / "raw"), str(tmp_path / "out"), Period.of("2015-07-12", "2015-07-19")
    for table in ("sku_snapshot", "shop_snapshot", "category_snapshot"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).write.parquet(f"{raw}/{table}.parquet")
    extract.snapshot_extract(spark, raw, out, period).collect()
    again = str(tmp_path / "again")
    for table in ("sku_snapshot", "shop_snapshot", "category_snapshot"):
        spark.read.parquet(f"{raw}/{table}.parquet").where("date = 20150719").write.parquet(f"{again}/{table}.parquet")
    summary = extract.snapshot_extract(spark, again, out, period).collect()
    assert {str(r["date"]) for r in summary} == {"2015-07-19"}
    assert spark.read.parquet(f"{out}/sku").where("date = '2015-07-12'").count() == 0

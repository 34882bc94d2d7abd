"""Jobs that write tables: extract, single-date reload, saved store metrics, export and report."""

import datetime as dt
import os
import tempfile

import pytest
from support import data_dir
from fixtures import C, P, category_row, shop_row, sku_row, write_raw
from pyspark.sql import functions as F

from shelfwatch import queries
from shelfwatch.plans import extract, report
from shelfwatch.schemas import CLEAN_SKU, RAW_SKU, Period
from shelfwatch.sources.clean import clean_sku
from shelfwatch.sources.export import split_export
from shelfwatch.sources.raw import LayoutError, read_raw, validate_layout
from shelfwatch.sources.storage import SNAPSHOT_PARTITIONS, read_partitioned, write_partitioned
from shelfwatch.sources.tables import clean_tables, crawl_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_wrong_column_count_is_rejected(spark):
    raw = spark.createDataFrame([sku_row(1, 1, C)], RAW_SKU)
    with pytest.raises(LayoutError):
        clean_sku(raw.drop("promotion"))
    with pytest.raises(LayoutError):
        validate_layout(raw.withColumn("extra", F.lit(1)), RAW_SKU)


def test_read_raw_rejects_a_table_with_another_layout(spark):
    root = tempfile.mkdtemp(prefix="layout-")
    spark.createDataFrame([sku_row(1, 1, C)], RAW_SKU).drop("tid3").write.parquet(f"{root}/sku_snapshot.parquet")
    with pytest.raises(LayoutError):
        read_raw(spark, root, "sku_snapshot")


def test_extract_rerun_is_stable_and_keeps_other_windows(spark):
    # Made-up crawl over two windows; the second run must leave the first window's dates alone.
    sku = [sku_row(i, i, d) for i, d in enumerate([P, C, 20150725, 20150726, 20150802, 20150732, None])]
    shop = [shop_row(i, i, d) for i, d in enumerate([P, C, 20150726])]
    cat = [category_row(i, 1000 + i, d) for i, d in enumerate([P, C, 20150726])]
    root = write_raw(spark, tempfile.mkdtemp(prefix="raw-"), sku=sku, shop=shop, category=cat)
    out = tempfile.mkdtemp(prefix="clean-")
    first = _rows(extract.snapshot_extract(spark, root, out, Period.of("2015-07-12", "2015-07-19")))
    assert ("sku", dt.date(2015, 7, 25), 1) in first
    assert not any(t == "sku" and d in (None, dt.date(2015, 7, 26)) for t, d, _ in first)
    again = _rows(extract.snapshot_extract(spark, root, out, Period.of("2015-07-12", "2015-07-19")))
    assert again == first
    # A window across the month end holds the invalid code 20150732, kept under a NULL date.
    second = _rows(extract.snapshot_extract(spark, root, out, Period.of("2015-07-26", "2015-07-28")))
    assert ("sku", None, 1) in second and ("sku", dt.date(2015, 8, 2), 1) in second
    table = read_partitioned(spark, f"{out}/sku", CLEAN_SKU)
    dates = sorted((r.date for r in table.select("date").collect()), key=lambda d: (d is None, d))
    assert dates == [dt.date(2015, 7, 12), dt.date(2015, 7, 19), dt.date(2015, 7, 25), dt.date(2015, 7, 26),
                     dt.date(2015, 8, 2), None]


def test_extract_replaces_invalid_codes_of_its_own_window_only(spark):
    # Made-up crawl in which both windows hold invalid codes; the raw table then loses some rows of the first window.
    rows = [sku_row(i, i, d) for i, d in enumerate([P, 20150732, 20150732, 20150799, 20150801, 20150831, 20150832, 20150901])]
    root, out = write_raw(spark, tempfile.mkdtemp(prefix="raw-"), sku=rows), tempfile.mkdtemp(prefix="clean-")
    july, august = Period.of("2015-07-12", "2015-07-31"), Period.of("2015-08-01", "2015-08-29")
    kids = lambda: sorted(r.kid for r in read_partitioned(spark, f"{out}/sku", CLEAN_SKU).collect())
    counts = _rows(extract.snapshot_extract(spark, root, out, july, slack_days=1))
    assert counts == [("sku", None, 3), ("sku", dt.date(2015, 7, 12), 1), ("sku", dt.date(2015, 8, 1), 1)]
    extract.snapshot_extract(spark, root, out, august, slack_days=3)
    assert kids() == list(range(8))
    root = write_raw(spark, tempfile.mkdtemp(prefix="raw-"), sku=[rows[0], rows[2]])
    again = _rows(extract.snapshot_extract(spark, root, out, july, slack_days=1))
    assert again == [("sku", None, 1), ("sku", dt.date(2015, 7, 12), 1)]
    assert kids() == [0, 2, 5, 6, 7]
    assert _rows(extract.snapshot_extract(spark, root, out, july, slack_days=1)) == again and kids() == [0, 2, 5, 6, 7]


def test_date_reload_replaces_one_date_and_is_idempotent(spark):
    sku = [sku_row(1, 1, P), sku_row(2, 2, C), sku_row(3, 3, C)]
    raw = spark.createDataFrame(sku, RAW_SKU)
    table = tempfile.mkdtemp(prefix="reload-") + "/sku"
    stale = spark.createDataFrame([sku_row(9, 9, C), sku_row(1, 1, P)], RAW_SKU)
    write_partitioned(clean_sku(stale, code=True), table, SNAPSHOT_PARTITIONS)
    once = _rows(extract.snapshot_date_reload(spark, raw, table, "2015-07-19"))
    twice = _rows(extract.snapshot_date_reload(spark, raw, table, "2015-07-19"))
    assert once == twice == _rows(clean_sku(raw))
    emptied = _rows(extract.snapshot_date_reload(spark, raw.where("date <> 20150719"), table, "2015-07-19"))
    assert emptied == _rows(clean_sku(raw.where("date = 20150712")))


def test_saved_store_metrics_reload(spark):
    root = data_dir("sf0.001")
    path = tempfile.mkdtemp(prefix="store-") + "/metrics"
    tables = crawl_tables(spark, root)
    period = Period.of()
    with pytest.raises(FileNotFoundError):
        report.store_metrics_materialize(spark, tables, period, path, refresh=False)
    saved = report.store_metrics_materialize(spark, tables, period, path, refresh=True).drop("gmv_cents")
    reloaded = report.store_metrics_materialize(spark, tables, period, path, refresh=False).drop("gmv_cents")
    direct = queries.store_metrics(spark, root)
    assert _rows(saved) == _rows(reloaded) == _rows(direct)


def test_export_parsing(spark):
    # Made-up export rows covering separators, blanks, missing markers and date spellings.
    def text(kid, date, price="1,290", sales=" 5 ", gname="n"):
        return (kid, "t2", "7", gname, "3", sales, "0", price, "1", "s", date, "t3", "10", "1001")
    rows = [text("1", "2015-07-19"), text("2", "2015/7/5", price="12,990", sales="NA"),
            text("3", "20150719", price="-", sales=""), text("4", " 2015-07-19 ", gname=""),
            text("5", "2015-07-32"), text("6", ""), text("7", None), text("8", "2015/13/1"),
            text("9", "2015-7-19")]
    df = spark.createDataFrame(rows, "kid string, type2 string, gid string, gname string, likes string, "
                                     "sales string, promotion string, price string, sid string, sname string, "
                                     "date string, type3 string, tid2 string, tid3 string")
    typed, quarantine = split_export(df)
    got = {r.kid: (r.date, r.price, r.sales, r.gname) for r in typed.collect()}
    assert got == {1: (dt.date(2015, 7, 19), 1290, 5, "n"), 2: (dt.date(2015, 7, 5), 12990, None, "n"),
                   3: (dt.date(2015, 7, 19), None, None, "n"), 4: (dt.date(2015, 7, 19), 1290, 5, None)}
    assert sorted(r.kid for r in quarantine.collect()) == ["5", "6", "7", "8", "9"]
    assert quarantine.where("kid = '5'").collect()[0].date == "2015-07-32"


def test_export_ingest_writes_typed_rows_by_date_and_quarantine(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="export-")
    text = spark.read.parquet(os.path.join(root, "sku_export.parquet"))
    typed = extract.csv_export_ingest(spark, text, out)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert typed.count() + quarantined.count() == text.count()
    assert any(name.startswith("date=") for name in os.listdir(f"{out}/typed"))
    assert quarantined.columns == text.columns


def test_weekly_report_publishes_seventeen_tables(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="report-")
    period = Period.of()
    extract.snapshot_extract(spark, root, f"{out}/clean", period).collect()
    tables = clean_tables(spark, f"{out}/clean/sku", f"{out}/clean/shop", f"{out}/clean/category")
    manifest = report.weekly_report(spark, tables, period, f"{out}/published").collect()
    assert [m.position for m in manifest] == list(range(1, 18))
    counts = {m.name: m.n_rows for m in manifest}
    for name, _, _ in report.REPORTS:
        published = spark.read.parquet(f"{out}/published/reports/{name}/previous=2015-07-12/current=2015-07-19")
        direct = getattr(queries, name)(spark, root)
        assert published.columns == direct.columns, name
        assert _rows(published) == _rows(direct), name
        assert counts[name] == published.count(), name
    rerun = report.weekly_report(spark, tables, period, f"{out}/published").collect()
    assert [tuple(r) for r in rerun] == [tuple(r) for r in manifest]

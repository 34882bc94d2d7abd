"""Streaming jobs: each crawl file applied once across restarts, in any arrival order."""

import tempfile

from fixtures import sku_row
from pyspark.sql import functions as F

from shelfwatch.schemas import RAW_SKU
from shelfwatch.sources.clean import clean_sku
from shelfwatch.sources.raw import read_raw
from shelfwatch.streaming import counts, ingest, latest
from shelfwatch.streaming.latest import BATCH, latest_rows


def _split(spark, raw, folder, parts, column="date"):
    """Write ``raw`` as several crawl files, one per slice of dates (input made for the test)."""
    for i, cond in enumerate(parts):
        raw.where(cond).coalesce(1).write.parquet(f"{folder}/file{i}")


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_survives_restarts_without_loss_or_duplication(spark, sf0001):
    raw = read_raw(spark, sf0001, "sku_snapshot")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _split(spark, raw, src, ["date < 20150705", "date >= 20150705 and date < 20150719"])
    q = ingest.start_ingest(spark, src, f"{out}/sku", f"{out}/ckpt", glob="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    # Restart with nothing new: replaying adds nothing.
    ingest.start_ingest(spark, src, f"{out}/sku", f"{out}/ckpt", glob="*.parquet").awaitTermination()
    # Late and remaining rows arrive in new files, including invalid and NULL dates.
    _split(spark, raw, src + "/later", ["date >= 20150719", "date is null"])
    spark.createDataFrame([], RAW_SKU).drop("promotion").write.parquet(f"{src}/later/bad")
    spark.range(3).coalesce(1).write.parquet(f"{src}/later/bad2")
    ingest.start_ingest(spark, src, f"{out}/sku", f"{out}/ckpt", glob="*.parquet").awaitTermination()
    want = clean_sku(raw.where("date < 20150719 or date >= 20150719 or date is null"))
    assert _bag(ingest.read_ingested(spark, f"{out}/sku")) == _bag(want)
    rejected = spark.read.parquet(f"{out}/sku/_rejected").collect()
    assert len(rejected) == 1 and "bad2" in rejected[0].file


def test_counts_keep_running_state_across_restarts(spark, sf0001):
    raw = read_raw(spark, sf0001, "sku_snapshot")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _split(spark, raw, src, ["date >= 20150712"])
    counts.start_counts(spark, src, f"{out}/c", f"{out}/ckpt", glob="*.parquet").awaitTermination()
    _split(spark, raw, src + "/late", ["date < 20150712 or date is null"])
    counts.start_counts(spark, src, f"{out}/c", f"{out}/ckpt", glob="*.parquet").awaitTermination()
    want = raw.groupBy(F.col("date").alias("date_code")).agg(F.count(F.lit(1)).alias("n_rows"))
    assert _bag(counts.read_counts(spark, f"{out}/c")) == _bag(want)


def test_latest_state_is_independent_of_arrival_order(spark, sf0001):
    raw = read_raw(spark, sf0001, "sku_snapshot")
    results = []
    for order in (["date >= 20150712", "date < 20150712 or date is null"],
                  ["date < 20150712 or date is null", "date >= 20150712"]):
        src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
        _split(spark, raw, f"{src}/a", order[:1])
        latest.start_latest_state(spark, src, f"{out}/s", f"{out}/ckpt", "2015-07-19", glob="*.parquet"
                                  ).awaitTermination()
        _split(spark, raw, f"{src}/b", order[1:])
        latest.start_latest_state(spark, src, f"{out}/s", f"{out}/ckpt", "2015-07-19", glob="*.parquet"
                                  ).awaitTermination()
        results.append(_bag(latest.read_state(spark, f"{out}/s")))
    assert results[0] == results[1] == _bag(latest_rows(clean_sku(raw), "2015-07-19"))


def test_a_batch_writes_only_the_products_it_changes(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    for name, rows in (("a", [sku_row(i, i, 20150712) for i in range(50)]), ("b", [sku_row(90, 7, 20150719, price=5), sku_row(91, 8, 20150705), sku_row(92, 9, 20150732)])):
        spark.createDataFrame(rows, RAW_SKU).coalesce(1).write.parquet(f"{src}/{name}")
        latest.start_latest_state(spark, src, f"{out}/s", f"{out}/ckpt", "2015-07-19", glob="*.parquet").awaitTermination()
    sizes = {r[BATCH]: r["count"] for r in spark.read.parquet(f"{out}/s").groupBy(BATCH).count().collect()}
    assert sizes == {0: 50, 1: 2}
    state = {r.gid: (str(r.last_date), r.kid, r.price, str(r.first_date), r.n_dates) for r in latest.read_state(spark, f"{out}/s").collect()}
    assert len(state) == 50 and state[6] == ("2015-07-12", 6, 100, "2015-07-12", 1)
    assert state[7] == ("2015-07-19", 90, 5, "2015-07-12", 2) and state[8] == ("2015-07-12", 8, 100, "2015-07-05", 2)

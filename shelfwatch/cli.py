"""Command line: extract a period's window, publish the weekly report, or run one named query.

    python -m shelfwatch.cli extract --raw RAW --out CLEAN --previous 2015-07-12 --current 2015-07-19
    python -m shelfwatch.cli report --clean CLEAN --out PUBLISHED --previous 2015-07-12 --current 2015-07-19
    python -m shelfwatch.cli query sku_by_status --raw RAW --out RESULT [--previous ...] [--current ...]

``RAW`` holds the raw crawl tables as ``<table>.parquet``; ``CLEAN`` receives
the date-partitioned clean tables ``sku``, ``shop`` and ``category``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from shelfwatch import queries
from shelfwatch.plans import extract, report
from shelfwatch.schemas import Period
from shelfwatch.sources.buckets import bucket_snapshots
from shelfwatch.sources.tables import clean_tables


def _session() -> SparkSession:
    return (SparkSession.builder.appName("shelfwatch")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())


def _print(summary: DataFrame) -> None:
    """Print every row of a summary with one row per table and date."""
    summary = summary.cache()
    summary.show(summary.count(), truncate=False)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("extract", "report", "query"):
        p = sub.add_parser(name)
        if name == "query":
            p.add_argument("name")
        p.add_argument("--raw" if name != "report" else "--clean", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--previous", default=queries.PREVIOUS)
        p.add_argument("--current", default=queries.CURRENT)
        if name == "report":
            p.add_argument("--buckets", type=int, help="first copy both snapshots into this many buckets by id, which saves later shuffles")
    args = parser.parse_args(argv)
    spark = _session()
    period = Period.of(args.previous, args.current)
    if args.command == "extract":
        _print(extract.snapshot_extract(spark, args.raw, args.out, period))
    elif args.command == "report":
        root = args.clean.rstrip("/")
        tables = clean_tables(spark, f"{root}/sku", f"{root}/shop", f"{root}/category")
        if args.buckets:
            tables = bucket_snapshots(spark, tables, period, f"{args.out.rstrip('/')}/buckets", args.buckets)
        _print(report.weekly_report(spark, tables, period, args.out))
    else:
        fn = getattr(queries, args.name)
        params = inspect.signature(fn).parameters
        kwargs = {k: v for k, v in (("previous", args.previous), ("current", args.current)) if k in params}
        fn(spark, args.raw, **kwargs).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()

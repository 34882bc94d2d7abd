"""Column builders: date codes, strict sums, ratios, distinct counts and grade bands."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions import distinct_count, grade_band, parse_yyyymmdd, ratio, strict_sum
from shelfwatch.functions.bands import GRADE_BAND_LABELS
from shelfwatch.schemas import Period, yyyymmdd


def test_parse_yyyymmdd_accepts_only_real_eight_digit_dates(spark):
    codes = [20150719, 20150732, 20150229, 2015719, 0, None, 201507190, -20150719, 20160229]
    df = spark.createDataFrame([(c,) for c in codes], "d int")
    got = [r[0] for r in df.select(parse_yyyymmdd("d")).collect()]
    assert got == [dt.date(2015, 7, 19), None, None, None, None, None, None, None, dt.date(2016, 2, 29)]


def test_strict_sum_is_null_with_any_null_and_zero_over_no_rows(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (2, 5), (2, 6)], "g int, v bigint")
    got = {r.g: r.s for r in df.groupBy("g").agg(strict_sum("v").alias("s")).collect()}
    assert got == {1: None, 2: 11}
    empty = df.where("false").agg(strict_sum("v").alias("s")).collect()
    assert empty[0].s == 0


def test_ratio_gives_null_for_zero_or_null_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (3, 2), (0, 0)], "n bigint, d bigint")
    assert [r[0] for r in df.select(ratio("n", "d")).collect()] == [None, None, 1.5, None]


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([(1,), (None,), (None,), (1,), (2,)], "x bigint")
    assert df.agg(distinct_count("x")).collect()[0][0] == 3
    assert df.where("x is not null").agg(distinct_count("x")).collect()[0][0] == 2
    assert df.where("false").agg(distinct_count("x")).collect()[0][0] == 0


def test_grade_bands_are_right_closed(spark):
    grades = [-1, 0, 1, 2, 400, 401, 450, 500, 501, None, 999]
    df = spark.createDataFrame([(g,) for g in grades], "g int")
    got = [r[0] for r in df.select(grade_band("g")).collect()]
    assert got == [None, "(-1,1]", "(-1,1]", "(1,400]", "(1,400]", "(400,450]", "(400,450]", "(490,500]",
                   None, None, None]
    assert GRADE_BAND_LABELS == ["(-1,1]", "(1,400]", "(400,450]", "(450,460]", "(460,470]", "(470,480]",
                                 "(480,490]", "(490,500]"]


def test_extract_bounds_use_the_calendar():
    assert Period.of("2015-07-12", "2015-07-19").extract_bounds() == (20150712, 20150725)
    assert Period.of("2015-07-21", "2015-07-28").extract_bounds() == (20150721, 20150803)
    assert yyyymmdd("2015-01-02") == 20150102


@pytest.mark.parametrize("value", ["2015-07-19", dt.date(2015, 7, 19), dt.datetime(2015, 7, 19, 3)])
def test_period_accepts_dates_and_text(value):
    assert Period.of(value, value).current == dt.date(2015, 7, 19)

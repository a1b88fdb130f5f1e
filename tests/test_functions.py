"""Number parsing, rounding and year-week expressions on small hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sellwise.functions import (
    half_up,
    is_valid_yearweek,
    iso_week_end_seconds,
    math_round,
    parse_number,
    week_part,
)

NUMBER_CASES = [
    ("12", 12.0),
    (" 700000 ", 700000.0),
    ("-19902", -19902.0),
    ("+5", 5.0),
    ("0.25", 0.25),
    ("12e3", 12000.0),
    ("1.2E+5", 120000.0),
    ("1,200", None),
    ("N/A", None),
    ("NaN", None),
    ("Infinity", None),
    ("", None),
    ("-", None),
    ("null", None),
    (".5", None),
    ("5.", None),
    ("1.5d", None),
    ("0x10", None),
    ("１２", None),
    ("\t12", None),
    (None, None),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [v for _, v in NUMBER_CASES]


def test_parse_number_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        df = spark.createDataFrame([("1,200",), ("12",), ("x",)], "t string")
        assert [r[0] for r in df.select(parse_number("t")).collect()] == [None, 12.0, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    "text,max_week,ok",
    [
        ("201652", 52, True),
        ("201653", 52, False),
        ("201653", 53, True),
        ("201600", 53, False),
        ("201660", 53, False),
        ("2016-07", 53, False),
        ("20165", 53, False),
        ("2O1607", 53, False),
        ("２０１６０７", 53, False),
        ("201607 ", 53, False),
    ],
)
def test_valid_yearweek(spark, text, max_week, ok):
    df = spark.createDataFrame([(text,)], "y string")
    assert df.select(is_valid_yearweek("y", max_week)).first()[0] is ok


def test_null_yearweek_is_not_valid(spark):
    df = spark.createDataFrame([(None,)], "y string")
    assert df.where(is_valid_yearweek("y")).count() == 0


def test_week_part_counts_characters(spark):
    df = spark.createDataFrame([("201607",), ("20165",), ("2016",), ("２０１６０７",), (None,)], "y string")
    assert [r[0] for r in df.select(week_part("y")).collect()] == ["07", "5", "", "０７", None]


def test_iso_week_end(spark):
    # 2015-W01 starts Monday 2014-12-29, so it ends 2015-01-05 00:00 UTC;
    # 2020-W53 ends Monday 2021-01-04.
    df = spark.createDataFrame([("201501",), ("202053",), ("201652",)], "y string")
    got = [r[0] for r in df.select(F.timestamp_seconds(iso_week_end_seconds("y")).cast("string")).collect()]
    assert got == ["2015-01-05 00:00:00", "2021-01-04 00:00:00", "2017-01-02 00:00:00"]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1.005,), (-2.5,), (2.5,), (100.5,), (0.125,)], "x double")
    rows = df.select(half_up("x", 2), math_round("x")).collect()
    assert [r[0] for r in rows] == [1.01, -2.5, 2.5, 100.5, 0.13]
    assert [r[1] for r in rows] == [1.0, -2.0, 3.0, 101.0, 0.0]
    assert all(not math.isnan(r[0]) for r in rows)


def test_run_sql_binds_frames_and_parameters(spark):
    from sellwise.operators.sql import run_sql

    sales = spark.createDataFrame([("A01", "P", "1500"), ("A02", "P", "900")], "regionid string, product string, qty string")
    out = run_sql(
        spark,
        "SELECT concat(regionid, product) AS key FROM (SELECT * FROM {s} WHERE 1 = 1) t "
        "WHERE try_cast(qty AS double) > :above",
        args={"above": 1000},
        s=sales,
    )
    assert [r.key for r in out.collect()] == ["A01P"]

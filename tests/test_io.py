"""CSV, log and database round trips on small made-up rows."""

from __future__ import annotations

import os
import uuid

import pytest
from sellwise.sources import  logs
from sellwise.sources.tables import read_table

ODD_TEXT = [
    ("A01", "ST0001", "201501", "1,200", None),
    ("A01", "ST0001", "201501", "1,200", None),
    (" A01", "", "2015-01", 'say "hi"', "0"),
    (None, "ST0002", None, "  padded  ", ""),
    ("동부", "ＰＲＯＤＵＣＴ", "２０１６０７", "a;b", "x\\y"),
]
COLS = "regionid string, productgroup string, yearweek string, volume string, target string"


def test_log_lines(spark):
    # Made-up log lines: extra note field, missing fields, trailing empty
    # field, commas instead of tabs, empty line, carriage return.
    lines = [
        "A01\tPRODUCT1\t201501\t10\tnote",
        "A01\tPRODUCT1\t201501",
        "A01\tPRODUCT1\t201501\t",
        "A01,PRODUCT1,201501,10",
        "",
        " A02\tP\t201502\t7\r",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in logs.parse_lines(df).collect()]
    assert got == [
        ("A01", "PRODUCT1", "201501", "10"),
        ("A01", "PRODUCT1", "201501", None),
        ("A01", "PRODUCT1", "201501", ""),
        ("A01,PRODUCT1,201501,10", None, None, None),
        ("", None, None, None),
        (" A02", "P", "201502", "7\r"),
    ]


def test_log_files_keep_carriage_returns(spark, scratch):
    path = scratch + "/log.txt"
    with open(path, "wb") as fh:
        fh.write(b"A01\tP\t201501\t5\r\nA02\tQ\t201502\n")
    got = [tuple(r) for r in logs.read_log(spark, path).collect()]
    assert got == [("A01", "P", "201501", "5\r"), ("A02", "Q", "201502", None)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

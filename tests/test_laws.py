"""Laws the operators keep, checked on the odd-rows tables and on generated
text."""

from __future__ import annotations

import os
import re
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellwise.functions import parse_number
from sellwise.operators import cleaning
from sellwise.plans import volume
from sellwise.sources.tables import read_table

_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _expected(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if _NUMBER.fullmatch(t) else None


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.from_regex(r"\A ?[+-]?[0-9]{1,6}(\.[0-9]{1,3})?([eE][+-]?[0-9]{1,2})? ?\Z"),
            st.text(alphabet="0123456789+-.eE ,NaIfnity", max_size=8),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_parse_number_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [_expected(t) for t in texts]


def test_capping_twice_equals_once(spark, odd):
    once = cleaning.cap(read_table(spark, odd, "volume"), "volume")
    twice = cleaning.cap(once.withColumn("volume", F.col("volume").cast("string")), "volume")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.where(F.col("volume") > 700000).count() == 0


def test_null_rows_and_complete_rows_partition_the_input(spark, odd):
    raw = read_table(spark, odd, "volume")
    nulls, complete = volume.rows_with_any_null(spark, odd), volume.drop_incomplete(spark, odd)
    assert nulls.count() + complete.count() == raw.count()
    assert nulls.unionAll(complete).exceptAll(raw).count() == 0


def test_fill_is_idempotent_and_complete(spark, odd):
    filled = volume.fill_missing_all(spark, odd)
    again = cleaning.fill_missing(filled, "0")
    assert filled.exceptAll(again).count() == 0
    assert cleaning.rows_with_nulls(filled).count() == 0


def test_mean_attachment_keeps_row_count(spark, odd):
    assert volume.volume_with_mean(spark, odd).count() == read_table(spark, odd, "volume").count()

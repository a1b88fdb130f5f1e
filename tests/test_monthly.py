"""Monthly loads on a few deliveries worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sellwise.plans import monthly
from sellwise.plans.deliveries import merge_deliveries, read_current
from sellwise.operators import validation

SCHEMA = "regionid string, accountid string, product string, yearweek string, qty string, loaded_at timestamp"


def _at(month, day, hour=0):
    return dt.datetime(2016, month, day, hour, tzinfo=dt.timezone.utc)


ROWS = [
    ("A01", "AC1", "P", "201601", "10", _at(1, 5)),
    ("A01", "AC1", "P", "201601", "12", _at(1, 6)),  # restated in its month
    ("A01", "AC2", "P", "201601", "5", _at(1, 31, 23)),
    ("A01", "AC2", "P", "201601", "N/A", _at(1, 5)),
    ("A01", "AC1", "P", "201601", "12", _at(2, 1)),  # again, with the same quantity
    ("A01", "AC1", "P", "201605", "7", _at(2, 1)),
    (None, "AC1", "P", "201605", "7", _at(3, 1)),
]
LOG = [("2016-01", 4, 1, 2, 0, 1), ("2016-02", 2, 0, 1, 1, 0), ("2016-03", 1, 1, 0, 0, 0)]


@pytest.fixture
def places(scratch):
    return [f"{scratch}/{name}" for name in ("table", "quarantine", "log")]


def _state(spark, places):
    return [sorted(map(str, df.collect())) for df in (read_current(spark, places[0]), spark.read.parquet(places[1]))]


def test_log_of_all_months_at_once(spark, places):
    assert sorted(map(tuple, monthly.merge_months(spark.createDataFrame(ROWS, SCHEMA), *places).collect())) == LOG
    reasons = {(str(r.month), r.reason) for r in spark.read.parquet(places[1]).collect()}
    assert reasons == {("2016-01", "bad_qty"), ("2016-03", "missing_key")}


def test_month_by_month_gives_the_same_and_repeats_change_nothing(spark, places):
    whole = spark.createDataFrame(ROWS, SCHEMA)
    for month in ("2016-01", "2016-02", "2016-02", "2016-03", "2016-01"):
        batch = whole.where(monthly.delivery_month() == month)
        log = monthly.merge_months(batch, *places)
    assert sorted(map(tuple, log.collect())) == LOG
    expected = merge_deliveries(None, validation.valid_deliveries(whole))
    found = read_current(spark, places[0])
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    before = _state(spark, places)
    assert sorted(map(tuple, monthly.merge_months(whole, *places).collect())) == LOG
    assert _state(spark, places) == before


def test_a_load_that_stopped_after_the_merge_logs_what_it_planned(spark, places, monkeypatch):
    whole = spark.createDataFrame(ROWS, SCHEMA)
    real = monthly.upsert

    def stop(*args):
        real(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(monthly, "upsert", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        monthly.merge_months(whole, *places)
    monkeypatch.setattr(monthly, "upsert", real)
    assert sorted(map(tuple, monthly.merge_months(whole, *places).collect())) == LOG


def test_counts_with_a_table_and_without_a_delivery_time(spark):
    # Made-up rows: a key that the table holds, one delivered again in later months, one
    # that first came without a time, and a month with nothing valid.
    held, new, timeless = (("A01", account, "P", "201601") for account in ("AC1", "AC2", "AC3"))
    rows = [
        (*held, "1", "2016-02"), (*held, "1", "2016-02"), (*held, "2", "2016-04"),
        (*new, "5", "2016-04"), (*new, "5", "2016-02"), (*new, "5", "2016-02"),
        (*timeless, "3", None), (*timeless, "3", "2016-02"),
        ("A01", "AC2", "P", "2016", "5", "2016-03"),
    ]
    batch = spark.createDataFrame(rows, "regionid string, accountid string, product string, yearweek string, qty string, month string")
    current = spark.createDataFrame([held], "regionid string, accountid string, product string, yearweek string")
    assert {tuple(r) for r in monthly.planned_changes(batch, current).collect()} == {
        (None, 1, 0, 0, 0, 1), ("2016-02", 5, 0, 2, 1, 2), ("2016-03", 1, 1, 0, 0, 0), ("2016-04", 2, 0, 0, 2, 0)
    }


def test_counts_gather_no_set_for_each_key(spark):
    batch = spark.createDataFrame(ROWS, SCHEMA).withColumn("month", monthly.delivery_month())
    plan = monthly.planned_changes(batch, None)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and "REPARTITION_BY_NUM" in plan


def test_months_are_utc_in_any_time_zone(spark):
    row = spark.createDataFrame([(_at(1, 31, 23),)], "loaded_at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("Asia/Seoul", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert row.select(monthly.delivery_month()).first()[0] == "2016-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

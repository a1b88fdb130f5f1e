"""Validation, merge laws of the current sell-out table, and the jobs that
write tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sellwise.operators import validation
from sellwise.plans import deliveries
from sellwise.sources.tables import read_table

SCHEMA = "regionid string, accountid string, product string, yearweek string, qty string, loaded_at timestamp"
T0 = dt.datetime(2016, 3, 1)


def _at(days):
    return T0 + dt.timedelta(days=days)


def test_validation_reasons(spark):
    rows = [
        ("A01", "AC1", "P", "201601", "5", T0),
        (None, "AC1", "P", "bad", "x", T0),
        ("A01", "AC1", "P", "201654", "5", T0),
        ("A01", "AC1", "P", "201653", "NaN", T0),
        ("A01", "AC1", "P", "201653", " -3 ", T0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    rejected = [(r.yearweek, r.reason) for r in validation.rejected_deliveries(df).collect()]
    assert rejected == [("bad", "missing_key"), ("201654", "bad_yearweek"), ("201653", "bad_qty")]
    assert [r.qty for r in validation.valid_deliveries(df).collect()] == [5.0, -3.0]


def test_valid_plus_rejected_is_input(spark, data_root):
    base = f"{data_root}/odd"
    raw = read_table(spark, base, "sellout")
    clean = validation.valid_deliveries(raw).count()
    assert clean + validation.rejected_deliveries(raw).count() == raw.count()


def test_load_writes_and_rerun_replaces(spark, small, scratch):
    clean, quarantine = deliveries.load_sellout(spark, small, scratch + "/c", scratch + "/q")
    n = (clean.count(), quarantine.count())
    clean, quarantine = deliveries.load_sellout(spark, small, scratch + "/c", scratch + "/q")
    assert (clean.count(), quarantine.count()) == n
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= set(validation.REASONS)


def _batch(spark, rows):
    return validation.valid_deliveries(spark.createDataFrame(rows, SCHEMA))


def test_merge_is_order_free_and_idempotent(spark, scratch):
    a = [("A01", "AC1", "P", "201601", "5", _at(0)), ("A01", "AC2", "P", "201601", "7", _at(0))]
    b = [("A01", "AC1", "P", "201601", "9", _at(3)), ("A01", "AC2", "P", "201601", "1", _at(-2))]
    c = [("A01", "AC1", "P", "201601", "4", _at(3))]
    orders = [(a, b, c), (c, b, a), (b, a, c, a)]
    results = []
    for i, order in enumerate(orders):
        table = f"{scratch}/t{i}"
        for rows in order:
            current = deliveries.upsert(spark, table, _batch(spark, rows))
        results.append(sorted((r.accountid, r.qty, r.loaded_at) for r in current.collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == [("AC1", 9.0, _at(3)), ("AC2", 7.0, _at(0))]


def test_merge_shuffles_rows_once(spark, scratch):
    rows = _batch(spark, [("A01", "AC1", "P", "201601", "5", _at(0))])
    table = scratch + "/once"
    deliveries.upsert(spark, table, rows)
    plan = deliveries._merged(spark, table, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_merge_sorts_rows_once_and_holds_no_hash_tables(spark, scratch):
    rows = _batch(spark, [("A01", "AC1", "P", "201601", "5", _at(0))])
    plan = deliveries._merged(spark, scratch + "/sorted", rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [yearweek") == 1 and "HashAggregate" not in plan


def test_upsert_rows_equal_distinct_valid_keys(spark, small):
    current = deliveries.sellout_upsert(spark, small)
    valid = validation.valid_deliveries(read_table(spark, small, "sellout"))
    assert current.count() == valid.select(*validation.KEY).distinct().count()


def test_region_totals_only_for_listed_regions(spark, small):
    totals = deliveries.region_weekly_totals(spark, small)
    listed = {r.regionid for r in read_table(spark, small, "region_master").collect()}
    assert {r.regionid for r in totals.select("regionid").distinct().collect()} <= listed
    assert totals.where(F.col("accounts") < 1).count() == 0


def test_merge_rewrites_only_touched_weeks(spark, scratch):
    import os

    table = f"{scratch}/current"
    first = [("A01", "AC1", "P", "201601", "5", _at(0)), ("A01", "AC1", "P", "201602", "6", _at(0))]
    deliveries.upsert(spark, table, _batch(spark, first))
    week1 = sorted(os.listdir(f"{table}/yearweek=201601"))
    week2 = sorted(os.listdir(f"{table}/yearweek=201602"))
    second = [("A01", "AC1", "P", "201602", "8", _at(1))]
    current = deliveries.upsert(spark, table, _batch(spark, second))
    assert sorted(os.listdir(f"{table}/yearweek=201601")) == week1
    assert sorted(os.listdir(f"{table}/yearweek=201602")) != week2
    assert sorted((r.yearweek, r.qty) for r in current.collect()) == [("201601", 5.0), ("201602", 8.0)]

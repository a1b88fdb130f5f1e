"""Reporting gaps, growth, history, plan checks and model refresh on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sellwise.functions import week_name, week_number
from sellwise.plans import accounts, history, promotions
from sellwise.plans.deliveries import merge_deliveries

VALID = "regionid string, accountid string, product string, yearweek string, qty double, loaded_at timestamp"


def _at(day):
    return dt.datetime(2021, 1, day, tzinfo=dt.timezone.utc)


def test_weeks_are_named_as_numbered(spark):
    weeks = [f"{year}{week:02d}" for year in range(2013, 2028) for week in range(1, 54)]
    rows = spark.createDataFrame([(w,) for w in weeks], "w string").where(week_number("w").isNotNull())
    assert rows.where(week_name(week_number("w")) != F.col("w")).isEmpty()


def test_gaps_cross_year_ends_and_stay_open(spark):
    rows = [("A1", "202052"), ("A1", "202052"), ("A1", "202102"), ("A2", "202053"), ("A3", "202102"), ("A4", "202053"), ("A4", "202101"), ("A4", "202102"), ("A5", "201953")]
    found = accounts.missed_weeks(spark.createDataFrame(rows, "accountid string, yearweek string"))
    assert sorted(map(tuple, found.collect())) == [("A1", "202053", "202101", 2, False), ("A2", "202101", "202102", 2, True)]
    assert accounts.missed_weeks(spark.createDataFrame([], "accountid string, yearweek string")).isEmpty()


def test_growth_leaves_out_weeks_without_a_counterpart(spark):
    rows = [
        ("A", "S1", "P", "201901", 10.0), ("A", "S1", "P", "202001", 10.0), ("A", "S1", "Q", "202001", 5.0), ("A", "S1", "P", "202002", 99.0),
        ("A", "S2", "P", "202001", 7.0), ("A", "S2", "P", "202101", 0.0), ("A", "S1", "P", "202053", 1.0), ("A", "S1", "P", "202153", 1.0),
        ("B", "S3", "P", "201901", -1.0), ("B", "S3", "P", "202001", 1.0),
    ]
    found = accounts.growth_of_same_stores(spark.createDataFrame(rows, "regionid string, accountid string, product string, yearweek string, qty double"))
    assert sorted(map(tuple, found.collect())) == [("A", 2020, 1, 1, 15.0, 10.0, 1.5), ("A", 2021, 1, 1, 0.0, 7.0, 0.0), ("B", 2020, 1, 1, 1.0, -1.0, None)]


def test_history_is_the_same_in_any_order(spark, scratch):
    rows = [("A", "S", "P", "202101", q, _at(d)) for d, q in ((1, 5.0), (2, 7.0), (3, 5.0), (4, 5.0), (4, 4.0), (6, 8.0))]
    rows += [("A", "S", "P", "202102", 1.0, _at(5)), ("A", "S", "P", "202102", 1.0, _at(6))]
    whole = spark.createDataFrame(rows, VALID)
    expected = history.merge_history(spark, f"{scratch}/whole", whole).collect()
    assert sorted((r.yearweek, r.version, r.qty, r.valid_from.day, r.valid_to and r.valid_to.day) for r in expected) == [
        ("202101", 1, 5.0, 1, 2), ("202101", 2, 7.0, 2, 3), ("202101", 3, 5.0, 3, 6), ("202101", 4, 8.0, 6, None), ("202102", 1, 1.0, 5, None),
    ]
    order = random.Random(3).sample(rows, len(rows))
    for k in (0, 3, 0, 6):
        found = history.merge_history(spark, f"{scratch}/parts", spark.createDataFrame(order[k : k + 3], VALID))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected))
    current = merge_deliveries(None, whole).select("yearweek", "qty")
    assert sorted(current.collect()) == sorted(found.where("valid_to is null").select("yearweek", "qty").collect())
    assert [r.qty for r in history.known_at(found, _at(3)).collect()] == [5.0]
    assert [r.qty for r in history.known_at(found, dt.datetime(2021, 1, 2, 23, tzinfo=dt.timezone.utc)).collect()] == [7.0]


def test_plans_and_promotions_side_by_side(spark):
    plans = spark.createDataFrame(
        [("A", "G", "I1", "202101", 10.0, 1.0), ("A", "G", "I2", "202101", 0.0, 0.0), ("A", "G", "I3", "202101", 1.0, 2.0), ("A", "G", "I1", "202102", 4.0, 1.0)],
        "regionid string, productgroup string, item string, targetweek string, price double, discount double",
    )
    run = spark.createDataFrame(
        [("A", "G", "202101", 10.0, 5.0)] * 2 + [("A", "G", "202103", 2.0, 1.0), ("A", "G", "202104", None, 1.0)],
        "regionid string, productgroup string, yearweek string, price double, discount double",
    )
    assert sorted(tuple(r)[2:] for r in promotions.plan_against_run(plans, run).collect()) == [
        ("202101", "both", 2, 0.05, 1, 0.5), ("202102", "not_run", 1, 0.25, 0, None), ("202103", "unplanned", 0, None, 1, 0.5),
    ]

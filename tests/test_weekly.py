"""Weekly averages, forecasts, reports and key folding on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sellwise.functions import fold_key, week_number
from sellwise.plans import deliveries, reports, weekly

NOON = dt.datetime(2021, 1, 1, 12, tzinfo=dt.timezone.utc)
RAW = "regionid string, accountid string, product string, yearweek string, qty string, loaded_at timestamp"


def test_weeks_count_on_across_year_ends(spark):
    weeks = ["201652", "201701", "202052", "202053", "202101", "201653", "202100", "20160", None]
    found = {r[0]: r[1] for r in spark.createDataFrame([(w,) for w in weeks], "w string").select("w", week_number("w")).collect()}
    assert found["201701"] - found["201652"] == found["202053"] - found["202052"] == found["202101"] - found["202053"] == 1
    assert [found[w] for w in weeks[5:]] == [None] * 4


def test_recent_mean_skips_missing_weeks(spark):
    rows = [("A", "P", "202050", 10.0), ("A", "P", "202053", 20.0), ("A", "P", "202101", 7.0), ("A", "P", "202110", 1.0), ("A", "Q", "202101", 5.0)]
    found = weekly.with_recent_mean(spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double"))
    assert {(r["product"], r.yearweek): (r.average4week, r.weeks) for r in found.collect()} == {
        ("P", "202050"): (None, 0), ("P", "202053"): (10.0, 1), ("P", "202101"): (15.0, 2), ("P", "202110"): (None, 0), ("Q", "202101"): (None, 0),
    }


def test_average_of_restated_and_odd_deliveries(spark, scratch):
    # Made-up rows: two accounts, repeated and restated deliveries, a week that does not
    # exist, and rows without a key or a number.
    later = NOON + dt.timedelta(days=1)
    rows = [
        ("A", "AC1", "P", "201601", "1", NOON), ("A", "AC1", "P", "201601", "1", NOON), ("A", "AC1", "P", "201601", "5", later),
        ("A", "AC2", "P", "201601", "2", NOON), ("A", "AC2", "P", "201603", "4", NOON), ("A", "AC2", "P", "201653", "9", NOON),
        (None, "AC1", "P", "201602", "1", NOON), ("A", "AC1", "P", "201602", "N/A", NOON),
    ]
    spark.createDataFrame(rows, RAW).write.parquet(f"{scratch}/sellout.parquet")
    found = weekly.four_week_average(spark, scratch).collect()
    assert sorted(map(tuple, found)) == [("A", "P", "201601", 7.0, None, 0), ("A", "P", "201603", 4.0, 7.0, 1)]


def test_later_weeks_never_change_a_forecast(spark):
    schema = "regionid string, product string, yearweek string, actual double"
    rows = [("A", "P", "201501", 50.0), ("A", "P", "201601", 100.0), ("A", "P", "201602", 300.0), ("A", "P", "201701", 9.0), ("A", "P", "201703", 9.0), ("B", "P", "201701", 1.0)]
    for factor in (1, 1000):
        changed = [(*r[:3], r[3] * factor if r[2] > "201630" else r[3]) for r in rows]
        found = weekly.forecast_from_level(spark.createDataFrame(changed, schema), "201630", "201531").collect()
        # The mean of 50, 100 and 300 is 150: week 01 has ratios 0.33 and 0.67.
        assert {(r.regionid, r.yearweek): (r.level, r.seasonal_index, r.forecast) for r in found} == {
            ("A", "201701"): (200.0, 0.5, 100.0), ("A", "201703"): (200.0, None, None), ("B", "201701"): (None, None, None),
        }


def test_errors_by_lead(spark):
    forecast = spark.createDataFrame(
        [("A", "P", 202101, "202053", 8.0), ("A", "P", 202101, "202053", 4.0), ("A", "P", 202101, "202101", float("nan")), ("A", "P", 202053, "202101", 1.0), ("A", "P", 202102, "202101", 3.0)],
        "regionid string, product string, yearweek int, planweek string, outfcst double",
    )
    current = spark.createDataFrame([("A", "P", "202101", 4.0), ("A", "P", "202101", 6.0)], "regionid string, product string, yearweek string, qty double")
    assert [tuple(r) for r in weekly.error_by_lead(forecast, current).collect()] == [("P", 1, 1, 12.0, 10.0, 2.0, 0.2)]


def test_keys_fold_once_and_for_all(spark):
    raw = ["Ａ０1", " a 01　", "a\t0 1", "", " ", None, "é-1", "2016－07"]
    df = spark.createDataFrame([(x,) for x in raw], "x string").select(fold_key("x").alias("once"), fold_key("x", drop="-").alias("week"))
    assert [tuple(r) for r in df.collect()] == [("A01", "A01")] * 3 + [(None, None)] * 3 + [("é-1", "é1"), ("2016-07", "201607")]
    assert all(r[0] == r[1] for r in df.select("once", fold_key("once")).collect())


def test_only_misspelt_rows_with_a_known_region_are_rescued(spark):
    rows = [
        ("a01", "AC1", "P", "201607", "1", NOON), ("A01", "AC1", "P", "201607", "2", NOON), ("A01", "AC1", "P", "2016-07", " 3 ", NOON),
        ("a77", "AC1", "P", "201607", "4", NOON), ("a01", "AC1", "P", "2O1607", "5", NOON), ("a01", "AC1", None, "201607", "6", NOON),
    ]
    master = spark.createDataFrame([("A01", "x"), ("A01", "y")], "regionid string, regionname string")
    found = deliveries.rescued_deliveries(spark.createDataFrame(rows, RAW), master)
    assert sorted((r.qty, r.regionid, r.yearweek, r.raw_regionid, r.raw_yearweek) for r in found.collect()) == [
        (1.0, "A01", "201607", "a01", "201607"), (3.0, "A01", "201607", "A01", "2016-07"),
    ]


def test_report_counts_an_account_once_and_binds_values(spark, scratch):
    rows = [("A", "AC1", "P", "201601", "1", NOON), ("A", "AC1", "Q", "201602", "2", NOON), ("B", "AC2", "P", "201701", "4", NOON), ("B", "AC2", "P", "201401", "8", NOON)]
    spark.createDataFrame(rows, RAW).write.parquet(f"{scratch}/sellout.parquet")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.sql_sales_report(spark, scratch).collect()}
    assert found == {
        ("A", "P", 2016): (1.0, 1), ("A", "Q", 2016): (2.0, 1), ("B", "P", 2017): (4.0, 1), ("A", None, 2016): (3.0, 1), ("B", None, 2017): (4.0, 1),
        (None, None, 2016): (3.0, 1), (None, None, 2017): (4.0, 1), (None, None, None): (7.0, 2),
    }
    text = "SELECT count(*) AS n FROM {sellout} WHERE regionid = :from_year"
    assert reports.sql_sales_report(spark, scratch, text, "x' OR '1'='1").first().n == 0


def test_report_of_shared_accounts_and_odd_rows(spark, scratch):
    # Made-up rows: an account in two regions and years, repeated and restated
    # deliveries, and rows without a key or a number.
    later = NOON + dt.timedelta(days=1)
    rows = [
        ("A", "AC1", "P", "201601", "1", NOON), ("A", "AC1", "P", "201601", "1", NOON), ("A", "AC1", "P", "201601", "5", later),
        ("A", "AC2", "P", "201653", "2", NOON), ("B", "AC1", "P", "201602", "4", NOON), ("B", "AC1", "Q", "201701", "8", NOON),
        (None, "AC3", "P", "201601", "1", NOON), ("A", "AC3", None, "201601", "1", NOON), ("A", "AC3", "P", "201601", None, NOON),
    ]
    spark.createDataFrame(rows, RAW).write.parquet(f"{scratch}/sellout.parquet")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.sql_sales_report(spark, scratch).collect()}
    assert found == {
        ("A", "P", 2016): (7.0, 2), ("B", "P", 2016): (4.0, 1), ("B", "Q", 2017): (8.0, 1), ("A", None, 2016): (7.0, 2), ("B", None, 2016): (4.0, 1),
        ("B", None, 2017): (8.0, 1), (None, None, 2016): (11.0, 2), (None, None, 2017): (8.0, 1), (None, None, None): (19.0, 2),
    }
    assert reports.sql_sales_report(spark, scratch, from_year=2018).isEmpty()

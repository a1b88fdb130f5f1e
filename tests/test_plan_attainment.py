"""Plan attainment on a few volume rows worked out by hand."""

from __future__ import annotations

from sellwise.plans.volume import plan_attainment


def test_weeks_are_distinct_and_only_full_rows_compare(spark, scratch):
    rows = [
        ("A01", "ST0001", "201501", "10", "20"),
        ("A01", "ST0001", "201501", "30", "20"),
        ("A01", "ST0001", "201502", "500", None),
        ("A01", "ST0001", "201503", "N/A", "900"),
        ("A01", "ST0001", "201560", "7", "7"),
    ]
    columns = "regionid string, productgroup string, yearweek string, volume string, target string"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/volume.parquet")
    (found,) = plan_attainment(spark, scratch).collect()
    assert (found.year, found.weeks, found.volume, found.target, found.attainment) == ("2015", 3, 540.0, 940.0, 1.0)

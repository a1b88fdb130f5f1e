"""Physical plan properties the jobs rely on at scale: broadcasts only of
measured lookups, no row expansion, pruned scans and pushed filters."""

from __future__ import annotations

from sellwise.plans import deliveries, promotions, reports, sellout, volume, weekly


def _plan(df) -> str:
    """The physical plan, as ``explain()`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_region_join_broadcasts_master(spark, small):
    plan = _plan(sellout.sellout_region_left(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_right_join_never_shuffles_sales_rows(spark, small):
    plan = _plan(sellout.sellout_region_right(spark, small))
    assert "SortMergeJoin" not in plan


def test_group_mean_rows_broadcast(spark, small):
    plan = _plan(volume.volume_with_mean(spark, small))
    assert "BroadcastHashJoin" in plan and "Window" not in plan


def test_distinct_counts_without_expand(spark, small):
    for df in (deliveries.restatement_audit(spark, small), deliveries.region_weekly_totals(spark, small)):
        assert "Expand" not in _plan(df)


def test_latest_plan_combines_before_the_shuffle(spark, small):
    plan = _plan(promotions.latest_promotion_plan(spark, small))
    assert "Window" not in plan
    assert "partial_max(struct(" in plan


def test_current_table_reduces_with_hash_aggregation(spark, small):
    plan = _plan(deliveries.current_sellout(spark, small))
    assert "Window" not in plan and "SortAggregate" not in plan
    assert "max_by(" in plan and plan.count("Exchange hashpartitioning") == 1


def test_four_week_average_shuffles_deliveries_once_and_weeks_once(spark, small):
    plan = _plan(weekly.four_week_average(spark, small))
    assert plan.count("Exchange hashpartitioning") == 2


def test_sales_report_shuffles_deliveries_once_and_only_sums_after(spark, small):
    plan = _plan(reports.sql_sales_report(spark, small))
    assert plan.count("Exchange hashpartitioning") == 3 and "distinct" not in plan


def test_join_counts_aggregate_before_joining(spark, small):
    plan = _plan(sellout.join_row_counts(spark, small))
    # Each join input is a per-key aggregate, never the raw rows.
    assert plan.count("HashAggregate") >= 6 and "Expand" not in plan


def test_sort_has_tie_breakers(spark, small):
    plan = _plan(sellout.sorted_sellout(spark, small))
    assert "rangepartitioning(regionid" in plan and "accountid" in plan.split("rangepartitioning")[1]


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(volume.high_volume(spark, small))
    assert "PushedFilters: [IsNotNull(productgroup), EqualTo(productgroup,ST0002)]" in plan
    plan = _plan(volume.select_columns(spark, small))
    assert "ReadSchema: struct<regionid:string,productgroup:string,yearweek:string>" in plan


def test_pivot_is_one_aggregation(spark, small):
    plan = _plan(promotions.measure_pivot(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1 and "pivotfirst" not in plan.lower()


def test_sort_with_fixed_ranges_is_a_global_order(spark, small):
    from sellwise.operators.ordering import sort_rows
    from sellwise.sources.tables import read_table

    df = read_table(spark, small, "sellout")
    out = sort_rows(df, ["regionid", "product", "yearweek"], partitions=5)
    assert out.rdd.getNumPartitions() == 5
    keys = [(r.regionid or "", r.regionid is not None, r.product or "", r.yearweek or "") for r in out.collect()]
    flat = [((0 if not k[1] else 1), k[0], k[2], k[3]) for k in keys]
    assert [f[:2] for f in flat] == sorted(f[:2] for f in flat)


def test_broadcast_limit_follows_the_session(spark, small):
    from sellwise.operators.joins import broadcast_limit

    df = spark.range(1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert broadcast_limit(df) == 0
        plan = _plan(sellout.sellout_region_left(spark, small))
        assert "BroadcastHashJoin" not in plan
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20MB")
        assert broadcast_limit(df) == 20 * 1024 * 1024
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
        assert broadcast_limit(df) == 64 * 1024 * 1024
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_region_totals_shuffle_rows_once(spark, small):
    plan = _plan(deliveries.region_weekly_totals(spark, small))
    # Rows shuffle once (on region, week and account); the other two
    # exchanges carry weekly partial sums and the master's names.
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert plan.count("Exchange hashpartitioning") == 3


def test_restatement_audit_shuffles_rows_once(spark, small):
    plan = _plan(deliveries.restatement_audit(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan

"""Run one job from the command line.

    python -m sellwise seasonality_index --base /data/tables --output /data/out/index
    spark-submit --py-files sellwise.zip sellwise/__main__.py region_weekly_totals \\
        --base s3a://bucket/tables --output s3a://bucket/out/region_weekly_totals
    python -m sellwise sellout_monthly_merge --base /data/landing --table /data/sellout \\
        --quarantine /data/quarantine --log /data/load-log
    SOURCE_PASSWORD=... TARGET_PASSWORD=... python -m sellwise table_sync --source-url jdbc:postgresql://a/sales \\
        --target-url jdbc:postgresql://b/sales --source forecast --target forecast --key idx --schema forecast

Most jobs read the tables under ``--base``; their result is written as Parquet to
``--output`` (replacing it), or its leading rows are printed with ``--show``. Jobs that
keep tables or move them between databases name their places instead. Passwords come
from the environment, so that no command line shows them.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from sellwise.plans import accounts, deliveries, demand, files, history, monthly, promotions, reports, seasonality, sellout, transfer, volume, weekly
from sellwise.session import build_session
from sellwise.sources import jdbc
from sellwise.sources.tables import SCHEMAS, read_table

JOBS = {
    "seasonality_index": seasonality.seasonality_index,
    "current_seasonality_index": seasonality.current_seasonality_index,
    "refine_sales": seasonality.refine_sales,
    "seasonal_ratio": seasonality.seasonal_ratio,
    "guarded_ratio": seasonality.guarded_ratio,
    "weekly_mean_ratio": seasonality.weekly_mean_ratio,
    "ratio_week_pivot": seasonality.ratio_week_pivot,
    "sellout_with_mean": seasonality.sellout_with_mean,
    "ratio_to_mean": seasonality.ratio_to_mean,
    "cap_volume": volume.cap_volume,
    "within_cap": volume.within_cap,
    "volume_quality_report": volume.volume_quality_report,
    "volume_group_stats": volume.volume_group_stats,
    "weekly_profile": volume.weekly_profile,
    "volume_with_mean": volume.volume_with_mean,
    "plan_attainment": volume.plan_attainment,
    "volume_promotion_left": volume.volume_promotion_left,
    "sorted_sellout": sellout.sorted_sellout,
    "approx_accounts_per_region": sellout.approx_accounts_per_region,
    "approx_qty_quantiles": sellout.approx_qty_quantiles,
    "sellout_group_mean_rounded": sellout.sellout_group_mean_rounded,
    "sellout_region_left": sellout.sellout_region_left,
    "join_row_counts": sellout.join_row_counts,
    "sellout_log_load": sellout.sellout_log_load,
    "reset_discount": promotions.reset_discount,
    "promotion_rate": promotions.promotion_rate,
    "latest_promotion_plan": promotions.latest_promotion_plan,
    "measure_pivot": promotions.measure_pivot,
    "forecast_accuracy": promotions.forecast_accuracy,
    "parameter_lists": promotions.parameter_lists,
    "sellout_load": deliveries.sellout_load,
    "sellout_upsert": deliveries.sellout_upsert,
    "restatement_audit": deliveries.restatement_audit,
    "delivery_lag_profile": deliveries.delivery_lag_profile,
    "late_delivery_share": deliveries.late_delivery_share,
    "region_weekly_totals": deliveries.region_weekly_totals,
    "demand_features": demand.demand_features,
    "demand_forecast": demand.demand_forecast,
    "demand_forecast_errors": demand.demand_forecast_errors,
    "demand_leaf_profile": demand.demand_leaf_profile,
    "promotion_effect": demand.promotion_effect,
    "promotion_uplift_by_depth": demand.promotion_uplift_by_depth,
    "score_clusters": demand.score_clusters,
    "csv_round_trip": files.csv_round_trip,
    "forecast_chain": transfer.forecast_chain,
    "four_week_average": weekly.four_week_average,
    "seasonal_forecast": weekly.seasonal_forecast,
    "forecast_error_by_lead": weekly.forecast_error_by_lead,
    "seasonal_profile_clusters": seasonality.seasonal_profile_clusters,
    "sellout_key_rescue": deliveries.sellout_key_rescue,
    "reporting_gaps": accounts.reporting_gaps,
    "same_store_growth": accounts.same_store_growth,
    "promotion_plan_check": promotions.promotion_plan_check,
    "sql_sales_report": reports.sql_sales_report,
}


def _connection(args: argparse.Namespace, side: str) -> jdbc.Connection:
    """The database at ``--source-url`` or ``--target-url``; the target is in the source's
    database unless its own is given."""
    side = side if getattr(args, f"{side}_url", None) else "source"
    user, password = getattr(args, f"{side}_user", None), os.environ.get(f"{side.upper()}_PASSWORD")
    return jdbc.Connection.for_url(getattr(args, f"{side}_url"), user=user, password=password)


def _monthly_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    monthly.sellout_monthly_merge(spark, args.base, args.table, args.quarantine, args.log).orderBy("month").show(1000, truncate=False)


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    history.sellout_history(spark, args.base, args.table).write.mode("overwrite").parquet(args.output)


def _model_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    demand.demand_model_refresh(spark, args.base, args.models).show(truncate=False)


def _table_copy(spark: SparkSession, args: argparse.Namespace) -> None:
    source, target = _connection(args, "source"), _connection(args, "target")
    transfer.copy_table(spark, source, args.source, target, args.target, read_partitions=args.partitions, write_partitions=args.partitions, column=args.column)


def _table_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    source, target = _connection(args, "source"), _connection(args, "target")
    changes = transfer.sync_table(spark, source, args.source, target, args.target, args.key, SCHEMAS[args.schema], max(1, args.partitions))
    changes.groupBy("change").count().show()


def _transfer(spark: SparkSession, args: argparse.Namespace) -> None:
    transfer.transfer_partitioned(spark, read_table(spark, args.base, "parameters"), _connection(args, "source"), _connection(args, "target"))


def _export_table(spark: SparkSession, args: argparse.Namespace) -> None:
    parameters = read_table(spark, args.base, "parameters")
    transfer.export_table(spark, parameters, _connection(args, "source"), args.output, args.partitions, args.column)


def _forecast_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    transfer.run_forecast_stage(spark, _connection(args, "source"), args.source, args.target, args.factor, read_partitions=args.partitions, column=args.column)


# Jobs that name their places: what runs, and the options it needs.
PLACED = {
    "sellout_monthly_merge": (_monthly_merge, ["base", "table", "quarantine", "log"]),
    "sellout_history": (_history, ["base", "table", "output"]),
    "demand_model_refresh": (_model_refresh, ["base", "models"]),
    "table_copy": (_table_copy, ["source-url", "source", "target"]),
    "table_sync": (_table_sync, ["source-url", "source", "target", "key", "schema"]),
    "table_transfer": (_transfer, ["base", "source-url"]),
    "table_export": (_export_table, ["base", "source-url", "output"]),
    "forecast_stage": (_forecast_stage, ["source-url", "source", "target"]),
}
HELP = {
    "base": "folder or URI holding <table>.parquet",
    "table": "location of the lasting sell-out table",
    "models": "folder that keeps the demand models",
    "quarantine": "location of the rejected rows",
    "log": "location of the load log",
    "source": "table to read",
    "target": "table to write",
    "key": "numeric column that is unique in both tables",
    "schema": "name of the declared schema of both tables: " + ", ".join(sorted(SCHEMAS)),
    "source-url": "JDBC URL of the database to read",
    "output": "folder or URI to write under",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m sellwise", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in sorted(JOBS):
        job = jobs.add_parser(name)
        job.add_argument("--base", required=True, help=HELP["base"])
        target = job.add_mutually_exclusive_group(required=True)
        target.add_argument("--output", help="Parquet location to write the result to")
        target.add_argument("--show", type=int, help="print this many leading rows")
    for name, (_, needed) in PLACED.items():
        job = jobs.add_parser(name)
        for option in needed:
            job.add_argument(f"--{option}", required=True, help=HELP[option])
        if "source-url" in needed:
            job.add_argument("--source-user")
            job.add_argument("--target-url", help="JDBC URL of the database to write, if another one")
            job.add_argument("--target-user")
            job.add_argument("--partitions", type=int, default=8, help="connections that read or write at once")
            job.add_argument("--column", default="yearweek", help="numeric column whose ranges are read at once")
            job.add_argument("--factor", type=float, default=transfer.STAGE_FACTOR, help="of a forecast stage")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"sellwise-{args.job}")
    if args.job in PLACED:
        PLACED[args.job][0](spark, args)
        return 0
    result = JOBS[args.job](spark, args.base)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Monthly loads into one lasting sell-out table.

A batch is what was delivered in one calendar month (UTC). ``merge_months`` takes
deliveries, finds the months that the load log lacks, keeps their invalid rows in
a quarantine, merges the valid ones into the current table and logs what each month
changed. A month in the log is done: its deliveries may come again and change
nothing. Hand over whole months.

Months that are due together are merged together, since the latest delivery of a
key wins in any order; the log still tells what each of them would have changed in
turn. Its counts come from the table as it was, so they are stored as a plan before
the merge. A load that stopped half-way goes on from that plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellwise.operators import validation
from sellwise.plans.deliveries import KEY, VALID_DELIVERIES_SQL, read_current, upsert
from sellwise.session import fresh_path, path_exists, shuffle_partitions
from sellwise.sources.tables import read_table

LOG_SCHEMA = "month string, rows long, quarantined long, new_keys long, replaced_keys long, superseded_rows long"


def delivery_month(c: str = "loaded_at") -> Column:
    """``YYYY-MM`` of a time in UTC, whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int")), "yyyy-MM")


def _logged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def planned_changes(deliveries: DataFrame, current: DataFrame | None) -> DataFrame:
    """What each month of ``deliveries`` changes when they are merged in turn into
    ``current``: one row of the load log for each month.

    Rows meet once, by natural key, and are put in order of their months there. Each
    row then only looks at the one before it, so no set of months is gathered for a key."""
    keyed = validation.valid_deliveries(deliveries).select(*KEY, "month")
    if current is not None:
        # A key that the table holds already counts as delivered before any month.
        keyed = keyed.unionByName(current.select(*KEY, F.lit("").alias("month")))
    met = keyed.repartition(shuffle_partitions(deliveries.sparkSession), *KEY)
    earlier = F.lag("month").over(Window.partitionBy(*KEY).orderBy("month"))
    delivered = met.select("month", earlier.alias("earlier")).where("month <> '' and (earlier is null or earlier <> month)")
    keys = delivered.groupBy("month").agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("earlier").isNull()).alias("new_keys"))
    rows = deliveries.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.count(validation.rejection_reason()).alias("quarantined")
    )
    counted = rows.join(keys, "month", "left").na.fill(0, ["keys", "new_keys"])
    return counted.select(
        "month",
        "rows",
        "quarantined",
        "new_keys",
        (F.col("keys") - F.col("new_keys")).alias("replaced_keys"),
        (F.col("rows") - F.col("quarantined") - F.col("keys")).alias("superseded_rows"),
    )


def merge_months(deliveries: DataFrame, table: str, quarantine: str, log: str) -> DataFrame:
    """Load every month of raw ``deliveries`` that the log lacks.

    ``table`` is the current sell-out table, continued from earlier loads.
    ``quarantine`` gets the invalid rows with their reason, partitioned by month.
    ``log`` is a folder for the plans and the log itself, which is returned: one row
    for each month ever loaded. All three are places that the caller names."""
    spark = deliveries.sparkSession
    dated = deliveries.withColumn("month", delivery_month())
    while True:
        done = {r.month for r in _logged(spark, f"{log}/done").select("month").collect()}
        due = _logged(spark, f"{log}/planned").where(~F.col("month").isin(list(done)))
        months = [r.month for r in due.select("month").collect()]
        if not months:
            fresh = dated.where(~F.col("month").isin(list(done)))
            if fresh.isEmpty():
                return _logged(spark, f"{log}/done")
            planned_changes(fresh, read_current(spark, table)).coalesce(1).write.mode("append").parquet(f"{log}/planned")
            continue
        rows = dated.where(F.col("month").isin(months))
        rejected = validation.rejected_deliveries(rows)
        rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(quarantine)
        upsert(spark, table, validation.valid_deliveries(rows))
        due.coalesce(1).write.mode("append").parquet(f"{log}/done")


def sellout_monthly_merge(
    spark: SparkSession, base: str, table: str | None = None, quarantine: str | None = None, log: str | None = None
) -> DataFrame:
    """Load all deliveries of ``sellout``, month by month, and return the load log.
    Places that are not given are new ones under the shared work folder."""
    places = [given or fresh_path(spark, name) for given, name in ((table, "sellout"), (quarantine, "quarantine"), (log, "load-log"))]
    return merge_months(read_table(spark, base, "sellout"), *places)


SELLOUT_MONTHLY_MERGE_SQL = f"""
WITH d AS (SELECT strftime(loaded_at, '%Y-%m') AS month, * FROM sellout),
v AS (SELECT strftime(loaded_at, '%Y-%m') AS month, regionid, accountid, product, yearweek FROM ({VALID_DELIVERIES_SQL})),
k AS (SELECT DISTINCT * FROM v),
f AS (SELECT *, month = min(month) OVER (PARTITION BY regionid, accountid, product, yearweek) AS fresh FROM k),
c AS (SELECT month, count(*) FILTER (WHERE fresh) AS new_keys, count(*) FILTER (WHERE NOT fresh) AS replaced_keys FROM f GROUP BY month),
r AS (SELECT month, count(*) AS valid FROM v GROUP BY month)
SELECT d.month, count(*) AS rows, count(*) - coalesce(any_value(valid), 0) AS quarantined, coalesce(any_value(new_keys), 0) AS new_keys,
       coalesce(any_value(replaced_keys), 0) AS replaced_keys,
       coalesce(any_value(valid) - any_value(new_keys) - any_value(replaced_keys), 0) AS superseded_rows
FROM d LEFT JOIN c USING (month) LEFT JOIN r USING (month) GROUP BY d.month
"""

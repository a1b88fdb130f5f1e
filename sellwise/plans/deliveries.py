"""Delivery jobs: validated load with quarantine, the current table merged
from restated deliveries, restatement audit, delivery lag and regional
weekly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellwise.functions import fold_key, is_valid_yearweek, iso_week_end_seconds
from sellwise.operators import joins, latest, validation
from sellwise.plans.sql_parts import num, valid_week
from sellwise.session import fresh_path, path_exists, shuffle_partitions
from sellwise.sources.tables import read_table

KEY = list(validation.KEY)


def load_sellout(
    spark: SparkSession, base: str, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate raw deliveries into a clean table and a quarantine table.

    Reads sell-out with its declared schema (quantity as text), writes the
    valid rows with the quantity typed to ``clean_path`` and the rejected
    rows with their reason to ``quarantine_path``. Both writes overwrite, so
    a re-run replaces both outputs. Each write is a map-only pass.
    """
    raw = read_table(spark, base, "sellout")
    validation.valid_deliveries(raw).write.mode("overwrite").parquet(clean_path)
    validation.rejected_deliveries(raw).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def sellout_load(spark: SparkSession, base: str) -> DataFrame:
    """Valid typed deliveries, after writing clean and quarantine tables
    under the shared work folder."""
    clean, _ = load_sellout(
        spark, base, fresh_path(spark, "sellout-clean"), fresh_path(spark, "sellout-quarantine")
    )
    return clean


def merge_deliveries(
    current: DataFrame | None, batch: DataFrame, partition_by: list[str] | None = None, in_order: bool = False
) -> DataFrame:
    """The current table after merging a batch of valid, typed deliveries.

    Per natural key the row with the latest delivery wins, ties to the larger
    quantity; an older delivery never replaces a newer one and merging a
    batch twice changes nothing. With ``in_order`` each partition is sorted, by
    ``partition_by`` first, and rows come out in that order.
    """
    rows = batch.select(*KEY, "qty", "loaded_at")
    if current is not None:
        rows = current.select(*KEY, "qty", "loaded_at").unionByName(rows)
    shared = partition_by or KEY
    keys = [*shared, *[k for k in KEY if k not in shared]]
    best = latest.latest_per_key(rows, keys, ["loaded_at", "qty"], partition_by=shared, in_order=in_order)
    return best.select(*KEY, "qty", "loaded_at")


# Layout of the stored current table: partitioned by year-week (last).
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("regionid", T.StringType()),
        T.StructField("accountid", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("yearweek", T.StringType()),
    ]
)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored current table, or None before the first merge."""
    if not path_exists(spark, table):
        return None
    return spark.read.schema(CURRENT_SCHEMA).parquet(table).select(*KEY, "qty", "loaded_at")


def upsert(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of valid, typed deliveries into the current table stored
    at ``table``, partitioned by year-week.

    Only the weeks the batch touches are read and rewritten: their stored rows
    and the batch are shuffled once, by ranges of week, region and account.
    The latest delivery per key is then found and written where it lies, and
    the new week partitions replace the old when all are written. Because the
    merge is a maximum, re-running a batch, or a merge interrupted half-way and
    run again, gives the same table. Returns the whole current table.
    """
    _merged(spark, table, batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "yearweek"
    ).parquet(table)
    return read_current(spark, table)


def with_touched_weeks(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """``batch`` and what ``table`` holds of its weeks, by ranges of week, region and
    account."""
    rows = batch.select(*KEY, "qty", "loaded_at")
    current = read_current(spark, table)
    if current is not None:
        weeks = [r[0] for r in rows.select("yearweek").distinct().collect()]
        rows = current.where(F.col("yearweek").isin(weeks)).unionByName(rows)
    # A fixed number of ranges: adaptive execution would merge a small batch
    # into one task that then writes every week folder in turn.
    return rows.repartitionByRange(shuffle_partitions(spark), "yearweek", "regionid", "accountid")


def _merged(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """The new rows of the weeks that ``batch`` touches, each partition in order of weeks."""
    by_week = ["yearweek", *[k for k in KEY if k != "yearweek"]]
    return latest.latest_per_key(with_touched_weeks(spark, table, batch), by_week, ["loaded_at", "qty"], in_order=True)


def sellout_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The current weekly sell-out table after merging all valid deliveries
    into a new table under the shared work folder."""
    batch = validation.valid_deliveries(read_table(spark, base, "sellout"))
    return upsert(spark, fresh_path(spark, "sellout-current"), batch)


def current_sellout(
    spark: SparkSession, base: str, partition_by: list[str] | None = None, in_order: bool = False
) -> DataFrame:
    """The merged current table, computed without writing it, shuffled on
    ``partition_by`` (a subset of the natural key; default the whole key) and, with
    ``in_order``, sorted by it within each partition."""
    valid = validation.valid_deliveries(read_table(spark, base, "sellout"))
    return merge_deliveries(None, valid, partition_by, in_order)


def rescued_deliveries(sellout: DataFrame, master: DataFrame) -> DataFrame:
    """Deliveries that only a misspelt key kept from joining the current sell-out.

    Region, product and year-week are folded (character width, case, white space;
    hyphens in the week). A row is returned if that changed one of them, the folded row
    is valid and its region is in ``master`` as stored. Keys as delivered stay in
    ``raw_`` columns; repeated rows stay."""
    keys = {"regionid": fold_key("regionid"), "product": fold_key("product"), "yearweek": fold_key("yearweek", drop="-")}
    folded = sellout.select("accountid", "qty", "loaded_at", *[F.col(k).alias(f"raw_{k}") for k in keys], *[v.alias(k) for k, v in keys.items()])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"raw_{k}"))
    valid = validation.valid_deliveries(folded.where(~same))
    known = joins.join_lookup(valid, master.select("regionid").distinct(), ["regionid"], "left_semi")
    return known.select("regionid", "accountid", "product", "yearweek", "qty", "loaded_at", *[f"raw_{k}" for k in keys])


def sellout_key_rescue(spark: SparkSession, base: str) -> DataFrame:
    """Sell-out deliveries that are usable once their keys are spelt right."""
    return rescued_deliveries(read_table(spark, base, "sellout"), read_table(spark, base, "region_master"))


def restatement_audit(spark: SparkSession, base: str) -> DataFrame:
    """Keys delivered more than once, with their first and current quantity."""
    valid = validation.valid_deliveries(read_table(spark, base, "sellout"))
    return latest.first_and_last(valid, KEY, "loaded_at", "qty", min_rows=2, partition_by=KEY)


def delivery_lag_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per sold week: deliveries, late deliveries (over 7 days after the week
    ended), and the longest and mean delay in days."""
    rows = read_table(spark, base, "sellout").where(is_valid_yearweek("yearweek"))
    lag = (
        F.unix_micros("loaded_at") - iso_week_end_seconds("yearweek") * F.lit(1_000_000)
    ) / F.lit(86_400_000_000.0)
    return (
        rows.select("yearweek", lag.alias("lag_days"))
        .groupBy("yearweek")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag_days") > 7, F.lit(1))).alias("late_rows"),
            F.max("lag_days").alias("max_lag_days"),
            F.avg("lag_days").alias("mean_lag_days"),
        )
    )


def late_delivery_share(spark: SparkSession, base: str, late_days: float = 7.0) -> DataFrame:
    """Per region: valid deliveries, those loaded more than ``late_days``
    after their week ended, and the late share, to rank regions by how late
    their data arrives."""
    valid = validation.valid_deliveries(read_table(spark, base, "sellout"))
    lag = (F.unix_micros("loaded_at") - iso_week_end_seconds("yearweek") * F.lit(1_000_000)) / F.lit(
        86_400_000_000.0
    )
    counts = valid.groupBy("regionid").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(lag > late_days, F.lit(1))).alias("late_deliveries"),
    )
    return counts.withColumn("late_share", F.col("late_deliveries") / F.col("deliveries"))


def region_weekly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Current weekly totals per listed region, with the region's name.

    The current rows are shuffled once, on region, week and account, which
    serves both the latest-delivery reduction and the per-account sum;
    totals are aggregated (one row per region and week) before they are
    joined to the master's names, reduced to one name per region.
    """
    account_week = ["regionid", "yearweek", "accountid"]
    per_account = current_sellout(spark, base, account_week).groupBy(*account_week).agg(
        F.sum("qty").alias("qty")
    )
    totals = per_account.groupBy("regionid", "yearweek").agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("accounts")
    )
    names = read_table(spark, base, "region_master").groupBy("regionid").agg(
        F.min("regionname").alias("regionname")
    )
    return joins.join_lookup(totals, names, ["regionid"], "inner").select(
        "regionid", "yearweek", "regionname", "qty", "accounts"
    )


VALID_DELIVERIES_SQL = f"""
SELECT regionid, accountid, product, yearweek, {num('qty')} AS qty, loaded_at FROM sellout
WHERE regionid IS NOT NULL AND accountid IS NOT NULL AND product IS NOT NULL
  AND coalesce({valid_week('yearweek')}, false) AND {num('qty')} IS NOT NULL
"""

SELLOUT_LOAD_SQL = VALID_DELIVERIES_SQL

SELLOUT_UPSERT_SQL = f"""
SELECT regionid, accountid, product, yearweek, qty, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY regionid, accountid, product, yearweek
                               ORDER BY loaded_at DESC, qty DESC) AS rn
  FROM ({VALID_DELIVERIES_SQL}))
WHERE rn = 1
"""

_WIDE = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "abcdefghijklmnopqrstuvwxyz"
_NARROW = "".join(chr(c) for c in range(0x21, 0x7F)).upper() + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _folded_sql(column: str) -> str:
    narrow = _NARROW.replace("'", "''")
    return f"nullif(regexp_replace(translate({column}, '{_WIDE}', '{narrow}'), '[\\s\\v\\pZ\\x{{85}}]', '', 'g'), '')"


SELLOUT_KEY_RESCUE_SQL = f"""
WITH f AS (SELECT {_folded_sql('regionid')} AS regionid, accountid, {_folded_sql('product')} AS product,
                  nullif(replace({_folded_sql('yearweek')}, '-', ''), '') AS yearweek, {num('qty')} AS qty, loaded_at,
                  regionid AS raw_regionid, product AS raw_product, yearweek AS raw_yearweek FROM sellout)
SELECT * FROM f
WHERE (regionid IS DISTINCT FROM raw_regionid OR product IS DISTINCT FROM raw_product OR yearweek IS DISTINCT FROM raw_yearweek)
  AND accountid IS NOT NULL AND product IS NOT NULL AND coalesce({valid_week('yearweek')}, false) AND qty IS NOT NULL
  AND regionid IN (SELECT regionid FROM region_master)
"""

RESTATEMENT_AUDIT_SQL = f"""
SELECT regionid, accountid, product, yearweek, count(*) AS deliveries,
       count(DISTINCT qty) AS distinct_qty,
       min(loaded_at) AS first_loaded_at, arg_min(qty, (loaded_at, qty)) AS first_qty,
       max(loaded_at) AS last_loaded_at, arg_max(qty, (loaded_at, qty)) AS last_qty
FROM ({VALID_DELIVERIES_SQL}) GROUP BY regionid, accountid, product, yearweek HAVING count(*) >= 2
"""

DELIVERY_LAG_PROFILE_SQL = f"""
WITH r AS (
  SELECT yearweek,
         (epoch_us(loaded_at) - epoch_us(
            (make_date(CAST(substr(yearweek, 1, 4) AS INTEGER), 1, 4)
             - CAST(isodow(make_date(CAST(substr(yearweek, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
             + 7 * CAST(substr(yearweek, 5, 2) AS INTEGER))::TIMESTAMP)) / 86400000000.0 AS lag_days
  FROM sellout WHERE coalesce({valid_week('yearweek')}, false))
SELECT yearweek, count(*) AS rows, count(*) FILTER (WHERE lag_days > 7) AS late_rows,
       max(lag_days) AS max_lag_days, avg(lag_days) AS mean_lag_days
FROM r GROUP BY yearweek
"""

LATE_DELIVERY_SHARE_SQL = f"""
SELECT regionid, count(*) AS deliveries,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(
            (make_date(CAST(substr(yearweek, 1, 4) AS INTEGER), 1, 4)
             - CAST(isodow(make_date(CAST(substr(yearweek, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
             + 7 * CAST(substr(yearweek, 5, 2) AS INTEGER))::TIMESTAMP)) / 86400000000.0 > 7) AS late_deliveries,
       CAST(count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(
            (make_date(CAST(substr(yearweek, 1, 4) AS INTEGER), 1, 4)
             - CAST(isodow(make_date(CAST(substr(yearweek, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
             + 7 * CAST(substr(yearweek, 5, 2) AS INTEGER))::TIMESTAMP)) / 86400000000.0 > 7) AS DOUBLE)
         / count(*) AS late_share
FROM ({VALID_DELIVERIES_SQL}) GROUP BY regionid
"""

REGION_WEEKLY_TOTALS_SQL = f"""
WITH cur AS ({SELLOUT_UPSERT_SQL}),
names AS (SELECT regionid, min(regionname) AS regionname FROM region_master GROUP BY regionid)
SELECT c.regionid, c.yearweek, n.regionname, sum(c.qty) AS qty, count(DISTINCT c.accountid) AS accounts
FROM cur c JOIN names n ON c.regionid = n.regionid
GROUP BY c.regionid, c.yearweek, n.regionname
"""

"""Every version of each sell-out figure, with the time it was valid.

The lasting table keeps one row for each key and delivery time. Versions are read
from it: a quantity that a later delivery repeats goes on, another one starts a new
version. Since an older delivery may still arrive between two equal ones, the rows
that only repeat a quantity are kept too. Batches may come in any order, and again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellwise.operators import validation
from sellwise.plans.deliveries import KEY, VALID_DELIVERIES_SQL, read_current, with_touched_weeks
from sellwise.session import fresh_path
from sellwise.sources.tables import read_table


def merge_history(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Add valid, typed deliveries to the history at ``table`` and return all versions.

    Only the weeks that the batch touches are read and written anew. Of deliveries with
    the same key and time the largest quantity counts, so a repeated batch, or one that
    stopped half-way and runs again, changes nothing."""
    rows = with_touched_weeks(spark, table, batch).groupBy(*KEY, "loaded_at").agg(F.max("qty").alias("qty"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("yearweek").parquet(table)
    return versions(read_current(spark, table))


def versions(observed: DataFrame) -> DataFrame:
    """The versions of each key, numbered from 1, from one row for each key and time.
    ``valid_to`` is the start of the next version, null for the current one. Rows are
    put in order within a natural key, which has a handful."""
    in_turn = Window.partitionBy(*KEY).orderBy("loaded_at")
    before = observed.withColumn("before", F.lag("qty").over(in_turn))
    return before.where("before is null or before <> qty").select(
        *KEY,
        F.row_number().over(in_turn).alias("version"),
        "qty",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_turn).alias("valid_to"),
    )


def known_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The sell-out as it was known at ``time``: the versions valid then."""
    valid = (F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))
    return history.where(valid).select(*KEY, "qty", F.col("valid_from").alias("known_since"))


def sellout_history(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """All versions of all sell-out figures, after adding the deliveries under ``base``
    to the history at ``table`` (by default a new one under the shared work folder)."""
    valid = validation.valid_deliveries(read_table(spark, base, "sellout"))
    return merge_history(spark, table or fresh_path(spark, "sellout-history"), valid)


SELLOUT_HISTORY_SQL = f"""
WITH o AS (SELECT regionid, accountid, product, yearweek, loaded_at, max(qty) AS qty FROM ({VALID_DELIVERIES_SQL}) GROUP BY ALL),
b AS (SELECT *, lag(qty) OVER (PARTITION BY regionid, accountid, product, yearweek ORDER BY loaded_at) AS before FROM o)
SELECT regionid, accountid, product, yearweek, row_number() OVER k AS version, qty, loaded_at AS valid_from,
       lead(loaded_at) OVER k AS valid_to
FROM b WHERE before IS DISTINCT FROM qty WINDOW k AS (PARTITION BY regionid, accountid, product, yearweek ORDER BY loaded_at)
"""

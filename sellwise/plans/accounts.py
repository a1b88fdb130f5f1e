"""Jobs that follow single accounts through the weeks: which weeks an account did not
report, and how regions grew over accounts that reported in both years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellwise.functions import is_valid_yearweek, week_name, week_number, week_part, year_part
from sellwise.operators import validation
from sellwise.plans.deliveries import SELLOUT_UPSERT_SQL, VALID_DELIVERIES_SQL, current_sellout
from sellwise.plans.sql_parts import valid_week, week_number as week_number_sql
from sellwise.session import stored
from sellwise.sources.tables import read_table


def missed_weeks(deliveries: DataFrame) -> DataFrame:
    """Runs of calendar weeks that an account of ``deliveries`` (valid ones) did not
    report, between its first week and the latest week that any account reported.

    Weeks are made distinct before they are put in order, so an account never has
    more rows than the calendar has weeks. Weeks that do not exist are left out."""
    weeks = deliveries.select("accountid", week_number("yearweek").alias("number")).where("number is not null").distinct()
    reported = stored(weeks, "reported-weeks")
    latest = reported.agg(F.max("number")).first()[0]
    following = F.lead("number").over(Window.partitionBy("accountid").orderBy("number"))
    gaps = reported.withColumn("following", following).select(
        "accountid",
        (F.col("number") + 1).alias("first"),
        (F.coalesce("following", F.lit(latest).cast("int") + 1) - 1).alias("last"),
        F.col("following").isNull().alias("open"),
    )
    return gaps.where(F.col("last") >= F.col("first")).select(
        "accountid",
        week_name("first").alias("first_week"),
        week_name("last").alias("last_week"),
        (F.col("last") - F.col("first") + 1).alias("weeks"),
        "open",
    )


def reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Weeks without a delivery for each account, to chase what is missing."""
    return missed_weeks(validation.valid_deliveries(read_table(spark, base, "sellout")))


def growth_of_same_stores(current: DataFrame) -> DataFrame:
    """Growth per region and year over accounts that reported the same week of the year
    before too. ``current`` has one row for each region, account, product and week.

    Each store week counts for its own year and, as what came before, for the next one,
    so both years meet in one grouping instead of a join of the table with itself."""
    store = ["regionid", "accountid", "yearweek"]
    weekly = current.where(is_valid_yearweek("yearweek", max_week=52)).groupBy(*store).agg(F.sum("qty").alias("qty"))
    year = year_part("yearweek").cast("int")
    sides = F.array(
        F.struct(year.alias("year"), F.col("qty").alias("qty"), F.lit(None).cast("double").alias("previous_qty")),
        F.struct((year + 1).alias("year"), F.lit(None).cast("double").alias("qty"), F.col("qty").alias("previous_qty")),
    )
    placed = weekly.select("regionid", "accountid", week_part("yearweek").alias("week"), F.explode(sides).alias("side"))
    both = placed.select("regionid", "accountid", "week", "side.*").groupBy("regionid", "accountid", "year", "week").agg(
        F.max("qty").alias("qty"), F.max("previous_qty").alias("previous_qty")
    ).where("qty is not null and previous_qty is not null")
    accounts = both.groupBy("regionid", "year", "accountid").agg(
        F.count(F.lit(1)).alias("store_weeks"), F.sum("qty").alias("qty"), F.sum("previous_qty").alias("previous_qty")
    )
    regions = accounts.groupBy("regionid", "year").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("store_weeks").alias("store_weeks"),
        F.sum("qty").alias("qty"),
        F.sum("previous_qty").alias("previous_qty"),
    )
    return regions.withColumn("growth", F.when(F.col("previous_qty") > 0, F.col("qty") / F.col("previous_qty")))


def same_store_growth(spark: SparkSession, base: str) -> DataFrame:
    """Yearly growth per region that new and lost accounts don't distort."""
    return growth_of_same_stores(current_sellout(spark, base, ["regionid", "accountid", "yearweek"]))


REPORTING_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT accountid, {week_number_sql('yearweek')} AS number FROM ({VALID_DELIVERIES_SQL})),
n AS (SELECT accountid, number + 1 AS first, lead(number) OVER (PARTITION BY accountid ORDER BY number) AS following,
             max(number) OVER () AS latest FROM r WHERE number IS NOT NULL),
g AS (SELECT accountid, first, coalesce(following - 1, latest) AS last, following IS NULL AS open FROM n)
SELECT accountid, strftime(DATE '1970-01-05' + 7 * first, '%G%V') AS first_week,
       strftime(DATE '1970-01-05' + 7 * last, '%G%V') AS last_week, last - first + 1 AS weeks, open
FROM g WHERE last >= first
"""

SAME_STORE_GROWTH_SQL = f"""
WITH s AS (SELECT regionid, accountid, CAST(substr(yearweek, 1, 4) AS INTEGER) AS year, substr(yearweek, 5, 2) AS week, sum(qty) AS qty
           FROM ({SELLOUT_UPSERT_SQL}) WHERE {valid_week('yearweek', 52)} GROUP BY ALL)
SELECT a.regionid, a.year, count(DISTINCT a.accountid) AS accounts, count(*) AS store_weeks, sum(a.qty) AS qty,
       sum(b.qty) AS previous_qty, CASE WHEN sum(b.qty) > 0 THEN sum(a.qty) / sum(b.qty) END AS growth
FROM s a JOIN s b ON a.regionid = b.regionid AND a.accountid = b.accountid AND a.week = b.week AND b.year = a.year - 1
GROUP BY a.regionid, a.year
"""

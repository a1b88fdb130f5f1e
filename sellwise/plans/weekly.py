"""Weekly series of the current sell-out: moving averages, seasonal forecasts
and how far forecasts were off by the number of weeks planned ahead.

A series is a region and product. Its weekly quantities are sums over accounts,
one row for each week, so a whole series never holds more rows than the calendar
has weeks, however many deliveries a product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellwise.functions import is_valid_yearweek, safe_divide, week_number, week_part
from sellwise.operators import cleaning, ratios
from sellwise.plans.deliveries import SELLOUT_UPSERT_SQL, current_sellout
from sellwise.plans.sql_parts import valid_week, week_number as week_number_sql
from sellwise.session import stored
from sellwise.sources.tables import read_table

SERIES_WEEK = ("regionid", "product", "yearweek")


def with_recent_mean(weekly: DataFrame, weeks: int = 4) -> DataFrame:
    """Attach to each row of a weekly series (one row for each region, product and
    existing week) ``average4week``, the mean ``qty`` of the ``weeks`` calendar weeks
    before it, and ``weeks``, how many of those have a row. Missing weeks are
    skipped; without any the mean is null."""
    before = Window.partitionBy("regionid", "product").orderBy("number").rangeBetween(-weeks, -1)
    # Numbered after the shuffle that the window needs anyway, so the number is not sent.
    numbered = weekly.repartition("regionid", "product").withColumn("number", week_number("yearweek"))
    return numbered.select(
        *weekly.columns, F.avg("qty").over(before).alias("average4week"), F.count(F.lit(1)).over(before).cast("int").alias("weeks")
    )


def four_week_average(spark: SparkSession, base: str) -> DataFrame:
    """Each series' weekly sell-out with the mean of its last four weeks, the
    average that the forecast layout carries.

    Deliveries are shuffled once, by series and week, which serves both the latest
    delivery of each account and the sum over accounts. A whole series is never in
    one place before it is down to a row for each week."""
    rows = current_sellout(spark, base, list(SERIES_WEEK), in_order=True).where(week_number("yearweek").isNotNull())
    return with_recent_mean(rows.groupBy(*SERIES_WEEK).agg(F.sum("qty").alias("qty")))


def forecast_from_level(weekly: DataFrame, train_until: str, level_from: str) -> DataFrame:
    """Forecast each series' later weeks from its recent level and its seasonality.

    ``weekly`` has one ``actual`` for each region, product and week 01 to 52. The
    level is a series' mean from ``level_from`` to ``train_until``; the seasonal index
    of a week of the year comes from all weeks up to ``train_until``. Weeks after it
    are returned with their actual, and never change a forecast. What the training
    weeks don't tell is null."""
    series = ["regionid", "product"]
    training = weekly.where(F.col("yearweek") <= train_until)
    level = training.where(F.col("yearweek") >= level_from).groupBy(*series).agg(F.avg("actual").alias("level"))
    index = ratios.index_of_refined(training.withColumnRenamed("actual", "qty")).withColumnRenamed("ratio", "seasonal_index")
    later = weekly.where(F.col("yearweek") > train_until).withColumn("week", week_part("yearweek"))
    known = later.join(level, series, "left").join(index, [*series, "week"], "left")
    return known.select(*SERIES_WEEK, "actual", "level", "seasonal_index", (F.col("level") * F.col("seasonal_index")).alias("forecast"))


def seasonal_forecast(spark: SparkSession, base: str, train_until: str = "201630", level_from: str = "201531") -> DataFrame:
    """Weekly sell-out per region and product after ``train_until``, next to its
    forecast from the level and seasonality before."""
    rows = current_sellout(spark, base).where(is_valid_yearweek("yearweek", max_week=52))
    clamped = rows.withColumn("qty", cleaning.clamp(F.col("qty"), 0, cleaning.PRODUCTION_CEILING))
    weekly = clamped.groupBy(*SERIES_WEEK).agg(F.sum("qty").alias("actual"))
    return forecast_from_level(stored(weekly, "weekly-sellout"), train_until, level_from)


def error_by_lead(forecast: DataFrame, current: DataFrame) -> DataFrame:
    """Compare forecasts with current sell-out, per product and number of calendar
    weeks between planning and selling.

    Forecast rows count when both weeks exist, planning came no later than selling
    and the forecast is a finite number. They are summed for each series, week and
    planning week, as the sell-out is for each series and week, before the two meet;
    sums without sell-out are left out."""
    week, plan = F.col("yearweek").cast("string"), F.col("planweek")
    outfcst = F.col("outfcst")
    usable = forecast.select(
        "regionid", "product", week.alias("yearweek"), "planweek", "outfcst", (week_number(week) - week_number(plan)).alias("lead_weeks")
    ).where((F.col("lead_weeks") >= 0) & ~F.isnan(outfcst) & (F.abs(outfcst) < float("inf")))
    predicted = usable.groupBy(*SERIES_WEEK, "planweek", "lead_weeks").agg(F.sum("outfcst").alias("predicted"))
    actual = current.groupBy(*SERIES_WEEK).agg(F.sum("qty").alias("actual"))
    found = predicted.join(actual, list(SERIES_WEEK)).groupBy("product", "lead_weeks").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.sum("predicted").alias("predicted_total"),
        F.sum("actual").alias("actual_total"),
        F.sum(F.abs(F.col("predicted") - F.col("actual"))).alias("abs_error"),
    )
    return found.withColumn("wape", F.when(F.col("actual_total") > 0, safe_divide("abs_error", "actual_total")))


def forecast_error_by_lead(spark: SparkSession, base: str) -> DataFrame:
    """How far the forecast table was off, per product and weeks planned ahead."""
    return error_by_lead(read_table(spark, base, "forecast"), current_sellout(spark, base))


FOUR_WEEK_AVERAGE_SQL = f"""
WITH w AS (SELECT regionid, product, yearweek, {week_number_sql('yearweek')} AS number, sum(qty) AS qty
           FROM ({SELLOUT_UPSERT_SQL}) GROUP BY ALL HAVING number IS NOT NULL)
SELECT a.regionid, a.product, a.yearweek, a.qty, avg(b.qty) AS average4week, CAST(count(b.qty) AS INTEGER) AS weeks
FROM w a LEFT JOIN w b ON a.regionid = b.regionid AND a.product = b.product AND b.number BETWEEN a.number - 4 AND a.number - 1
GROUP BY a.regionid, a.product, a.yearweek, a.qty
"""

SEASONAL_FORECAST_SQL = f"""
WITH w AS (SELECT regionid, product, yearweek, substr(yearweek, 5, 2) AS week, sum(least(greatest(qty, 0), 700000)) AS actual
           FROM ({SELLOUT_UPSERT_SQL}) WHERE {valid_week('yearweek', 52)} GROUP BY ALL),
t AS (SELECT *, floor(avg(actual) OVER (PARTITION BY regionid, product) + 0.5) AS mean FROM w WHERE yearweek <= '201630'),
l AS (SELECT regionid, product, avg(actual) AS level FROM t WHERE yearweek >= '201531' GROUP BY regionid, product),
h AS (SELECT regionid, product, week,
             CASE WHEN mean <> 0 THEN CAST(floor(actual / mean * 100 + 0.5) AS BIGINT) WHEN actual = 0 THEN 0 END AS h FROM t),
i AS (SELECT regionid, product, week, CAST((2000 * sum(h) + count(h)) // (2 * count(h)) AS DOUBLE) / 100000 AS seasonal_index
      FROM h GROUP BY regionid, product, week)
SELECT w.regionid, w.product, w.yearweek, w.actual, level, seasonal_index, level * seasonal_index AS forecast
FROM w LEFT JOIN l USING (regionid, product) LEFT JOIN i USING (regionid, product, week) WHERE w.yearweek > '201630'
"""

FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH f AS (SELECT regionid, product, CAST(yearweek AS VARCHAR) AS yearweek, planweek, outfcst FROM forecast),
p AS (SELECT regionid, product, yearweek, {week_number_sql('yearweek')} - {week_number_sql('planweek')} AS lead_weeks, sum(outfcst) AS predicted
      FROM f WHERE isfinite(outfcst) GROUP BY regionid, product, yearweek, planweek HAVING lead_weeks >= 0),
a AS (SELECT regionid, product, yearweek, sum(qty) AS actual FROM ({SELLOUT_UPSERT_SQL}) GROUP BY ALL)
SELECT product, lead_weeks, count(*) AS predictions, sum(predicted) AS predicted_total, sum(actual) AS actual_total,
       sum(abs(predicted - actual)) AS abs_error,
       CASE WHEN sum(actual) > 0 THEN sum(abs(predicted - actual)) / sum(actual) END AS wape
FROM p JOIN a USING (regionid, product, yearweek) GROUP BY product, lead_weeks
"""

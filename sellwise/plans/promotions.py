"""Jobs over promotions, promotion plans, the measures table and the job
parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.functions import parse_number, safe_divide
from sellwise.operators import aggregates, cleaning, latest
from sellwise.plans.sql_parts import num
from sellwise.sources.tables import read_table

PLAN_KEY = ("regionid", "productgroup", "item", "targetweek")
MEASURE_KEY = ("product", "item", "yearweek")


def reset_discount(spark: SparkSession, base: str) -> DataFrame:
    """Promotions with the discount zeroed where it exceeds the price."""
    return cleaning.reset_discount(read_table(spark, base, "promotion"))


def valid_discounts(spark: SparkSession, base: str) -> DataFrame:
    """Planned promotions whose discount does not exceed the price."""
    return cleaning.valid_discounts(read_table(spark, base, "promotion_plan"))


def promotion_rate(spark: SparkSession, base: str) -> DataFrame:
    """Valid planned promotions with discount as a share of price."""
    return cleaning.promotion_rate(read_table(spark, base, "promotion_plan"))


def latest_promotion_plan(spark: SparkSession, base: str) -> DataFrame:
    """The current plan per region, product group, item and promoted week."""
    plans = read_table(spark, base, "promotion_plan").withColumns(
        {"price": parse_number("price"), "discount": parse_number("discount")}
    )
    best = latest.latest_per_key(plans, PLAN_KEY, ["planweek", "discount", "price"])
    return best.select(*PLAN_KEY, "planweek", "price", "discount")


def _rates(promotions: DataFrame, side: str) -> DataFrame:
    """Region, group, week and rate of promotions with a usable price and discount."""
    rate = F.when(F.col("price") == 0, F.lit(0.0)).otherwise(safe_divide("discount", "price"))
    return promotions.where("discount <= price").select("regionid", "productgroup", "yearweek", rate.alias(side))


def plan_against_run(plans: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per region, product group and week: planned and run promotions side by side.

    ``plans`` has one row for each item, ``promotions`` may repeat rows; prices and
    discounts are numbers in both. The two are stacked and grouped once, so a key with
    many rows on both sides never multiplies them."""
    planned = _rates(plans.withColumnRenamed("targetweek", "yearweek"), "planned")
    run = _rates(promotions.select("regionid", "productgroup", "yearweek", "price", "discount").distinct(), "run")
    both = planned.unionByName(run, allowMissingColumns=True).groupBy("regionid", "productgroup", "yearweek").agg(
        F.count("planned").alias("planned_items"), F.avg("planned").alias("planned_rate"),
        F.count("run").alias("promotions"), F.avg("run").alias("run_rate"),
    )
    status = F.when(F.col("promotions") == 0, "not_run").when(F.col("planned_items") == 0, "unplanned").otherwise("both")
    return both.select("regionid", "productgroup", "yearweek", status.alias("status"), "planned_items", "planned_rate", "promotions", "run_rate")


def promotion_plan_check(spark: SparkSession, base: str) -> DataFrame:
    """What ran as planned, what never ran and what ran unplanned."""
    run = read_table(spark, base, "promotion").withColumns({"price": parse_number("price"), "discount": parse_number("discount")})
    return plan_against_run(latest_promotion_plan(spark, base), run)


def measure_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Real and predicted quantities side by side per product, item and week."""
    return aggregates.pivot_sum(
        read_table(spark, base, "measures"),
        MEASURE_KEY,
        "measure",
        ["REAL_QTY", "PREDICTION_QTY"],
        parse_number("sales"),
        names=["real_qty", "prediction_qty"],
    )


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Totals, absolute error and WAPE of predictions per product and item."""
    weeks = measure_pivot(spark, base).where(
        F.col("real_qty").isNotNull() & F.col("prediction_qty").isNotNull()
    )
    totals = weeks.groupBy("product", "item").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("real_qty").alias("real_total"),
        F.sum("prediction_qty").alias("prediction_total"),
        F.sum(F.abs(F.col("prediction_qty") - F.col("real_qty"))).alias("abs_error"),
    )
    return totals.withColumn("wape", safe_divide("abs_error", "real_total"))


def parameter_lists(spark: SparkSession, base: str) -> DataFrame:
    """Sorted values of every job parameter."""
    return aggregates.parameter_lists(read_table(spark, base, "parameters"))


RESET_DISCOUNT_SQL = f"""
SELECT regionid, productgroup, yearweek, {num('price')} AS price, {num('discount')} AS discount,
       CASE WHEN {num('discount')} > {num('price')} THEN 0.0 ELSE {num('discount')} END AS new_discount
FROM promotion
"""

VALID_DISCOUNTS_SQL = f"""
SELECT * FROM (SELECT regionid, productgroup, item, targetweek, planweek,
                      {num('price')} AS price, {num('discount')} AS discount FROM promotion_plan)
WHERE discount <= price
"""

PROMOTION_RATE_SQL = f"""
SELECT *, CASE WHEN price = 0 THEN 0.0 ELSE discount / price END AS promotion_rate
FROM ({VALID_DISCOUNTS_SQL})
"""

LATEST_PROMOTION_PLAN_SQL = f"""
SELECT regionid, productgroup, item, targetweek, planweek, price, discount FROM (
  SELECT *, row_number() OVER (PARTITION BY regionid, productgroup, item, targetweek
            ORDER BY planweek DESC NULLS LAST, discount DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM (SELECT regionid, productgroup, item, targetweek, planweek,
               {num('price')} AS price, {num('discount')} AS discount FROM promotion_plan))
WHERE rn = 1
"""

PROMOTION_PLAN_CHECK_SQL = f"""
WITH p AS (SELECT regionid, productgroup, targetweek AS yearweek, CASE WHEN price = 0 THEN 0 ELSE discount / price END AS rate
           FROM ({LATEST_PROMOTION_PLAN_SQL}) WHERE discount <= price),
d AS (SELECT DISTINCT regionid, productgroup, yearweek, {num('price')} AS price, {num('discount')} AS discount FROM promotion),
r AS (SELECT regionid, productgroup, yearweek, CASE WHEN price = 0 THEN 0 ELSE discount / price END AS rate FROM d WHERE discount <= price),
a AS (SELECT regionid, productgroup, yearweek, count(*) AS n, avg(rate) AS rate FROM p GROUP BY ALL),
b AS (SELECT regionid, productgroup, yearweek, count(*) AS n, avg(rate) AS rate FROM r GROUP BY ALL)
SELECT coalesce(a.regionid, b.regionid) AS regionid, coalesce(a.productgroup, b.productgroup) AS productgroup,
       coalesce(a.yearweek, b.yearweek) AS yearweek,
       CASE WHEN b.n IS NULL THEN 'not_run' WHEN a.n IS NULL THEN 'unplanned' ELSE 'both' END AS status,
       coalesce(a.n, 0) AS planned_items, a.rate AS planned_rate, coalesce(b.n, 0) AS promotions, b.rate AS run_rate
FROM a FULL JOIN b ON a.regionid IS NOT DISTINCT FROM b.regionid AND a.productgroup IS NOT DISTINCT FROM b.productgroup
                  AND a.yearweek IS NOT DISTINCT FROM b.yearweek
"""

MEASURE_PIVOT_SQL = f"""
SELECT product, item, yearweek,
       sum(CASE WHEN measure = 'REAL_QTY' THEN {num('sales')} END) AS real_qty,
       sum(CASE WHEN measure = 'PREDICTION_QTY' THEN {num('sales')} END) AS prediction_qty
FROM measures GROUP BY product, item, yearweek
"""

FORECAST_ACCURACY_SQL = f"""
SELECT product, item, count(*) AS weeks, sum(real_qty) AS real_total,
       sum(prediction_qty) AS prediction_total,
       sum(abs(prediction_qty - real_qty)) AS abs_error,
       CASE WHEN sum(real_qty) <> 0 THEN sum(abs(prediction_qty - real_qty)) / sum(real_qty) END AS wape
FROM ({MEASURE_PIVOT_SQL}) WHERE real_qty IS NOT NULL AND prediction_qty IS NOT NULL
GROUP BY product, item
"""

PARAMETER_LISTS_SQL = """
SELECT param_category, param_name,
       list_sort(coalesce(list(param_value) FILTER (WHERE param_value IS NOT NULL), [])) AS param_values
FROM parameters GROUP BY param_category, param_name
"""

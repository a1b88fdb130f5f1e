"""Jobs over raw sell-out deliveries: sorts, filters, group means, sketches,
region joins and the log parser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.functions import parse_number
from sellwise.operators import aggregates, cleaning, joins, ordering
from sellwise.plans.sql_parts import num, round_half_up, valid_week
from sellwise.sources.logs import parse_lines
from sellwise.sources.tables import read_table

# Production ceiling for one delivery row's weekly quantity.
CEILING = 700_000


def _sellout(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sellout")


def sorted_sellout(spark: SparkSession, base: str) -> DataFrame:
    """All rows ordered by region, product and year-week text."""
    return ordering.sort_rows(
        _sellout(spark, base),
        ["regionid", "product", "yearweek"],
        tie_breakers=["accountid", "loaded_at", "qty"],
    )


def mixed_sort(spark: SparkSession, base: str) -> DataFrame:
    """Rows by region ascending, product descending, year-week ascending."""
    rows = _sellout(spark, base).select("regionid", "product", "yearweek", "qty")
    return ordering.sort_rows(
        rows, ["regionid", "product", "yearweek"], descending=["product"], tie_breakers=["qty"]
    )


def first_row(spark: SparkSession, base: str) -> DataFrame:
    """The earliest delivered PRODUCT1 row above the ceiling, if any."""
    rows = _sellout(spark, base).where(
        (F.col("product") == "PRODUCT1") & (parse_number("qty") > CEILING)
    )
    order = [F.col(c).asc_nulls_first() for c in ("loaded_at", "regionid", "accountid", "yearweek", "qty")]
    return ordering.first_rows(rows, 1, order)


def approx_accounts_per_region(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct delivering accounts per region."""
    return aggregates.approx_distinct(_sellout(spark, base), ["regionid"], "accountid", "accounts")


def approx_qty_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of quantity per product."""
    return aggregates.approx_quantiles(
        _sellout(spark, base), ["product"], "qty", [0.5, 0.95], ["p50", "p95"]
    )


def keyed_sales(spark: SparkSession, base: str) -> DataFrame:
    """Rows above 1,000 units with a region-product key."""
    return cleaning.keyed_sales(_sellout(spark, base))


def with_week(spark: SparkSession, base: str) -> DataFrame:
    """Region, product and week part of every row."""
    return cleaning.with_week(_sellout(spark, base))


def scope_sales(spark: SparkSession, base: str) -> DataFrame:
    """PRODUCT1 and PRODUCT2 rows from 2015, without week 53."""
    return cleaning.scope_sales(_sellout(spark, base))


def sellout_group_mean_rounded(spark: SparkSession, base: str) -> DataFrame:
    """Mean quantity per region and product, to two decimals."""
    return aggregates.group_mean(
        _sellout(spark, base), ["regionid", "product"], "qty", output="avg_qty", digits=2
    )


def sellout_region_inner(spark: SparkSession, base: str) -> DataFrame:
    """Sell-out rows of regions in the master, with the region name."""
    return joins.with_region(_sellout(spark, base), read_table(spark, base, "region_master"), "inner")


def sellout_region_left(spark: SparkSession, base: str) -> DataFrame:
    """Sell-out rows with the region name, null for unknown regions."""
    return joins.with_region(_sellout(spark, base), read_table(spark, base, "region_master"), "left")


def sellout_region_right(spark: SparkSession, base: str) -> DataFrame:
    """Matched sell-out rows plus master regions without sales."""
    return joins.with_region(_sellout(spark, base), read_table(spark, base, "region_master"), "right")


def join_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Inner and left join row counts of volume-promotion and sellout-region."""
    vp = joins.join_counts(
        read_table(spark, base, "volume"),
        read_table(spark, base, "promotion"),
        ["regionid", "productgroup", "yearweek"],
        "volume_promotion",
    )
    sr = joins.join_counts(
        _sellout(spark, base), read_table(spark, base, "region_master"), ["regionid"], "sellout_region"
    )
    both = vp.select(F.lit(0).alias("__one"), "*").unionByName(
        sr.select(F.lit(0).alias("__one"), "*"), allowMissingColumns=True
    )
    names = vp.columns + sr.columns
    return both.groupBy("__one").agg(*[F.max(c).alias(c) for c in names]).drop("__one")


def sellout_log_load(spark: SparkSession, base: str) -> DataFrame:
    """Raw log lines split into region, product, year-week and quantity."""
    return parse_lines(read_table(spark, base, "sellout_log"))


SORTED_SELLOUT_SQL = """
SELECT * FROM sellout
ORDER BY regionid NULLS FIRST, product NULLS FIRST, yearweek NULLS FIRST
"""

MIXED_SORT_SQL = """
SELECT regionid, product, yearweek, qty FROM sellout
ORDER BY regionid ASC NULLS FIRST, product DESC NULLS LAST, yearweek ASC NULLS FIRST
"""

FIRST_ROW_SQL = f"""
SELECT * FROM sellout WHERE product = 'PRODUCT1' AND {num('qty')} > 700000
ORDER BY loaded_at, regionid NULLS FIRST, accountid, yearweek NULLS FIRST, qty NULLS FIRST
LIMIT 1
"""

KEYED_SALES_SQL = f"""
SELECT regionid || product AS key, regionid, product, yearweek, {num('qty')} AS qty
FROM sellout WHERE {num('qty')} > 1000
"""

WITH_WEEK_SQL = "SELECT regionid, product, substr(yearweek, 5, 2) AS week FROM sellout"

SCOPE_SALES_SQL = f"""
SELECT * FROM sellout WHERE product IN ('PRODUCT1', 'PRODUCT2') AND {valid_week('yearweek', 52)}
  AND TRY_CAST(substr(yearweek, 1, 4) AS INTEGER) >= 2015
"""

SELLOUT_GROUP_MEAN_ROUNDED_SQL = f"""
SELECT regionid, product, {round_half_up(f"avg({num('qty')})", 2)} AS avg_qty
FROM sellout GROUP BY regionid, product
"""

SELLOUT_REGION_INNER_SQL = """
SELECT m.regionname, s.product, s.yearweek, s.qty
FROM sellout s JOIN region_master m ON s.regionid = m.regionid
"""

SELLOUT_REGION_LEFT_SQL = SELLOUT_REGION_INNER_SQL.replace(" JOIN ", " LEFT JOIN ")

SELLOUT_REGION_RIGHT_SQL = SELLOUT_REGION_INNER_SQL.replace(" JOIN ", " RIGHT JOIN ")

JOIN_ROW_COUNTS_SQL = """
SELECT
  (SELECT count(*) FROM volume v JOIN promotion p ON v.regionid = p.regionid
     AND v.productgroup = p.productgroup AND v.yearweek = p.yearweek) AS volume_promotion_inner,
  (SELECT count(*) FROM volume v LEFT JOIN promotion p ON v.regionid = p.regionid
     AND v.productgroup = p.productgroup AND v.yearweek = p.yearweek) AS volume_promotion_left,
  (SELECT count(*) FROM sellout s JOIN region_master m ON s.regionid = m.regionid) AS sellout_region_inner,
  (SELECT count(*) FROM sellout s LEFT JOIN region_master m ON s.regionid = m.regionid) AS sellout_region_left
"""

SELLOUT_LOG_LOAD_SQL = """
SELECT CASE WHEN len(p) >= 1 THEN p[1] END AS regionid,
       CASE WHEN len(p) >= 2 THEN p[2] END AS product,
       CASE WHEN len(p) >= 3 THEN p[3] END AS yearweek,
       CASE WHEN len(p) >= 4 THEN p[4] END AS qty
FROM (SELECT string_split(line, chr(9)) AS p FROM sellout_log)
"""

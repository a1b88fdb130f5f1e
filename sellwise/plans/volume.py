"""Jobs over the weekly volume table: projections, null handling, caps,
group statistics, the weekly profile and the promotion joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellwise.functions import is_valid_yearweek, parse_number, safe_divide, year_part
from sellwise.operators import aggregates, cleaning, joins, ordering, ratios
from sellwise.plans.sql_parts import num, round_half_up, valid_week
from sellwise.sources.tables import read_table

VOLUME_COLUMNS = ("regionid", "productgroup", "yearweek", "volume", "target")

# Declared layout of a volume row with the product group as the product.
VOLUME_RECORD = T.StructType(
    [
        T.StructField("regionid", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("yearweek", T.StringType(), True),
        T.StructField("volume", T.DoubleType(), True),
    ]
)


def _volume(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "volume")


def cap_volume(spark: SparkSession, base: str) -> DataFrame:
    """Volume rows with ``volume_capped``, the volume capped at 700,000."""
    return cleaning.cap(_volume(spark, base), "volume", output="volume_capped")


def cap_volume_in_place(spark: SparkSession, base: str) -> DataFrame:
    """Volume rows with the volume replaced by its capped number."""
    return cleaning.cap(_volume(spark, base), "volume")


def within_cap(spark: SparkSession, base: str) -> DataFrame:
    """Volume rows at or below the ceiling."""
    return cleaning.within_cap(_volume(spark, base), "volume")


def rename_columns(spark: SparkSession, base: str) -> DataFrame:
    """Four volume columns, ``productgroup`` renamed to ``product``."""
    mapping = {"regionid": "regionid", "productgroup": "product", "yearweek": "yearweek", "volume": "volume"}
    return cleaning.rename_columns(_volume(spark, base), mapping)


def conform_schema(spark: SparkSession, base: str) -> DataFrame:
    """Volume rows under the declared record layout, volume as a number."""
    return cleaning.conform(_volume(spark, base), VOLUME_RECORD, {"product": "productgroup"})


def select_columns(spark: SparkSession, base: str) -> DataFrame:
    """Region, product group and year-week of every volume row."""
    return cleaning.select_columns(_volume(spark, base), ["regionid", "productgroup", "yearweek"])


def high_volume(spark: SparkSession, base: str) -> DataFrame:
    """Rows of product group ST0002 with volume above 150,000."""
    return cleaning.high_volume(_volume(spark, base))


def rows_with_nulls_in(spark: SparkSession, base: str) -> DataFrame:
    """Rows missing volume or target."""
    return cleaning.rows_with_nulls(_volume(spark, base), ["volume", "target"])


def rows_with_any_null(spark: SparkSession, base: str) -> DataFrame:
    """Rows missing any value."""
    return cleaning.rows_with_nulls(_volume(spark, base))


def fill_missing_all(spark: SparkSession, base: str) -> DataFrame:
    """Every null replaced by the text 0."""
    return cleaning.fill_missing(_volume(spark, base), "0")


def fill_missing_measures(spark: SparkSession, base: str) -> DataFrame:
    """Null volume and target replaced by the text 0."""
    return cleaning.fill_missing(_volume(spark, base), "0", ["volume", "target"])


def drop_incomplete(spark: SparkSession, base: str) -> DataFrame:
    """Rows without any null."""
    return cleaning.drop_incomplete(_volume(spark, base))


def valid_yearweek(spark: SparkSession, base: str) -> DataFrame:
    """Complete rows whose year-week has six characters."""
    return cleaning.valid_yearweek(_volume(spark, base))


def volume_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """One-row quality summary of the volume table."""
    return aggregates.quality_report(_volume(spark, base))


def top_volume_rows(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the largest parsed volumes, in order."""
    parsed = _volume(spark, base).withColumn("volume", parse_number("volume"))
    order = [F.col("volume").desc()] + [
        F.col(c).asc_nulls_first() for c in ("regionid", "productgroup", "yearweek", "target")
    ]
    return ordering.first_rows(parsed.where(F.col("volume").isNotNull()), n, order)


def volume_group_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean volume per region and product group."""
    return aggregates.group_mean(
        _volume(spark, base), ["regionid", "productgroup"], "volume", output="mean_volume"
    )


def volume_group_stats(spark: SparkSession, base: str) -> DataFrame:
    """Row count and mean volume per region and product group."""
    return aggregates.group_stats(
        _volume(spark, base), ["regionid", "productgroup"], "volume", output="mean_volume"
    )


def weekly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean volume per region, product group and week of year, sorted."""
    return aggregates.weekly_profile(_volume(spark, base))


def volume_with_mean(spark: SparkSession, base: str) -> DataFrame:
    """Every volume row with the mean volume of its region and product group."""
    parsed = _volume(spark, base).select(
        "regionid", "productgroup", "yearweek", parse_number("volume").alias("volume")
    )
    return ratios.with_group_mean(
        parsed, ["regionid", "productgroup"], "volume", output="mean_volume"
    ).select("regionid", "productgroup", "yearweek", "volume", "mean_volume")


def plan_attainment(spark: SparkSession, base: str) -> DataFrame:
    """Per region, product group and year: distinct weeks reported, total
    volume, total target and attainment, over rows with a valid year-week;
    unparsable numbers add nothing. Attainment is volume over target of the
    rows that have both, null for a zero target."""
    volume, target = F.col("volume"), F.col("target")
    rows = _volume(spark, base).where(is_valid_yearweek("yearweek")).select(
        "regionid",
        "productgroup",
        "yearweek",
        parse_number("volume").alias("volume"),
        parse_number("target").alias("target"),
    )
    weekly = rows.groupBy("regionid", "productgroup", "yearweek").agg(
        F.sum(volume).alias("volume"),
        F.sum(target).alias("target"),
        F.sum(F.when(target.isNotNull(), volume)).alias("planned_volume"),
        F.sum(F.when(volume.isNotNull(), target)).alias("met_target"),
    )
    totals = weekly.groupBy("regionid", "productgroup", year_part("yearweek").alias("year")).agg(
        F.count(F.lit(1)).alias("weeks"),
        *[F.sum(c).alias(c) for c in ("volume", "target", "planned_volume", "met_target")],
    )
    return totals.withColumn("attainment", safe_divide("planned_volume", "met_target")).drop(
        "planned_volume", "met_target"
    )


def volume_promotion_inner(spark: SparkSession, base: str) -> DataFrame:
    """Volume rows matched with their promotions."""
    return joins.with_promotions(
        _volume(spark, base), read_table(spark, base, "promotion"), "inner"
    )


def volume_promotion_left(spark: SparkSession, base: str) -> DataFrame:
    """Volume rows with their promotions, or null price and discount."""
    return joins.with_promotions(
        _volume(spark, base), read_table(spark, base, "promotion"), "left"
    )


CAP_VOLUME_SQL = f"""
SELECT *, CASE WHEN {num('volume')} > 700000 THEN 700000.0 ELSE {num('volume')} END AS volume_capped
FROM volume
"""

CAP_VOLUME_IN_PLACE_SQL = f"""
SELECT regionid, productgroup, yearweek,
       CASE WHEN {num('volume')} > 700000 THEN 700000.0 ELSE {num('volume')} END AS volume, target
FROM volume
"""

WITHIN_CAP_SQL = f"SELECT * FROM volume WHERE {num('volume')} <= 700000"

RENAME_COLUMNS_SQL = "SELECT regionid, productgroup AS product, yearweek, volume FROM volume"

CONFORM_SCHEMA_SQL = f"""
SELECT regionid, productgroup AS product, yearweek, {num('volume')} AS volume FROM volume
"""

SELECT_COLUMNS_SQL = "SELECT regionid, productgroup, yearweek FROM volume"

HIGH_VOLUME_SQL = f"SELECT * FROM volume WHERE productgroup = 'ST0002' AND {num('volume')} > 150000"

ROWS_WITH_NULLS_IN_SQL = "SELECT * FROM volume WHERE volume IS NULL OR target IS NULL"

ROWS_WITH_ANY_NULL_SQL = """
SELECT * FROM volume WHERE regionid IS NULL OR productgroup IS NULL OR yearweek IS NULL
   OR volume IS NULL OR target IS NULL
"""

FILL_MISSING_ALL_SQL = """
SELECT coalesce(regionid, '0') AS regionid, coalesce(productgroup, '0') AS productgroup,
       coalesce(yearweek, '0') AS yearweek, coalesce(volume, '0') AS volume,
       coalesce(target, '0') AS target
FROM volume
"""

FILL_MISSING_MEASURES_SQL = """
SELECT regionid, productgroup, yearweek, coalesce(volume, '0') AS volume,
       coalesce(target, '0') AS target
FROM volume
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM volume WHERE regionid IS NOT NULL AND productgroup IS NOT NULL
   AND yearweek IS NOT NULL AND volume IS NOT NULL AND target IS NOT NULL
"""

VALID_YEARWEEK_SQL = f"SELECT * FROM ({DROP_INCOMPLETE_SQL}) WHERE length(yearweek) = 6"

VOLUME_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE regionid IS NULL) AS null_regionid,
       count(*) FILTER (WHERE productgroup IS NULL) AS null_productgroup,
       count(*) FILTER (WHERE yearweek IS NULL) AS null_yearweek,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       count(*) FILTER (WHERE target IS NULL) AS null_target,
       count(*) FILTER (WHERE yearweek IS NOT NULL AND NOT coalesce({valid_week('yearweek')}, false)) AS bad_yearweek,
       count(*) FILTER (WHERE volume IS NOT NULL AND {num('volume')} IS NULL) AS bad_volume,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM volume)) AS repeated_rows
FROM volume
"""

TOP_VOLUME_ROWS_SQL = f"""
SELECT regionid, productgroup, yearweek, {num('volume')} AS volume, target FROM volume
WHERE {num('volume')} IS NOT NULL
ORDER BY volume DESC, regionid NULLS FIRST, productgroup NULLS FIRST, yearweek NULLS FIRST,
         target NULLS FIRST
LIMIT 20
"""

VOLUME_GROUP_MEAN_SQL = f"""
SELECT regionid, productgroup, avg({num('volume')}) AS mean_volume
FROM volume GROUP BY regionid, productgroup
"""

VOLUME_GROUP_STATS_SQL = f"""
SELECT regionid, productgroup, count(*) AS rows, avg({num('volume')}) AS mean_volume
FROM volume GROUP BY regionid, productgroup
"""

WEEKLY_PROFILE_SQL = f"""
SELECT regionid, productgroup, substr(yearweek, 5, 2) AS week,
       {round_half_up(f"avg({num('volume')})", 2)} AS mean_volume
FROM volume GROUP BY regionid, productgroup, substr(yearweek, 5, 2)
ORDER BY regionid NULLS FIRST, productgroup NULLS FIRST, week NULLS FIRST
"""

VOLUME_WITH_MEAN_SQL = f"""
WITH v AS (SELECT regionid, productgroup, yearweek, {num('volume')} AS volume FROM volume),
m AS (SELECT regionid, productgroup, avg(volume) AS mean_volume FROM v GROUP BY regionid, productgroup)
SELECT v.regionid, v.productgroup, v.yearweek, v.volume, m.mean_volume
FROM v JOIN m ON v.regionid IS NOT DISTINCT FROM m.regionid
             AND v.productgroup IS NOT DISTINCT FROM m.productgroup
"""

PLAN_ATTAINMENT_SQL = f"""
WITH parsed AS (
  SELECT regionid, productgroup, yearweek, {num('volume')} AS v, {num('target')} AS t
  FROM volume WHERE coalesce({valid_week('yearweek')}, false)
)
SELECT regionid, productgroup, substr(yearweek, 1, 4) AS year, count(DISTINCT yearweek) AS weeks,
       sum(v) AS volume, sum(t) AS target,
       CASE WHEN sum(t) FILTER (v IS NOT NULL) <> 0
            THEN sum(v) FILTER (t IS NOT NULL) / sum(t) FILTER (v IS NOT NULL) END AS attainment
FROM parsed GROUP BY regionid, productgroup, substr(yearweek, 1, 4)
"""

VOLUME_PROMOTION_INNER_SQL = """
SELECT v.regionid, v.productgroup, v.yearweek, v.volume, v.target, p.price, p.discount
FROM volume v JOIN promotion p
  ON v.regionid = p.regionid AND v.productgroup = p.productgroup AND v.yearweek = p.yearweek
"""

VOLUME_PROMOTION_LEFT_SQL = VOLUME_PROMOTION_INNER_SQL.replace(" JOIN ", " LEFT JOIN ")

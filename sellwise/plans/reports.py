"""Reports that a caller writes as SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellwise.operators.sql import run_sql
from sellwise.plans.deliveries import SELLOUT_UPSERT_SQL, current_sellout

# Yearly sell-out per region and product, with subtotals per region and year, per
# year, and a grand total. An account that sells several products counts once in a
# subtotal, so those are summed for each account first. Within a region, product and
# year an account has one row already, so there its rows are simply counted.
YEARLY_SALES_REPORT = """
WITH yearly AS (
  SELECT regionid, product, CAST(substr(yearweek, 1, 4) AS INT) AS year, accountid, sum(qty) AS qty
  FROM {sellout} GROUP BY regionid, product, CAST(substr(yearweek, 1, 4) AS INT), accountid),
summed AS (
  SELECT regionid, product, year, grouping_id() AS level, sum(qty) AS qty, if(grouping(accountid) = 1, count(*), 1) AS accounts
  FROM yearly WHERE year >= :from_year
  GROUP BY GROUPING SETS ((regionid, product, year), (regionid, year, accountid), (year, accountid), (accountid)))
SELECT regionid, product, year, sum(qty) AS qty, sum(accounts) AS accounts
FROM summed GROUP BY level, regionid, product, year
"""


def sql_sales_report(spark: SparkSession, base: str, text: str = YEARLY_SALES_REPORT, from_year: int = 2015) -> DataFrame:
    """Run the SQL ``text`` over the current sell-out, named ``{sellout}`` in it, with
    ``from_year`` bound to ``:from_year``. Values are bound, never read as SQL.

    The rows of an account's product, which are at most its weeks, lie together, so
    that sums over them need no further shuffle."""
    current = current_sellout(spark, base, ["regionid", "product", "accountid"], in_order=True)
    return run_sql(spark, text, {"from_year": from_year}, sellout=current)


SQL_SALES_REPORT_SQL = f"""
SELECT regionid, product, year, sum(qty) AS qty, count(DISTINCT accountid) AS accounts
FROM (SELECT *, CAST(substr(yearweek, 1, 4) AS INTEGER) AS year FROM ({SELLOUT_UPSERT_SQL}))
WHERE year >= 2015 GROUP BY GROUPING SETS ((regionid, product, year), (regionid, year), (year), ())
"""

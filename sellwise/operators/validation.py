"""Row validation of sell-out deliveries.

A delivery is valid when its natural key is present, its year-week is six
ASCII digits with week 01..53 and its quantity parses. Invalid rows carry the
first rule they fail, so every input row ends up in exactly one of the two
outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwise.functions import is_valid_yearweek, parse_number

KEY = ("regionid", "accountid", "product", "yearweek")
REASONS = ("missing_key", "bad_yearweek", "bad_qty")


def rejection_reason(qty_col: str = "qty") -> Column:
    """The first failed rule of a delivery row, or null for a valid row."""
    missing = F.col("regionid").isNull() | F.col("accountid").isNull() | F.col("product").isNull()
    good_week = F.coalesce(is_valid_yearweek("yearweek"), F.lit(False))
    return (
        F.when(missing, F.lit("missing_key"))
        .when(~good_week, F.lit("bad_yearweek"))
        .when(parse_number(qty_col).isNull(), F.lit("bad_qty"))
    )


def valid_deliveries(df: DataFrame) -> DataFrame:
    """Valid rows with the quantity parsed to a double; other columns as
    delivered."""
    cols = [parse_number("qty").alias("qty") if c == "qty" else F.col(c) for c in df.columns]
    return df.where(rejection_reason().isNull()).select(*cols)


def rejected_deliveries(df: DataFrame) -> DataFrame:
    """Invalid rows as delivered, with the ``reason`` they were rejected."""
    return df.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())

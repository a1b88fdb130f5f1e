"""Declared schemas of the sell-out tables and a reader that applies them.

Every table is read with its declared schema rather than an inferred one, so a
column that arrives as text (quantities, prices, scores) stays text until an
operator parses it exactly once. Reading by name from a base folder lets the
same job run over any copy of the tables (local folder, HDFS, object store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


SELLOUT = T.StructType(
    [
        T.StructField("regionid", T.StringType(), True),
        T.StructField("accountid", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("yearweek", T.StringType(), True),
        T.StructField("qty", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)
SELLOUT_LOG = _strings("line")
VOLUME = _strings("regionid", "productgroup", "yearweek", "volume", "target")
REGION_MASTER = _strings("regionid", "regionname")
PROMOTION = _strings("regionid", "productgroup", "yearweek", "price", "discount")
PROMOTION_PLAN = _strings(
    "regionid", "productgroup", "item", "targetweek", "planweek", "price", "discount"
)
MEASURES = _strings("product", "item", "yearweek", "measure", "sales")
DEMAND = _strings(
    "regionid", "product", "item", "yearweek", "qty", "holiday", "promotion", "pro_percent"
)
SCORES = T.StructType(
    [
        T.StructField("scoreid", T.LongType(), True),
        T.StructField("sw", T.StringType(), True),
        T.StructField("db", T.StringType(), True),
        T.StructField("and", T.StringType(), True),
    ]
)
FORECAST = T.StructType(
    [
        T.StructField("idx", T.LongType(), True),
        T.StructField("salesid", T.StringType(), True),
        T.StructField("item", T.StringType(), True),
        T.StructField("yearweek", T.IntegerType(), True),
        T.StructField("week", T.StringType(), True),
        T.StructField("average4week", T.DoubleType(), True),
        T.StructField("infcst", T.DoubleType(), True),
        T.StructField("outfcst", T.DoubleType(), True),
        T.StructField("regionid", T.StringType(), True),
        T.StructField("productgroup", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("planweek", T.StringType(), True),
    ]
)
PARAMETERS = _strings("param_category", "param_name", "param_value")

SCHEMAS: dict[str, T.StructType] = {
    "sellout": SELLOUT,
    "sellout_log": SELLOUT_LOG,
    "volume": VOLUME,
    "region_master": REGION_MASTER,
    "promotion": PROMOTION,
    "promotion_plan": PROMOTION_PLAN,
    "measures": MEASURES,
    "demand": DEMAND,
    "scores": SCORES,
    "forecast": FORECAST,
    "parameters": PARAMETERS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (a folder or any Hadoop URI)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a sell-out table stored as Parquet, with its declared schema."""
    try:
        schema = SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}") from None
    return spark.read.schema(schema).parquet(table_path(base, name))

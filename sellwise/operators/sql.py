"""SQL over DataFrames without registering global names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL ``text`` in which ``{name}`` refers to the DataFrame
    passed as ``name=...``; ``args`` binds named parameters (``:name``).

    The DataFrames are bound for this statement only, so concurrent jobs in
    one session cannot overwrite each other's views. Nested ``FROM``
    subqueries are flattened by the optimizer like any other plan.
    """
    return spark.sql(text, args=args, **tables)

"""Weekly retail sell-out analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators (``operators``), typed readers and
writers for files and databases (``sources``), column expressions shared by
them (``functions``), the batch jobs built from them (``plans``) and the
streaming jobs over the delivery feed (``streaming``).
"""

__version__ = "0.1.0"

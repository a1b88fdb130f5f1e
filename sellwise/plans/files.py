"""File round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellwise.session import fresh_path
from sellwise.sources import csv
from sellwise.sources.tables import read_table


def csv_round_trip(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the volume table as one headed CSV file into ``folder`` (default:
    a new folder under the shared work folder), replacing it, and read it
    back with every column as text."""
    folder = folder or fresh_path(spark, "volume-csv")
    csv.write_csv(read_table(spark, base, "volume"), folder, files=1)
    return csv.read_csv(spark, folder, multiline=True)


CSV_ROUND_TRIP_SQL = "SELECT * FROM volume"

"""Headerless delimited log lines.

Lines are split on the delimiter only: no quoting, no trimming, carriage
returns and spaces stay in the fields. A field the line lacks is null, an
empty field is the empty string, and fields past the named ones are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SELLOUT_LOG_FIELDS = ("regionid", "product", "yearweek", "qty")


def parse_lines(
    lines: DataFrame,
    columns: Sequence[str] = SELLOUT_LOG_FIELDS,
    sep: str = "\t",
    line_col: str = "line",
) -> DataFrame:
    """Split each line into the named fields."""
    parts = F.split(F.col(line_col), re.escape(sep), -1)
    return lines.select(*[F.get(parts, i).alias(name) for i, name in enumerate(columns)])


def read_log(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = SELLOUT_LOG_FIELDS,
    sep: str = "\t",
) -> DataFrame:
    """Read text files of log lines (any Hadoop URI) and split them.

    Lines end at a newline only, so a carriage return before it stays in the
    last field.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_lines(lines, columns, sep, line_col="value")

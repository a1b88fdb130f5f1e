"""Sorts and top-k.

A global sort range-partitions its input on sampled boundaries; rows with
equal sort keys land in one partition. The sorts here therefore take the
remaining columns as tie-breakers wherever the order among equal keys is
free, so a hot key (one product holding a large share of the rows) is spread
over several range partitions instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_rows(
    df: DataFrame,
    cols: Sequence[str],
    descending: Sequence[str] = (),
    tie_breakers: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Sort ascending on ``cols`` (nulls first), except the columns named in
    ``descending`` (nulls last). Other columns, or ``tie_breakers``, order the
    rows with equal keys.

    ``partitions`` fixes the number of sorted output partitions (ranges of
    the order), so each range stays a size one task can sort; by default the
    session's shuffle partition count applies.
    """
    order: list[Column] = [
        F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_first()
        for c in cols
    ]
    rest = tie_breakers if tie_breakers is not None else [c for c in df.columns if c not in cols]
    order += [F.col(c).asc_nulls_first() for c in rest]
    if partitions:
        return df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return df.orderBy(*order)


def first_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The leading ``n`` rows under ``order``; an empty input gives an empty
    result. Planned as a per-partition top-k merged on the driver, so only
    ``n`` rows per task move."""
    return df.orderBy(*order).limit(n)

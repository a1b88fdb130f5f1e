"""Projections, filters, casts, fills and caps.

All of these are narrow transformations: no shuffle, and Catalyst pushes the
filters and the column selection into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellwise.functions import is_number_text, is_valid_yearweek, parse_number, week_part, year_part

# Production ceiling for one week's volume of one series.
PRODUCTION_CEILING = 700_000


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep only ``cols``, in that order."""
    return df.select(*cols)


def high_volume(
    df: DataFrame,
    group: str = "ST0002",
    above: float = 150_000,
    group_col: str = "productgroup",
    value_col: str = "volume",
) -> DataFrame:
    """Rows of one product group whose parsed value is strictly above ``above``."""
    return df.where((F.col(group_col) == group) & (parse_number(value_col) > above))


def cast_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse text columns to doubles in place; text that is no number is null."""
    return df.withColumns({c: parse_number(c) for c in cols})


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def rows_with_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows where any of ``cols`` (default: every column) is null."""
    return df.where(any_null(list(cols) if cols else df.columns))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null in any column. NaN and empty text count as present,
    which is why this is not ``na.drop``."""
    return df.where(~any_null(df.columns))


def fill_missing(
    df: DataFrame, value: str = "0", cols: Sequence[str] | None = None
) -> DataFrame:
    """Replace nulls in ``cols`` (default: every column) by ``value``.

    Uses a per-column mapping so a column of another type is never skipped
    silently: the fill value is cast to each column's type.
    """
    targets = list(cols) if cols else df.columns
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in targets}
    )


def valid_yearweek(df: DataFrame, col: str = "yearweek", length: int = 6) -> DataFrame:
    """Complete rows whose year-week is exactly ``length`` characters long.

    Only the length is checked, counted in characters; digits and week range
    are not.
    """
    return drop_incomplete(df).where(F.length(col) == length)


def capped(c: Column, upper: float = PRODUCTION_CEILING) -> Column:
    """``upper`` above the ceiling, else the value; null stays null."""
    return F.when(c > upper, F.lit(float(upper))).otherwise(c)


def cap(
    df: DataFrame,
    col: str = "volume",
    upper: float = PRODUCTION_CEILING,
    output: str | None = None,
) -> DataFrame:
    """Parse ``col`` and cap it at ``upper``.

    With ``output`` the capped number is appended under that name and the
    source column is left as it is; without, ``col`` is replaced.
    """
    target = output or col
    parsed = df.withColumn(target, parse_number(col))
    return parsed.withColumn(target, capped(F.col(target), upper))


def within_cap(
    df: DataFrame, col: str = "volume", upper: float = PRODUCTION_CEILING
) -> DataFrame:
    """Rows whose parsed value is at most ``upper``; unparsable rows drop."""
    return df.where(parse_number(col) <= upper)


def clamp(c: Column, lower: float, upper: float) -> Column:
    """Clamp to ``lower..upper`` keeping null as null (``least``/``greatest``
    would turn a null into a bound)."""
    return (
        F.when(c < lower, F.lit(float(lower)))
        .when(c > upper, F.lit(float(upper)))
        .otherwise(c)
    )


def refine_sales(
    df: DataFrame,
    lower: float = 0,
    upper: float = PRODUCTION_CEILING,
    skip_week: int = 53,
    col: str = "qty",
    drop_unparsed: bool = False,
) -> DataFrame:
    """Prepare sell-out for seasonal statistics.

    Keeps rows whose year-week is six ASCII digits with a week below
    ``skip_week`` (so week 53 and malformed keys drop), parses ``col`` once
    and clamps it to ``lower..upper``. ``drop_unparsed`` also drops rows
    whose quantity is not a number, tested on the text before parsing.
    """
    keep = is_valid_yearweek("yearweek", max_week=skip_week - 1)
    if drop_unparsed:
        keep = keep & is_number_text(col)
    parsed = df.where(keep).select("regionid", "product", "yearweek", parse_number(col).alias(col))
    return parsed.withColumn(col, clamp(F.col(col), lower, upper))


def reset_discount(df: DataFrame) -> DataFrame:
    """Parse price and discount; ``new_discount`` is 0 where the discount
    exceeds the price, else the discount (also when the price is null)."""
    parsed = df.select(
        "regionid",
        "productgroup",
        "yearweek",
        parse_number("price").alias("price"),
        parse_number("discount").alias("discount"),
    )
    price, discount = F.col("price"), F.col("discount")
    return parsed.withColumn(
        "new_discount", F.when(discount > price, F.lit(0.0)).otherwise(discount)
    )


def valid_discounts(df: DataFrame) -> DataFrame:
    """Rows whose parsed discount and price are present and discount <= price."""
    parsed = df.withColumns(
        {"price": parse_number("price"), "discount": parse_number("discount")}
    )
    return parsed.where(F.col("discount") <= F.col("price"))


def promotion_rate(df: DataFrame) -> DataFrame:
    """Valid discounts with ``promotion_rate = discount / price`` (0 for a
    zero price)."""
    valid = valid_discounts(df)
    return valid.withColumn(
        "promotion_rate",
        F.when(F.col("price") == 0, F.lit(0.0)).otherwise(
            F.col("discount") / F.col("price")
        ),
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project onto the keys of ``mapping`` (in order), renamed to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def conform(
    df: DataFrame, schema: T.StructType, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Project onto a declared schema.

    ``mapping`` gives the source column of each target field (default: the
    same name). Numeric targets are parsed from text, so unparsable cells
    become null instead of failing the job.
    """
    mapping = mapping or {}
    cols = []
    for field in schema.fields:
        src = F.col(mapping.get(field.name, field.name))
        if isinstance(field.dataType, T.StringType):
            value = src.cast("string")
        elif isinstance(field.dataType, T.NumericType):
            value = parse_number(src).cast(field.dataType)
        else:
            value = src.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def with_week(df: DataFrame) -> DataFrame:
    """Region, product and the two-character week part of the year-week."""
    return df.select("regionid", "product", week_part("yearweek").alias("week"))


def keyed_sales(df: DataFrame, above: float = 1000) -> DataFrame:
    """Rows with a parsed quantity strictly above ``above``, with a combined
    region-product key (no separator)."""
    parsed = df.select(
        F.concat("regionid", "product").alias("key"),
        "regionid",
        "product",
        "yearweek",
        parse_number("qty").alias("qty"),
    )
    return parsed.where(F.col("qty") > above)


def scope_sales(
    df: DataFrame,
    from_year: int = 2015,
    skip_week: int = 53,
    products: Sequence[str] = ("PRODUCT1", "PRODUCT2"),
) -> DataFrame:
    """Rows of the listed products from ``from_year`` on, valid weeks below
    ``skip_week`` only."""
    return df.where(
        F.col("product").isin(list(products))
        & is_valid_yearweek("yearweek", max_week=skip_week - 1)
        & (year_part("yearweek").try_cast("int") >= from_year)
    )

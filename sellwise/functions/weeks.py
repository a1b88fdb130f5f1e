"""Year-week keys: ``YYYYWW`` text, the week numbered as in ISO 8601."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_yearweek(c: str | Column, max_week: int = 53) -> Column:
    """Six ASCII digits whose last two lie in 01..``max_week``.

    Null for a null year-week, so a filter on it drops the row.
    """
    if not 1 <= max_week <= 99:
        raise ValueError("max_week must lie in 1..99")
    x = _col(c)
    week = F.substring(x, 5, 2).try_cast("int")
    return x.rlike(r"^[0-9]{6}\z") & (week >= 1) & (week <= max_week)


def week_part(c: str | Column) -> Column:
    """Characters 5 and 6 of the year-week (fewer when the text is shorter)."""
    return F.substring(_col(c), 5, 2)


def year_part(c: str | Column) -> Column:
    """Characters 1 to 4 of the year-week."""
    return F.substring(_col(c), 1, 4)


def _week1_monday(year: Column) -> Column:
    """Day number of the Monday of ISO week 1: the week that holds January 4."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    iso_dow = ((F.dayofweek(jan4) + 5) % 7) + 1  # Monday 1 .. Sunday 7
    return F.unix_date(jan4) - (iso_dow - 1)


def week_number(c: str | Column) -> Column:
    """Number of an existing ISO 8601 week, counted without a break across year
    ends; null for other text. Week 53 exists in long years only."""
    x = _col(c)
    year = year_part(x).try_cast("int")
    week = week_part(x).try_cast("int")
    monday = _week1_monday(year)
    # Year 9999 has no following year to measure it by; it is a short one.
    long_year = _week1_monday(F.least(year + 1, F.lit(9999))) - monday > 364
    exists = is_valid_yearweek(x) & ((week <= 52) | long_year)
    return F.when(exists, F.floor((monday + (week - 1) * 7) / 7).cast("int"))


def week_name(number: str | Column) -> Column:
    """The ``YYYYWW`` text of a week that ``week_number`` gave this number."""
    # Day 4 of the epoch was a Monday; a week belongs to the year of its Thursday.
    thursday = F.date_from_unix_date(_col(number) * 7 + 7)
    return F.concat(F.lpad(F.year(thursday).cast("string"), 4, "0"), F.lpad(F.weekofyear(thursday).cast("string"), 2, "0"))


def iso_week_end_seconds(c: str | Column) -> Column:
    """Seconds since the epoch of 00:00 UTC on the Monday after ISO week YYYY-WW.

    Week 1 is the week holding January 4, so its Monday is January 4 minus
    the ISO weekday of January 4 plus one. The week ends 7 * WW days after
    that Monday. Works on day numbers, so the session time zone plays no part.
    Expects a valid year-week; other text gives null.
    """
    x = _col(c)
    year = F.substring(x, 1, 4).try_cast("int")
    week = F.substring(x, 5, 2).try_cast("int")
    end_day = _week1_monday(year) + week * 7
    return F.when(x.rlike(r"^[0-9]{6}\z"), end_day.cast("long") * 86400)

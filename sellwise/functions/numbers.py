"""Reading numbers out of delivered text, and the rounding rules of the jobs.

Sell-out files carry quantities as text: padded, with decimals, exponents,
thousands separators, ``N/A``, ``NaN`` and empty strings. A value counts as a
number only when, after trimming spaces, it is an optional sign, digits, an
optional fraction and an optional exponent. Everything else is null, so a job
never fails on a bad cell and never turns ``NaN`` text into a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent (ASCII only).
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number; null for null."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """The text as a double, or null when it is not a plain decimal number.

    ``try_cast`` keeps the expression safe under ANSI mode as well.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals, as a double.

    Spark's ``round`` on a double rounds the decimal value of the double, so
    1.005 becomes 1.01, matching the half-up rule on the shown digits.
    """
    return F.round(_col(c), digits).cast("double")


def math_round(c: str | Column) -> Column:
    """Nearest whole number, ties toward positive infinity: floor(x + 0.5)."""
    return F.floor(_col(c) + F.lit(0.5)).cast("double")


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null (ANSI-safe)."""
    d = _col(den)
    return F.when(d != 0, _col(num).cast("double") / d.cast("double"))

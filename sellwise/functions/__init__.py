"""Column expressions shared by the operators: number parsing, rounding and
year-week handling. Everything here returns a ``Column`` and stays inside the
JVM, so it takes part in whole-stage code generation."""

from sellwise.functions.keys import fold_key
from sellwise.functions.numbers import (
    NUMBER_PATTERN,
    half_up,
    is_number_text,
    math_round,
    parse_number,
    safe_divide,
)
from sellwise.functions.weeks import (
    iso_week_end_seconds,
    is_valid_yearweek,
    week_name,
    week_number,
    week_part,
    year_part,
)

__all__ = [
    "fold_key",
    "NUMBER_PATTERN",
    "half_up",
    "is_number_text",
    "math_round",
    "parse_number",
    "safe_divide",
    "iso_week_end_seconds",
    "is_valid_yearweek",
    "week_name",
    "week_number",
    "week_part",
    "year_part",
]

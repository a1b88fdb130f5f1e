"""Fragments for the plain-SQL statements of what the jobs return.

The statements are written for an engine with POSIX ``regexp_matches``
(DuckDB), over the tables registered as views under their own names.
"""


def num(col: str) -> str:
    """SQL for the text ``col`` parsed as a number, or NULL."""
    return (
        f"(CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$') "
        f"THEN CAST(trim({col}) AS DOUBLE) END)"
    )


def valid_week(col: str, max_week: int = 53) -> str:
    """SQL predicate: six ASCII digits with a week in 01..max_week."""
    return (
        f"(regexp_matches({col}, '^[0-9]{{6}}$') AND TRY_CAST(substr({col}, 5, 2) AS INTEGER) "
        f"BETWEEN 1 AND {max_week})"
    )


def round_half_up(expr: str, digits: int) -> str:
    """SQL rounding half away from zero on the shortest decimal form of the
    double (its text), so 33923.505 rounds up like the decimal it shows."""
    return (
        f"CAST(round(CAST(CAST(CAST({expr} AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"
    )


def week_number(col: str) -> str:
    """SQL for the number of the existing ISO week ``col``, counted without a
    break across year ends, or NULL."""
    year = f"CAST(substr({col}, 1, 4) AS INTEGER)"
    monday = f"(date_trunc('week', make_date({year}, 1, 4))::DATE + 7 * (CAST(substr({col}, 5, 2) AS INTEGER) - 1))::DATE"
    exists = f"CASE WHEN {valid_week(col)} THEN isoyear({monday}) = {year} ELSE false END"
    return f"(CASE WHEN {exists} THEN CAST(floor(date_diff('day', DATE '1970-01-01', {monday}) / 7.0) AS INTEGER) END)"

"""Date and TIMESTAMP_NTZ helpers. All results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    equal_null,
    expr,
    least,
    length,
    lit,
    raise_error,
    timestamp_diff,
    to_date,
    trunc,
    when,
)

# Days per month in a non-leap year, indexed by month number.
_MONTH_LENGTHS = (0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def parse_int_date(column: str, strict: bool = False) -> Column:
    """Parse a yyyyMMdd integer as a date, returning null unless it is a valid eight-digit date.

    With ``strict``, an invalid eight-character value raises instead: it looks like a date, so it
    indicates corrupt data rather than a placeholder such as 0.

    The date parts are extracted arithmetically, which is several times faster than casting to a
    string and using a date formatter.
    """
    quoted_col = f"`{column}`"
    month = f"int({quoted_col} div 100 % 100)"
    day = f"{quoted_col} % 100"
    is_valid_non_leap = (
        f"({quoted_col} - 1) % 100 < get(array{_MONTH_LENGTHS}, {month})"
    )
    # 29 February in a year divisible by 4, or by 400 for century years.
    is_leap_day = (
        f"{quoted_col} % if({quoted_col} % 1000000 = 229, 4000000, 40000) = 229"
    )
    parsed_date = expr(f"""
        if({quoted_col} >= 10000000 AND {quoted_col} <= 99999999 AND ({is_valid_non_leap} OR {is_leap_day}),
           make_date(int({quoted_col} div 10000), {month}, {day}), NULL)""")
    if not strict:
        return parsed_date
    raw_text = col(quoted_col).cast("string")
    error_message = concat(lit(f"{column} is no real day: "), raw_text)
    return coalesce(
        parsed_date, when(length(raw_text) == 8, raise_error(error_message))
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, discarding any time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'")


def null_if_future(column: str, as_of: datetime) -> Column:
    """Replace dates later than the ``as_of`` date with null."""
    date = col(column)
    return when(date <= to_date(timestamp_ntz_literal(as_of)), date)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``, or return ``undated`` if it is null."""
    return expr(f"coalesce(left(string(`{date_col}`), 7), 'undated')")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference between two timestamps after truncating both to whole seconds."""
    origin = timestamp_ntz_literal(datetime.min)
    return timestamp_diff("SECOND", origin, end) - timestamp_diff(
        "SECOND", origin, start
    )


def is_after_any(column: str, *other_columns: str) -> Column:
    """Return true if ``column`` is later than any of the others. Null comparisons are false."""
    earliest = least(*other_columns) if len(other_columns) > 1 else col(*other_columns)
    return equal_null(col(column) > earliest, lit(True))

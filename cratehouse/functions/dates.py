"""Date and time expressions. Timestamps are UTC ``timestamp_ntz``, independent of session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    dayofweek,
    get,
    hour,
    lit,
    minute,
    month,
    overlay,
    quarter,
    rpad,
    second,
    timestamp_add,
    trunc,
    weekofyear,
    when,
    year,
)

# English month and weekday names; the week starts on Sunday.
MONTH_NAMES = "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER".split()
DAY_NAMES = "SUNDAY MONDAY TUESDAY WEDNESDAY THURSDAY FRIDAY SATURDAY".split()


def timestamp_literal(value: date) -> Column:
    """Convert a datetime, or a date at midnight, to a literal that supports predicate pushdown."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_key(time_col: Column | str) -> Column:
    """Return the month as a yyyymm integer."""
    return year(time_col) * 100 + month(time_col)


def date_key(time_col: Column | str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return month_key(time_col) * 100 + dayofmonth(time_col)


def order_day() -> Column:
    """Cast ``order_date`` to a date, aliased as ``order_day``."""
    return col("order_date").cast("date").alias("order_day")


def order_month_start() -> Column:
    """Truncate ``order_date`` to the first day of the month, aliased as ``month_start``."""
    return trunc(col("order_date").cast("date"), "month").alias("month_start")


def day_start(time_col: str) -> Column:
    """Truncate a timestamp to the day."""
    return col(time_col).cast("date").cast("timestamp_ntz")


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(time_col), day_start(time_col))


def truncate_to_seconds(time_col: str) -> Column:
    """Drop the fractional seconds from a timestamp."""
    second_of_day = hour(time_col) * 3600 + minute(time_col) * 60 + second(time_col)
    return timestamp_add("SECOND", second_of_day, day_start(time_col))


def format_iso_timestamp(time_col: str) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2026-04-01T08:05:09.000Z``."""
    # date_format converts through the session time zone, which would shift times in a DST gap.
    text = overlay(col(time_col).cast("string"), lit("T"), 11)
    with_point = when(text.contains("."), text).otherwise(concat(text, lit(".")))
    return concat(rpad(with_point, len("2026-04-01T08:05:09.000"), "0"), lit("Z"))


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension attributes. Uses the ISO week but the calendar year."""
    weekday = dayofweek(date_col)
    return {
        "date_key": date_key(date_col),
        "date_value": date_col,
        "day_of_month": dayofmonth(date_col),
        "day_of_week_num": weekday,
        "day_name": get(lit(DAY_NAMES), weekday - 1),
        "week_of_year": weekofyear(date_col),
        "month_num": month(date_col),
        "month_name": get(lit(MONTH_NAMES), month(date_col) - 1),
        "quarter_num": quarter(date_col),
        "year_num": year(date_col),
        "is_weekend": when(weekday.isin(1, 7), "Y").when(date_col.isNotNull(), "N"),
    }

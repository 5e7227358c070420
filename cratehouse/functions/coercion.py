"""Type coercion for the string values of JSON payload fields. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    floor,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)

# Validate before casting: Spark's casts also accept "NaN", "1d", hexadecimal and non-ASCII digits.
NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# ISO 8601. Captures the local time without fractional seconds, and the UTC offset.
ISO_TIME = (
    r"\A(\d{4}-\d\d-\d\d(?:\z|T\d\d:\d\d(?::\d\d|(?![.,]))))(?:[.,]\d+)?"
    r"(?:Z|([+-](?:0\d|1[0-7])(?::?[0-5]\d)?))?\z"
)


def _is_whole(text: Column) -> Column:
    """Check whether a numeric string is an integer after applying its exponent. A cast would round."""
    digits = regexp_replace(text, r"[eE].*|\D", "")
    significant_len = length(rtrim(digits, lit("0")))
    integer_len = length(regexp_extract(text, r"\A[+-]?(\d*)", 1))
    exponent = regexp_extract(text, r"[eE](.*)", 1).try_cast("double")
    return (significant_len == 0) | (
        significant_len <= integer_len + coalesce(exponent, lit(0))
    )


def as_number(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as a number of type ``sql_type``.

    Decimals are rounded to their scale, half away from zero. A bigint must have an integer value:
    ``7.0`` is valid, ``7.5`` is not.
    """
    if sql_type == "bigint":
        return when(text.rlike(r"\A\d{1,18}\z"), text.cast("bigint")).when(
            text.rlike(NUMBER) & _is_whole(text),
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    return when(text.rlike(NUMBER), text.try_cast(sql_type))


def as_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp to UTC, truncated to seconds. The default zone is UTC."""
    local_time = regexp_extract(text, ISO_TIME, 1).try_cast("timestamp_ntz")
    source_tz = concat(lit("UTC"), regexp_extract(text, ISO_TIME, 2))
    return convert_timezone(source_tz, lit("UTC"), local_time)


def round_to_cents(amount: Column, sql_type: str) -> Column:
    """Round a double to cents, ties toward positive infinity, matching the clients that post orders.

    Rounding uses the binary floating-point value: 1.005 is stored slightly lower and rounds to 1.00.
    """
    cents = amount * 100 + 0.5
    rounded_cents = when(F.abs(cents) < 1e15, floor(cents)).cast("decimal(18,0)")
    return (rounded_cents / 100).try_cast(sql_type)

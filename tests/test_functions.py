from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat_ws

from cratehouse.functions.cleaning import display_name
from cratehouse.functions.coercion import as_number, as_utc_time
from cratehouse.functions.dates import (
    calendar_attributes,
    hour_start,
    format_iso_timestamp,
    truncate_to_seconds,
)
from cratehouse.session import changed_settings


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over ``value`` gives each expected result."""

    def assert_cases(expression, cases: dict, sql_type: str = "string") -> None:
        df = spark.createDataFrame(
            [(raw_value,) for raw_value in cases], "given string"
        )
        df = df.withColumn("value", col("given").cast(sql_type))
        # This time zone has a DST gap from 02:00 to 03:00 on 8 March 2026.
        with changed_settings(
            spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
        ):
            assert dict(df.select("given", expression).collect()) == cases

    return assert_cases


def test_display_name_trims_only_ascii_spaces(check):
    cases = {
        " a  é ": "A  É",
        "\ta\u00a0": "\tA\u00a0",
        "ผัก": "ผัก",
        "  ": None,
        None: None,
    }
    check(display_name("value"), cases)


def test_bigint_coercion_accepts_only_integers_in_range(check):
    valid_cases = {"7": 7, "7.0": 7, "+7e2": 700, "-9223372036854775808": -(2**63)}
    invalid_inputs = [
        "7.5",
        "9223372036854775808",
        "1e19",
        "",
        " 7",
        "7\n",
        "0x7",
        "7d",
        "true",
        None,
    ]
    valid_cases |= {"700e-2": 7, "0.07e2": 7, "-0.0": 0, "7." + "0" * 50: 7}
    invalid_inputs += ["7.00000000000000000001", "6." + "9" * 50, "701e-2", "1e-30"]
    check(
        as_number(col("value"), "bigint"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_decimals_round_half_away_from_zero(check):
    cases = {
        "-0.005": Decimal("-0.01"),
        "999.994": Decimal("999.99"),
        "999.995": None,
        "NaN": None,
    }
    check(as_number(col("value"), "decimal(5,2)"), cases)


def test_timestamps_are_parsed_to_utc_and_truncated_to_seconds(check):
    valid_cases = {
        "2026-03-08": datetime(2026, 3, 8),
        "2026-03-08T02:30": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:59.9999999Z": datetime(2026, 3, 8, 2, 30, 59),
        "2026-03-08T02:30:00+07:00": datetime(2026, 3, 7, 19, 30),
        "2026-12-31T23:30-0145": datetime(2027, 1, 1, 1, 15),
    }
    invalid_inputs = [
        "2026",
        "2026-3-8",
        "2026-02-29",
        "2026-03-08Z",
        "2026-03-08T02:30.5",
        "now",
        None,
        "2026-03-08T02:61:00",
        "2026-03-08T02:30:00+25:00",
    ]
    check(as_utc_time(col("value")), valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamp_truncation_and_formatting_ignore_session_time_zone(check):
    dst_gap = "2026-03-08 02:30:09.1239"
    pre_epoch = "1969-12-31 23:59:59.5"
    truncation_cases = {
        dst_gap: datetime(2026, 3, 8, 2, 30, 9),
        pre_epoch: datetime(1969, 12, 31, 23, 59, 59),
    }
    check(
        truncate_to_seconds("value"), truncation_cases | {None: None}, "timestamp_ntz"
    )
    check(hour_start("value"), {dst_gap: datetime(2026, 3, 8, 2)}, "timestamp_ntz")
    format_cases = {
        dst_gap: "2026-03-08T02:30:09.123Z",
        pre_epoch: "1969-12-31T23:59:59.500Z",
        "2026-01-01": "2026-01-01T00:00:00.000Z",
    }
    check(format_iso_timestamp("value"), format_cases | {None: None}, "timestamp_ntz")


def test_calendar_attributes_use_iso_week_and_calendar_year(check):
    attributes = calendar_attributes(col("value"))
    cases = {
        "2025-12-29": "20251229 2025-12-29 29 2 MONDAY 1 12 DECEMBER 4 2025 N",
        "2027-01-03": "20270103 2027-01-03 3 1 SUNDAY 53 1 JANUARY 1 2027 Y",
        None: "",
    }
    check(concat_ws(" ", *attributes.values()), cases, "date")

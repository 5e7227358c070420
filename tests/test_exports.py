import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from cratehouse import periods
from cratehouse.plans import reports, warehouse
from cratehouse.plans.half_year_close import CLOSING_DAY
from cratehouse.plans.reports.exports import parse_number_or_default
from tests.markets import make_header, make_clean_market
from tests.support import SQL_FILES, connect_duckdb, collect_tuples


def read_json_export(directory: Path) -> list[dict]:
    part_files = sorted(directory.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


@pytest.mark.parametrize(
    ("value", "number"),
    [
        (7, 7),
        ("7.5", 7.5),
        ("-2", -2),
        ("week", 90),
        (None, 90),
        ("inf", 90),
        ("NaN", 90),
    ],
)
def test_invalid_number_falls_back_to_default(value, number):
    assert parse_number_or_default(value, 90) == number


def test_daily_sales_window_starts_at_midnight_with_no_upper_bound(
    spark, export, tmp_path
):
    dates = ["2030-01-01", "2026-06-27T23:59:59", "2026-06-28T00:00:00", None]
    orders = [
        make_header(n, day, total_amount=5, total_discount=7)
        for n, day in enumerate(dates)
    ]
    reports.sales_daily(
        spark, export(ord_hdr=orders), str(tmp_path / "out"), CLOSING_DAY, "2"
    )
    metrics = {
        "GROSS_AMOUNT": 5,
        "TOTAL_DISCOUNT": 7,
        "NET_AMOUNT": -2,
        "ORDER_COUNT": 1,
    }
    expected = [{"ORDER_DAY": day, **metrics} for day in ("2026-06-28", "2030-01-01")]
    assert read_json_export(tmp_path / "out") == expected


@pytest.mark.parametrize("limit", [37, "-1", "1e12"])
def test_order_line_extract_is_written_newest_first(
    spark, messy, scattered, tmp_path, limit
):
    output = str(tmp_path / "out")
    result_df = reports.order_line_extract(
        spark, messy, output, CLOSING_DAY, limit=limit
    )
    reference_rows = (
        connect_duckdb(messy)
        .sql(SQL_FILES["order_line_extract"].read_text())
        .fetchall()
    )
    expected = [
        (*row[:3], row[3].isoformat())
        for row in reference_rows[: max(int(float(limit)), 0)]
    ]

    exported_records = read_json_export(tmp_path / "out")
    assert [tuple(record.values())[:4] for record in exported_records] == expected
    assert all(
        list(record) == [name.upper() for name in result_df.columns]
        for record in exported_records
    )
    assert [row[:3] for row in result_df.collect()] == [row[:3] for row in expected]


def test_trailing_window_prunes_older_month_partitions(spark, export, tmp_path):
    source = export(
        ord_hdr=[make_header(1, "2025-02-03"), make_header(2, "2026-06-01")]
    )
    warehouse.fact_order(spark, source, str(tmp_path))
    (old_file,) = tmp_path.glob("dw_fact_order/*/order_month=202502/*.parquet")
    # Deliberately corrupted for the test: reading this file would fail the job.
    old_file.write_bytes(b"not parquet")
    recent_sales_df = reports.sales_daily(spark, str(tmp_path), as_of=CLOSING_DAY)
    assert collect_tuples(recent_sales_df, "order_day") == [(date(2026, 6, 1),)]


def test_export_as_of_defaults_to_current_date(spark, export, monkeypatch):
    source = export(
        ord_hdr=[make_header(1, "2031-03-01"), make_header(2, "2031-03-02")]
    )
    for today, expected_days in ((date(2031, 3, 8), 2), (date(2031, 3, 9), 1)):
        monkeypatch.setattr(periods, "today", lambda today=today: today)
        assert reports.sales_daily(spark, source, days=7).count() == expected_days


def test_export_does_not_overwrite_existing_directory(spark, export, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        reports.sales_daily(spark, export(**make_clean_market()), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"

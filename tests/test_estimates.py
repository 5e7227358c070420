"""Compare sketch-based approximate aggregations with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from cratehouse.plans import analytics
from tests.support import connect_duckdb, sort_rows, collect_tuples


@pytest.fixture(params=["sample", "messy"])
def source(request, sample_data, messy) -> str:
    return messy if request.param == "messy" else str(sample_data / "sf0.1")


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that the last column is within 5% or 2 of the exact count and all others are equal."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    expected = pytest.approx([row[-1] for row in exact], rel=0.05, abs=2)
    assert [row[-1] for row in estimated] == expected


def test_buyers_per_shop(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT shop_id, year(order_date), count(*), count(DISTINCT ord_hdr.usr_id)
        FROM ord_dtl JOIN ord_hdr USING (ord_id) JOIN product USING (prd_id)
        SEMI JOIN shop USING (shop_id)
        WHERE order_date IS NOT NULL
        GROUP BY shop_id, ROLLUP (year(order_date))
        """)
    estimated_df = analytics.approx_buyers_per_shop(spark, source)
    assert_close_counts(collect_tuples(estimated_df), sort_rows(exact.fetchall()))


def test_active_buyers(spark, source):
    exact = connect_duckdb(source).sql("""
        WITH dated AS (SELECT order_date::DATE AS placed, usr_id FROM ord_hdr),
        days AS (
            SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS today
            FROM dated
        )
        SELECT today, count(usr_id), count(DISTINCT usr_id)
        FROM days LEFT JOIN dated ON placed BETWEEN today - 90 AND today
        GROUP BY today
        """)
    estimated_df = analytics.approx_active_buyers(spark, source)
    assert_close_counts(collect_tuples(estimated_df), sort_rows(exact.fetchall()))


def test_order_value_quantiles(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT date_trunc('month', order_date)::DATE,
               list_sort(list(greatest(total_amount, 0) - greatest(total_discount, 0)))
        FROM ord_hdr WHERE order_date IS NOT NULL GROUP BY 1
        """)
    amounts_by_month = dict(exact.fetchall())
    estimated = collect_tuples(analytics.approx_order_value_quantiles(spark, source))
    assert {row[0]: row[1] for row in estimated} == {
        m: len(amounts) for m, amounts in amounts_by_month.items()
    }
    for month, count, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(amounts_by_month[month], value) + 1
            max_rank = bisect_right(amounts_by_month[month], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )

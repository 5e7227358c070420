"""Test the analytics jobs on ties, nulls and boundary values against hand-computed results."""

from datetime import date, datetime

from cratehouse.plans import analytics
from tests.markets import (
    make_header,
    make_line,
    make_product,
    make_clean_market,
    make_user,
)
from tests.support import assert_same_rows, records, collect_tuples

AS_OF = date(2026, 6, 30)


def make_basket_lines(*baskets: list[int]) -> list[dict]:
    return [
        make_line(n, *item)
        for n, items in enumerate(baskets)
        for item in enumerate(items)
    ]


def test_heavy_product_share_threshold_is_inclusive(spark, export):
    source = export(ord_dtl=make_basket_lines([1] * 1997 + [2, 2, 3]))
    assert collect_tuples(analytics.approx_heavy_products(spark, source)) == [
        (1, 1997, 2000),
        (2, 2, 2000),
    ]


def test_bought_together_requires_three_baskets_and_breaks_ties_by_lowest_id(
    spark, export
):
    source = export(
        ord_dtl=make_basket_lines(
            [1, 2, 3, 4, 4], [1, 2, 3, 4], [3, 2, 1], [1], [5], [5]
        )
    )
    assert collect_tuples(analytics.bought_together(spark, source, count=1)) == [
        (1, 1, 2, 3, 0.75, 1.5),
        (2, 1, 1, 3, 1.0, 1.5),
        (3, 1, 1, 3, 1.0, 1.5),
    ]


def test_frequent_bundles_require_five_baskets(spark, export):
    source = export(
        ord_dtl=make_basket_lines(*[[10, 9, 2, 7]] * 4, [2, 9, 10, 10], [2, 9])
    )
    expected = [("2,10", 2, 5), ("2,9", 2, 6), ("2,9,10", 3, 5), ("9,10", 2, 5)]
    assert collect_tuples(analytics.frequent_bundles(spark, source)) == expected


def test_cohorts_group_by_calendar_month_and_omit_inactive_months(spark, export):
    orders = records(
        "ord_id usr_id order_date total_amount",
        (1, 1, "2025-12-31T23:59:59", 10),
        (2, 1, "2026-01-01", 20),
        (3, 1, "2026-01-31", None),
        (4, 2, "2025-12-01", 5),
        (5, 2, "2026-03-01", 7),
        (6, 3, None, 99),
    )
    december = date(2025, 12, 1)
    assert collect_tuples(
        analytics.buyer_cohort_retention(spark, export(ord_hdr=orders))
    ) == [
        (december, 0, 2, 2, 1.0, 15),
        (december, 1, 2, 1, 0.5, 20),
        (december, 3, 2, 1, 0.5, 7),
    ]


def test_tied_buyers_get_equal_rfm_scores(spark, export):
    orders = records(
        "ord_id usr_id order_date total_amount",
        (1, 1, "2026-06-30T23:59:59", 10),
        (2, 2, "2026-06-20", 10),
        (3, 3, "2026-06-20", 4),
        (4, 3, "2026-01-01", 4),
        (5, 3, "2026-07-01", 500),
    )
    scores = analytics.buyer_rfm_scores(spark, export(ord_hdr=orders), AS_OF)
    assert collect_tuples(scores) == [
        (1, 0, 1, 10, 4, 1, 2),
        (2, 10, 1, 10, 1, 1, 2),
        (3, 10, 2, 8, 1, 4, 1),
    ]


def test_campaigns_overlap_on_shared_day_and_group_transitively(spark, export):
    campaigns = records(
        "cmp_id start_date end_date",
        (1, "2026-01-01", "2026-01-10T08:00"),
        (2, "2026-01-10T20:00", "2026-01-20"),
        (3, "2026-01-20", "2026-01-21"),
        (4, "2026-01-22", "2026-01-23"),
        (5, "2026-01-09", "2026-01-02"),
        (6, "2026-01-01", None),
    )
    campaign_products = records(
        "cmp_id prd_id", (1, 1), (2, 1), (2, 2), (3, 2), (4, 2), (5, 1), (6, 1)
    )
    groups = analytics.campaign_clash_groups(
        spark, export(campaign=campaigns, cmp_prd=campaign_products)
    )
    assert collect_tuples(groups) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_monthly_sales_roll_up_to_coarser_periods(spark, export):
    market = make_clean_market(
        product=[make_product(1, cat_id=404)],
        ord_hdr=[
            make_header(1, "2026-03-31T23:59:59"),
            make_header(2, "2026-04-01"),
            make_header(3, None),
        ],
        ord_dtl=[
            make_line(1, 1),
            make_line(1, 2, qty=-2),
            make_line(2, 1, qty=3),
            make_line(3, 1),
        ],
    )
    assert collect_tuples(
        analytics.category_sales_by_period(spark, export(**market))
    ) == [
        ("all", None, None, None, 404, None, 3, 2, 4, 40),
        ("month", 2026, 1, 3, 404, None, 2, 1, 1, 10),
        ("month", 2026, 2, 4, 404, None, 1, 1, 3, 30),
        ("quarter", 2026, 1, None, 404, None, 2, 1, 1, 10),
        ("quarter", 2026, 2, None, 404, None, 1, 1, 3, 30),
        ("year", 2026, None, None, 404, None, 3, 2, 4, 40),
    ]


def test_accounts_link_by_email_or_phone_but_not_by_placeholders(spark, export):
    # These contact details are synthetic.
    users = [
        make_user(1, email=" A@example.org"),
        make_user(2, email="a@example.org", tel1="555-0100"),
        make_user(3, tel2="(555) 0100"),
        make_user(4, email="5550100", tel1="000"),
        make_user(5, email="", tel1="000"),
        make_user(6, email=""),
    ]
    groups = analytics.linked_accounts(spark, export(app_user=users))
    assert collect_tuples(groups) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_order_is_counted_once_per_shipping_status(spark, export):
    market = make_clean_market(
        ord_hdr=[make_header(1), make_header(2, None, pay_stat_id=404)],
        ord_dtl=[
            make_line(1, 1),
            make_line(1, 2),
            make_line(1, 3, shp_stat_id=2),
            make_line(2, 1),
        ],
    )
    ordered_at = datetime(2026, 1, 15, 10, 30)
    assert collect_tuples(
        analytics.payment_shipping_matrix(spark, export(**market))
    ) == [
        (2, "Paid", 1, "Packing", 2, 1, 20, ordered_at),
        (2, "Paid", 2, "Sent", 1, 1, 10, ordered_at),
        (404, None, 1, "Packing", 1, 1, 10, None),
    ]


def test_prices_are_weighted_by_quantity_and_compared_strictly(spark, export):
    sales = [(2, 30), (1, 40), (1, 60), (0, 1), (5, 0)]
    lines = [
        make_line(1, seq, qty=qty, unit_price=price)
        for seq, (qty, price) in enumerate(sales)
    ]
    result = analytics.price_against_catalog(
        spark, export(**make_clean_market(ord_dtl=lines))
    )
    assert collect_tuples(result) == [(1, 40, 3, 1, 1, 30, 60, 40.0)]


def test_abc_class_boundaries_are_exactly_80_and_95_percent(spark, export):
    amounts = {1: 5, 2: 40, 3: 40, 4: 15, 5: 0}
    market = make_clean_market(
        product=[make_product(prd_id) for prd_id in amounts],
        ord_dtl=[
            make_line(1, prd_id, prd_id, unit_price=amount)
            for prd_id, amount in amounts.items()
        ],
    )
    assert collect_tuples(analytics.product_abc_classes(spark, export(**market))) == [
        (1, 5, 4, 100, "C"),
        (2, 40, 1, 40, "A"),
        (3, 40, 2, 80, "A"),
        (4, 15, 3, 95, "B"),
    ]


def test_reviews_exclude_out_of_range_ratings_and_blank_comments(spark, export):
    reviews = [
        (1, "first"),
        (2, " Last "),
        (3, "  "),
        (5, None),
        ("0.9", "low"),
        ("5.1", "high"),
    ]
    lines = [
        make_line(1, n, rating=rating, comment_text=text)
        for n, (rating, text) in enumerate(reviews)
    ]
    result = analytics.product_reviews(spark, export(ord_dtl=lines))
    assert collect_tuples(result) == [(1, 4, 2, 2.75, 2.5, "Last")]


def test_daily_trend_fills_date_gaps_and_looks_back_364_days(spark, export):
    sales = {"2025-01-31": 10, "2025-02-01": 1, "2026-01-30": 100}
    orders = [
        make_header(n, day, total_amount=total)
        for n, (day, total) in enumerate(sales.items())
    ]
    daily_rows = collect_tuples(
        analytics.sales_daily_trend(spark, export(ord_hdr=orders))
    )
    assert len(daily_rows) == 365
    assert [daily_rows[i] for i in (1, 6, 7, 363, 364)] == [
        (date(2025, 2, 1), 1, 1, 11, 1, None),
        (date(2025, 2, 6), 0, 0, 11, 1, None),
        (date(2025, 2, 7), 0, 0, 1, 1, None),
        (date(2026, 1, 29), 0, 0, 0, 0, None),
        (date(2026, 1, 30), 1, 100, 100, 100, 10),
    ]


def test_growth_is_relative_to_previous_calendar_month(spark, export):
    market = make_clean_market(
        shop=records("shop_id", (1,), (2,)),
        product=[make_product(1), make_product(2, shop_id=2)],
        ord_hdr=[
            make_header(1, "2025-12-31"),
            make_header(2, "2026-01-01"),
            make_header(3, "2026-03-01"),
        ],
        ord_dtl=[
            make_line(1, 1),
            make_line(2, 1, qty=3),
            make_line(2, 2, 2),
            make_line(3, 1, discount=12),
        ],
    )
    assert collect_tuples(analytics.shop_monthly_growth(spark, export(**market))) == [
        (1, date(2025, 12, 1), 10, 0, None, 1.0),
        (1, date(2026, 1, 1), 30, 10, 2.0, 0.75),
        (1, date(2026, 3, 1), -2, 0, None, None),
        (2, date(2026, 1, 1), 10, 0, None, 0.25),
    ]


def test_every_shop_has_a_scorecard(spark, export):
    market = make_clean_market(
        ord_dtl=[
            make_line(1, 1, rating=1),
            make_line(1, 2, rating=4),
            make_line(2, 1, rating=9),
        ]
    )
    market["shop"].append({"shop_id": 2})
    expected = [(1, 2, 3, 2, 1, 30, 2.5, 4.5), (2, 0, 0, 0, 0, 0, None, 0)]
    assert collect_tuples(analytics.shop_scorecard(spark, export(**market))) == expected


def test_stock_cover_uses_91_day_window(spark, export):
    days = ["2026-03-31T23:59:59", "2026-04-01", "2026-06-30T23:59:59", "2026-07-01"]
    market = make_clean_market(
        ord_hdr=[make_header(ord_id, day) for ord_id, day in enumerate(days)],
        ord_dtl=[
            *(make_line(ord_id, 1, qty=5) for ord_id in range(4)),
            make_line(0, 2, 2),
        ],
    )
    market["product"].append(make_product(3, stock=-1))
    assert_same_rows(
        collect_tuples(analytics.stock_cover(spark, export(**market), AS_OF)),
        [
            (1, 50, 10, 455.0, AS_OF),
            (2, 100, 0, None, date(2026, 3, 31)),
            (3, 0, 0, None, None),
        ],
    )

"""Test model quality on held-out data and check for data leakage."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cratehouse.plans import half_year_close as close
from cratehouse.plans import models
from cratehouse.plans.models.demand import fit_demand
from tests.markets import (
    make_header,
    make_line,
    make_dirty_market,
    make_product,
    make_clean_market,
)
from tests.support import assert_same_rows, connect_duckdb, collect_tuples


@pytest.fixture
def sample(sample_data) -> str:
    return str(sample_data / "sf0.1")


def test_recommendations_beat_best_seller_baseline(spark, sample):
    db = connect_duckdb(sample, offer=close.product_recommendations(spark, sample))
    db.sql("""
        CREATE VIEW bought AS
        SELECT DISTINCT usr_id, prd_id, order_date >= DATE '2026-06-01' AS is_later
        FROM ord_dtl JOIN ord_hdr USING (ord_id);
        CREATE VIEW later AS FROM bought SEMI JOIN offer USING (usr_id) WHERE is_later;
        CREATE VIEW best_seller AS SELECT prd_id FROM bought WHERE NOT is_later
        GROUP BY prd_id ORDER BY count(*) DESC, prd_id LIMIT 10
        """)
    hits = len(db.sql("FROM later JOIN offer USING (usr_id, prd_id)"))
    assert hits >= 1.1 * len(db.sql("FROM later JOIN best_seller USING (prd_id)"))

    user_rankings = db.sql("""
        SELECT count(DISTINCT prd_id), list(offer_rank ORDER BY score DESC, offer_rank)
        FROM offer GROUP BY usr_id
        """)
    buyer_count = len(db.sql("SELECT DISTINCT usr_id FROM bought WHERE NOT is_later"))
    assert user_rankings.fetchall() == [(10, list(range(1, 11)))] * buyer_count


def test_forecast_beats_recent_mean_baseline(spark, sample):
    db = connect_duckdb(sample, forecast=close.category_demand_forecast(spark, sample))
    error, baseline_error, mismatch_count = db.sql("""
        WITH daily AS (
            SELECT cat_id, order_date::DATE AS order_day, count(*) AS lines
            FROM ord_dtl JOIN ord_hdr USING (ord_id) JOIN product USING (prd_id)
            SEMI JOIN shop USING (shop_id) GROUP BY ALL
        ),
        recent AS (
            SELECT cat_id, sum(lines) / 28 AS mean FROM daily
            WHERE order_day BETWEEN DATE '2026-05-06' AND DATE '2026-06-02' GROUP BY cat_id
        )
        SELECT sum(abs(forecast_lines - actual_lines)), sum(abs(coalesce(mean, 0) - actual_lines)),
               count(*) FILTER (actual_lines <> coalesce(lines, 0))
        FROM forecast LEFT JOIN recent USING (cat_id) LEFT JOIN daily USING (cat_id, order_day)
        """).fetchall()[0]
    assert error <= 0.8 * baseline_error and mismatch_count == 0


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, sample):
    scored = close.order_cancellation_risk(spark, sample).toPandas()
    n_positive = scored.cancelled.sum()
    n_negative = (~scored.cancelled).sum()
    rank_sum = scored.risk.rank()[scored.cancelled].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.62
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.04)
    assert len(scored) == len(
        connect_duckdb(sample).sql("FROM ord_hdr WHERE order_date >= '2026-04-01'")
    )


def test_five_segments_explain_most_variance(spark, sample):
    buyers = close.buyer_segments(spark, sample).toPandas()
    log_rfm = np.log1p(
        buyers[["recency_days", "order_count", "gross_amount"]].astype(float)
    )
    scaled = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(buyers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.4 * (scaled**2).to_numpy().sum()
    spending = scaled.gross_amount.groupby(buyers.segment).mean()
    assert list(spending.index) == [1, 2, 3, 4, 5] and spending.is_monotonic_increasing


def test_suggested_categories_mostly_match_submitted_categories(spark, sample):
    db = connect_duckdb(
        sample, suggestion=models.suggest_product_category(spark, sample)
    )
    (agreement,) = db.sql("""
        SELECT avg((suggested_cat_id = submitted_cat_id)::INT) FROM suggestion
        JOIN lookup_code ON kind = 'category' AND code_id = submitted_cat_id
        """).fetchall()[0]
    assert agreement >= 0.8


def test_ratings_from_comments_beat_mean_baseline(spark, sample):
    db = connect_duckdb(sample, estimate=close.rating_from_comment(spark, sample))
    rmse, baseline_rmse = db.sql("""
        SELECT sqrt(avg((rating - predicted_rating) ** 2)), stddev_pop(rating)
        FROM estimate WHERE rating BETWEEN 1 AND 5
        """).fetchall()[0]
    assert rmse <= 0.8 * baseline_rmse


def make_market_altered_from(cutoff: datetime) -> dict[str, list[dict]]:
    """Return the dirty market with products, outcomes and ratings changed from ``cutoff`` on."""
    market = make_dirty_market()
    holdout = {
        o["ord_id"]: o
        for o in market["ord_hdr"]
        if (o["order_date"] or datetime.min) >= cutoff
    }
    for order in holdout.values():
        order["pay_stat_id"] = 3
    for row in market["ord_dtl"]:
        if row["ord_id"] in holdout:
            row["prd_id"] = 5
        if row["created_at"] >= cutoff:
            row["rating"] = 1
    for edit in market["catalog_edit"]:
        edit["cat_id"] = 1
    return market


@pytest.mark.parametrize(
    ("job", "held_out_from", "columns", "valid"),
    [
        (
            close.product_recommendations,
            (6, 1),
            "usr_id offer_rank prd_id score",
            (0, 1),
        ),
        (
            close.category_demand_forecast,
            (6, 3),
            "cat_id order_day forecast_lines",
            (0, 1e3),
        ),
        (close.order_cancellation_risk, (4, 1), "ord_id risk", (0, 1)),
        (close.rating_from_comment, (4, 1), "ord_id seq predicted_rating", (1, 5)),
        (models.suggest_product_category, (4, 1), "edit_id suggested_cat_id", (1, 2)),
    ],
)
def test_held_out_rows_do_not_affect_predictions(
    spark, messy, export, job, held_out_from, columns, valid
):
    predictions = collect_tuples(job(spark, messy), columns)
    assert predictions and all(valid[0] <= row[-1] <= valid[1] for row in predictions)
    altered_source = export(**make_market_altered_from(datetime(2026, *held_out_from)))
    assert_same_rows(collect_tuples(job(spark, altered_source), columns), predictions)


def test_models_handle_minimal_training_data(spark, export):
    listing = {"edit_id": 1, "entity": "product", "is_deleted": False, "prd_id": 9}
    source = export(
        **make_clean_market(
            product=[make_product(1)],
            catalog_edit=[listing],
            ord_hdr=[make_header(1), make_header(2, "2026-06-20")],
            ord_dtl=[
                make_line(1, 1, comment_text="Fine", rating="3.5"),
                make_line(2, 1, comment_text="?", created_at="2026-06-20"),
            ],
        )
    )
    assert collect_tuples(close.product_recommendations(spark, source)) == [
        (2, 1, 1, 1.0)
    ]
    assert collect_tuples(close.order_cancellation_risk(spark, source)) == [
        (2, False, 1 / 3)
    ]
    assert collect_tuples(close.buyer_segments(spark, source), "usr_id segment") == [
        (2, 1)
    ]
    assert collect_tuples(close.rating_from_comment(spark, source)) == [
        (2, 1, None, 3.5)
    ]
    assert collect_tuples(models.suggest_product_category(spark, source)) == [
        (1, 9, None, 1)
    ]
    assert close.category_demand_forecast(spark, source).count() == 28


def test_uplift_detects_injected_effect_and_controls_for_seasonality(spark, export):
    def date_at(offset: int) -> date:
        return date(2026, 1, 1) + timedelta(offset)

    rng = np.random.default_rng(5)
    boosted, placebo = range(1, 21), range(21, 41)
    orders, lines = [], []
    for day in range(120):
        orders.append(make_header(day, date_at(day)))
        seasonal_factor = 2 if day >= 90 else 1
        for prd_id in range(1, 101):
            boost = 1.5 if prd_id in boosted and 30 <= day < 60 else 1
            for _ in range(rng.poisson(2 * seasonal_factor * boost)):
                lines.append(make_line(day, len(lines), prd_id))
    campaigns = {
        1: (30, 59, boosted),
        2: (90, 400, placebo),
        3: (-9, 400, [41]),
        4: (200, 300, [1]),
    }
    market = make_clean_market(
        product=[make_product(prd_id) for prd_id in range(1, 101)],
        ord_hdr=orders,
        ord_dtl=lines,
        campaign=[
            {"cmp_id": cmp_id, "start_date": date_at(start), "end_date": date_at(end)}
            for cmp_id, (start, end, _) in campaigns.items()
        ],
        cmp_prd=[
            {"cmp_id": cmp_id, "seq": prd_id, "prd_id": prd_id}
            for cmp_id, (_, _, products) in campaigns.items()
            for prd_id in products
        ],
    )
    injected, seasonal, permanent = sorted(
        models.campaign_uplift(spark, export(**market)).collect()
    )
    assert (
        injected.uplift_share == pytest.approx(0.5, abs=0.12) and injected.z_score > 6
    )
    assert injected.uplift_amount == injected.amount - injected.expected_amount
    assert (
        math.isclose(seasonal.uplift_share, 0, abs_tol=0.08)
        and abs(seasonal.z_score) < 3
    )
    assert seasonal.last_day == date_at(119)
    assert (permanent.measured_products, permanent.uplift_amount) == (0, None)


def make_steady_market(
    campaigns: dict[int, tuple[int, int, int]], *extra_lines: dict
) -> dict:
    """Build January sales of one line a day for two products, doubling product 1 on days 6-15."""
    days = range(1, 31)
    sales = [
        (day, prd_id) for day in days for prd_id in (1, 2, *[1] * (6 <= day <= 15))
    ]
    return make_clean_market(
        product=[make_product(prd_id) for prd_id in (1, 2, 3)],
        ord_hdr=[make_header(day, date(2026, 1, day)) for day in days],
        ord_dtl=[
            *(make_line(day, n, prd_id) for n, (day, prd_id) in enumerate(sales)),
            *extra_lines,
        ],
        campaign=[
            {
                "cmp_id": cmp_id,
                "start_date": date(2026, 1, start),
                "end_date": date(2026, 1, end),
            }
            for cmp_id, (_, start, end) in campaigns.items()
        ],
        cmp_prd=[
            {"cmp_id": cmp_id, "prd_id": spec[0]} for cmp_id, spec in campaigns.items()
        ],
    )


def test_uplift_works_without_unpromoted_products_and_is_robust_to_one_line(
    spark, export
):
    def get_uplifts(*args) -> list:
        result = models.campaign_uplift(spark, export(**make_steady_market(*args)))
        return [
            amount and float(amount)
            for _, amount in collect_tuples(result, "cmp_id uplift_amount")
        ]

    staggered = {1: (1, 6, 15), 2: (2, 21, 30)}
    concurrent = {1: (1, 6, 15), 2: (2, 6, 15)}
    assert get_uplifts(staggered) == [100, 0]
    assert get_uplifts(staggered, make_line(2, 99, 3)) == pytest.approx([100, 0], abs=4)
    assert (
        get_uplifts(concurrent)
        == get_uplifts(concurrent, make_line(2, 99, 3))
        == [None, None]
    )


def test_forecast_uses_all_history_and_changes_smoothly_as_history_grows(spark):
    start = date(2026, 6, 3)

    def fit_trends(*weekly_lines: list[int]) -> list[tuple]:
        rows = [
            (cat_id, start - timedelta(7 * age), lines)
            for cat_id, series in enumerate(weekly_lines)
            for age, lines in enumerate(series, 1)
        ]
        history = spark.createDataFrame(
            rows, "cat_id int, order_day date, lines bigint"
        )
        return collect_tuples(
            fit_demand(history, start, half_life_weeks=26), "cat_id level slope"
        )

    flat, perturbed = fit_trends([100] * 80, [100] * 79 + [101])
    assert flat[1:] == pytest.approx((100, 0)) and perturbed[1] > 100.001
    lines_by_age = [1000 - 10 * age for age in range(60)]
    slopes = [
        slope
        for *_, slope in fit_trends(*(lines_by_age[:weeks] for weeks in range(1, 60)))
    ]
    assert slopes[0] == 0 and 9.8 < slopes[-1] < 10 and 0 < min(np.diff(slopes))
    assert max(np.diff(slopes)) < 1

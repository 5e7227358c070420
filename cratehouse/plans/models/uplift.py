"""Estimate campaign sales uplift using difference-in-differences.

A product's non-promoted sales are modelled as its baseline rate times a daily market index. Each
day's index is estimated from the products not promoted that day, relative to their baseline rates,
and the rates and index are fitted alternately. A product's baseline rate times the index summed
over a campaign gives its counterfactual sales, which controls for trend, seasonality and
day-of-week effects.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_from_unix_date,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    sqrt,
    struct,
    unix_date,
    when,
)

from cratehouse.functions.cleaning import or_zero
from cratehouse.functions.dates import order_day
from cratehouse.functions.money import MONEY_TOTAL, money_sum, safe_ratio
from cratehouse.operators.joins import prepare_skew_join
from cratehouse.operators.sets import union_all
from cratehouse.operators.spans import join_days, merge_overlapping_spans
from cratehouse.plans.analytics.campaigns import PRODUCT_DAY, campaign_offers
from cratehouse.plans.sales import ordered_lines, sellable_products
from cratehouse.session import job, materialize
from cratehouse.sources.store import open_tables

# Pseudo-count that shrinks each day's index towards the typical level, so a few sales cannot skew
# it. Also the minimum expected number of control group lines needed to measure a campaign.
PRIOR_LINES = 1.0
CONVERGENCE_TOLERANCE = 1e-3
MAX_ITERATIONS = 50


class _MarketIndex:
    """Daily market index (``level``) from the first sale to the last; 0 on days without sales."""

    def __init__(self, daily_sales: DataFrame):
        self._spark = daily_sales.sparkSession
        daily_counts = (
            daily_sales.groupBy(unix_date("order_day")).agg(F.sum("lines")).collect()
        )
        sale_days = [day for day, _ in daily_counts]
        self.days = range(min(sale_days, default=0), max(sale_days, default=-1) + 1)
        self._lines = self._by_day(daily_counts)
        self.level = (self._lines > 0).astype(float)
        self._evidence = np.zeros(len(self.days))

    def fit(self, promoted_sales: DataFrame, promo_spans: DataFrame) -> None:
        """Fit the index, given the promoted sales and each product's promotion date ranges."""
        promoted_counts = promoted_sales.groupBy(unix_date("order_day")).agg(
            F.sum("lines")
        )
        control_lines = self._lines - self._by_day(promoted_counts.collect())
        has_sales = self._lines > 0
        for _ in range(MAX_ITERATIONS if control_lines.any() else 0):
            self._evidence = (
                self._rates_off_offer(promo_spans, control_lines.sum()) * has_sales
            )
            level = (
                (control_lines + PRIOR_LINES)
                / (self._evidence + PRIOR_LINES)
                * has_sales
            )
            level /= np.average(level, weights=control_lines)
            max_change, self.level = np.abs(level - self.level).max(), level
            if max_change < CONVERGENCE_TOLERANCE:
                break

    def with_exposure(self, spans: DataFrame) -> DataFrame:
        """Add each span's summed index (``exposure``) and expected control lines (``evidence``)."""
        metrics = {"exposure": self.level, "evidence": self._evidence}
        edges = np.arange(self.days.start, self.days.stop + 1, dtype=np.int32)
        prefix_sums = {
            name: np.append(0.0, np.cumsum(values)) for name, values in metrics.items()
        }
        lookup_df = broadcast(
            self._spark.createDataFrame(pa.table({"day": edges, **prefix_sums}))
        )
        for side, day in (
            ("before", col("first_day")),
            ("through", col("last_day") + 1),
        ):
            boundary_df = lookup_df.select(struct("*").alias(side))
            spans = spans.join(boundary_df, unix_date(day) == col(f"{side}.day"))
        sums = {
            name: col(f"through.{name}") - col(f"before.{name}") for name in metrics
        }
        return spans.withColumns(sums).drop("before", "through")

    def with_usual_exposure(self, promo_spans: DataFrame) -> DataFrame:
        """Add the index summed over each product's non-promoted days, or null if that sum is 0."""
        promo_exposure = F.sum("exposure").over(Window.partitionBy("prd_id"))
        baseline_exposure = nullif(
            F.round(float(self.level.sum()) - promo_exposure, 9), lit(0.0)
        )
        return self.with_exposure(promo_spans).withColumn(
            "usual_exposure", baseline_exposure
        )

    def _rates_off_offer(
        self, promo_spans: DataFrame, total_baseline_lines: float
    ) -> np.ndarray:
        """Sum the baseline rates of the non-promoted products for each day."""
        rate = or_zero(col("usual_lines") / col("usual_exposure"))
        span_count = count("*").over(Window.partitionBy("prd_id"))
        # A promoted product's baseline sales cover fewer days than a never-promoted product's.
        correction = (rate - col("usual_lines") / float(self.level.sum())) / span_count
        span_rates = self.with_usual_exposure(promo_spans).withColumns(
            {"rate": rate, "correction": correction}
        )
        rate_deltas = span_rates.selectExpr(
            f"stack(3, {self.days.start}, correction, unix_date(first_day), -rate,"
            " unix_date(last_day) + 1, rate) AS (day, step)"
        )
        daily_deltas = self._by_day(
            rate_deltas.groupBy("day").agg(F.sum("step")).collect()
        )
        return np.maximum(
            total_baseline_lines / self.level.sum() + np.cumsum(daily_deltas), 0
        )

    def _by_day(self, daily_values: list[tuple[int, float]]) -> np.ndarray:
        value_by_day = dict(daily_values)
        return np.array([value_by_day.get(day, 0) for day in self.days], float)


def _aggregate_sales(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(or_zero(F.sum(c)).alias(c) for c in ("lines", "amount"))
    )


def _estimate_baseline_sales(
    offers: DataFrame, daily_sales: DataFrame, market: _MarketIndex
) -> DataFrame:
    """Fit the index and return each promoted product's baseline lines, amount and exposure."""
    promo_spans = materialize(
        merge_overlapping_spans(offers, "prd_id")
        .groupBy("prd_id", col("stretch_start").alias("first_day"))
        .agg(F.max("last_day").alias("last_day"))
    )
    promoted_sales = materialize(join_days(promo_spans, daily_sales, *PRODUCT_DAY))
    negated_sales = promoted_sales.selectExpr(
        "prd_id", "-lines AS lines", "-amount AS amount"
    )
    baseline = _aggregate_sales(
        union_all([daily_sales, negated_sales, promo_spans]), "prd_id"
    )
    baseline = baseline.toDF("prd_id", "usual_lines", "usual_amount")
    promo_spans = materialize(promo_spans.join(baseline, "prd_id"))
    market.fit(promoted_sales, promo_spans)
    per_product = market.with_usual_exposure(promo_spans).dropDuplicates(["prd_id"])
    return per_product.select("prd_id", "usual_lines", "usual_amount", "usual_exposure")


@job
def campaign_uplift(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each campaign's sales uplift over its products' baseline.

    Returns one row per campaign that overlaps the sales date range, with ``first_day`` and
    ``last_day`` clipped to that range. A product that was always promoted has no baseline and is
    excluded from ``measured_products`` and all sales metrics. If a campaign's control group is too
    small, none of its products is measured and its estimates are null. ``z_score`` is the line
    count uplift in standard deviations; values between -2 and 2 are not statistically significant.
    """
    tables = open_tables(spark, source)
    sellable = sellable_products(tables)
    offers = campaign_offers(tables).join(sellable, "prd_id", "left_semi")
    daily_sales = materialize(
        ordered_lines(tables)
        .filter(isnotnull("order_date"))
        .groupBy("prd_id", order_day())
        .agg(count("*").alias("lines"), money_sum("amount").alias("amount"))
        .join(sellable, "prd_id", "left_semi")
    )
    market = _MarketIndex(daily_sales)
    clipped_bounds = {
        "first_day": greatest("first_day", date_from_unix_date(lit(market.days.start))),
        "last_day": least("last_day", date_from_unix_date(lit(market.days.stop - 1))),
    }
    offers = materialize(
        offers.withColumns(clipped_bounds).filter("first_day <= last_day")
    )

    campaign_cols = ("cmp_id", "first_day", "last_day")
    campaign_sales = _aggregate_sales(
        union_all([offers, join_days(offers, daily_sales, *PRODUCT_DAY)]),
        *campaign_cols,
        "prd_id",
    )
    baseline = _estimate_baseline_sales(offers, daily_sales, market)
    with_baseline = market.with_exposure(campaign_sales).join(
        prepare_skew_join(baseline), "prd_id"
    )
    scale = when(
        col("evidence") >= PRIOR_LINES, col("exposure") / col("usual_exposure")
    )
    is_measured = scale.isNotNull()
    campaign_totals = with_baseline.groupBy(*campaign_cols).agg(
        count("*").alias("product_count"),
        count(scale).alias("measured_products"),
        or_zero(F.sum(when(is_measured, col("lines")))).alias("line_count"),
        F.sum(col("usual_lines") * scale).alias("expected_lines"),
        money_sum(when(is_measured, col("amount"))).alias("amount"),
        F.sum((col("usual_amount") * scale).cast(MONEY_TOTAL)).alias("expected_amount"),
        # Under the null hypothesis, lines split between campaign and baseline days by exposure.
        F.sum((col("lines") + col("usual_lines")) * scale).alias("variance"),
    )
    expected = col("expected_amount").cast(MONEY_TOTAL)
    incremental_lines = col("line_count") - col("expected_lines")
    return campaign_totals.withColumns(
        {
            "expected_amount": expected,
            "uplift_amount": (col("amount") - expected).cast(MONEY_TOTAL),
            "uplift_share": safe_ratio(col("amount") - expected, expected),
            "z_score": safe_ratio(incremental_lines, sqrt("variance")),
        }
    ).drop("variance")

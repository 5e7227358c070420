"""Forecast daily order line counts per category.

Demand is modelled as a linear trend over all of a category's weekly totals, split into days by its
day-of-week seasonality. Recent weeks are weighted more heavily. Both fits need only sums, so they
run as ordinary aggregations.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    datediff,
    floor,
    lit,
    sequence,
    weekday,
    when,
)

from cratehouse import periods
from cratehouse.functions.cleaning import non_negative, or_zero
from cratehouse.functions.dates import order_day
from cratehouse.operators.spans import explode_date_range
from cratehouse.plans.sales import sale_lines
from cratehouse.session import job, materialize
from cratehouse.sources.store import open_tables

WEEKDAYS = range(7)
HALF_LIFE_WEEKS = 26
# Trends from short histories are noisy: a slope fitted on this many weeks is shrunk by about half.
TREND_SHRINKAGE_WEEKS = 10
# Pseudo-count of lines that smooths each category's seasonality towards the market-wide pattern.
SEASONALITY_PRIOR_LINES = 2000


def fit_demand(history: DataFrame, start: date, half_life_weeks: float) -> DataFrame:
    """Fit each category's weekly trend and seasonality from its daily ``lines`` before ``start``.

    Weeks are indexed relative to ``start``, so the last observed week is -1. The expected line
    count for week ``w`` is ``level + slope * (w - centre)``; ``pattern`` holds each weekday's share.
    """

    def decay_weight(week: Column) -> Column:
        return F.pow(2.0, (week + 1) / half_life_weeks)

    def weight_moment(power: int) -> Column:
        # Weeks without sales have no rows, but count as zeros.
        all_weeks = sequence("first_week", lit(-1))
        return aggregate(
            all_weeks, lit(0.0), lambda acc, w: acc + decay_weight(w) * w**power
        )

    week = floor(datediff("order_day", lit(start)) / 7)
    weighted_lines = col("lines") * decay_weight(week)
    by_weekday = array(
        *(
            or_zero(F.sum(when(weekday("order_day") == day, weighted_lines)))
            for day in WEEKDAYS
        )
    )
    (market_totals,) = history.agg(by_weekday).first()
    market_shares = [
        (lines + 1) / (sum(market_totals) + len(market_totals))
        for lines in market_totals
    ]

    sums = history.groupBy("cat_id").agg(
        F.min(week).alias("first_week"),
        F.sum(weighted_lines).alias("total"),
        F.sum(weighted_lines * week).alias("moment"),
        by_weekday.alias("by_weekday"),
    )
    sums = sums.withColumns(
        {f"weights_{power}": weight_moment(power) for power in range(3)}
    )
    # Weighted least squares, with a ridge penalty that shrinks the slope towards zero.
    weight_sum = col("weights_0")
    total = col("total")
    mean_week = col("weights_1") / weight_sum
    sum_of_squares = col("weights_2") - weight_sum * mean_week**2
    slope = (col("moment") - mean_week * total) / (
        sum_of_squares + TREND_SHRINKAGE_WEEKS**3 / 12
    )
    shares = (
        (col("by_weekday")[day] + SEASONALITY_PRIOR_LINES * share)
        / (total + SEASONALITY_PRIOR_LINES)
        for day, share in zip(WEEKDAYS, market_shares)
    )
    return sums.select(
        "cat_id",
        (total / weight_sum).alias("level"),
        slope.alias("slope"),
        mean_week.alias("centre"),
        array(*shares).alias("pattern"),
    )


@job
def category_demand_forecast(
    spark: SparkSession,
    source: str,
    start: date | None = None,
    days: int = 28,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return forecast and actual sale line counts per category for ``days`` days from ``start``.

    The model is fitted on all lines dated before ``start``, and only those. Weights decay
    exponentially with age, halving every ``half_life_weeks``.

    ``start`` defaults to today.
    """
    start = start or periods.today()
    sales = sale_lines(open_tables(spark, source))
    daily = materialize(
        sales.groupBy("cat_id", order_day()).agg(count("*").alias("lines"))
    )
    fitted = fit_demand(daily.filter(col("order_day") < start), start, half_life_weeks)

    horizon = explode_date_range(lit(start), lit(start + timedelta(days - 1)))
    week = floor(datediff("order_day", lit(start)) / 7)
    weekly_forecast = non_negative(col("level") + col("slope") * (week - col("centre")))
    with_actuals = fitted.withColumn("order_day", horizon).join(
        daily, ["cat_id", "order_day"], "left"
    )
    return with_actuals.select(
        "cat_id",
        "order_day",
        or_zero("lines").alias("actual_lines"),
        (weekly_forecast * col("pattern")[weekday("order_day")]).alias(
            "forecast_lines"
        ),
    )

"""Predict the probability that an order is cancelled.

The model is a logistic regression on order size, discount, hour of day and the buyer's cancellation
history. All features are binned, so the training set aggregates to a bounded number of weighted
rows and the optimizer's iterations never rescan the orders.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from cratehouse import periods
from cratehouse.functions.cleaning import non_negative, or_zero
from cratehouse.functions.dates import day_start, timestamp_literal, month_key
from cratehouse.functions.money import safe_ratio
from cratehouse.operators.joins import prepare_skew_join
from cratehouse.session import job, materialize
from cratehouse.sources.codes import CANCELLED_PAY_STAT_ID
from cratehouse.sources.store import open_tables

# Pseudo-count of orders that smooths each buyer's cancellation rate towards the overall rate.
PRIOR_ORDERS = 15
REGULARIZATION = 1e-4
RISK_DIGITS = 6
# Sentinel period for the orders to score; it sorts after every training month.
SCORING_PERIOD = 999_999


def _with_buyer_history(orders: DataFrame, base_rate: float) -> DataFrame:
    """Add ``record``: the buyer's smoothed log odds of cancellation over earlier periods.

    To avoid target leakage, training orders use only prior months, just as scored orders use only
    past data.
    """
    per_period = orders.groupBy("usr_id", "period").agg(
        count_if("cancelled").alias("lost"), count_if(~col("cancelled")).alias("kept")
    )
    buyer_window = Window.partitionBy("usr_id").orderBy("period")
    history_window = buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    cancelled_count = (
        or_zero(F.sum("lost").over(history_window)) + PRIOR_ORDERS * base_rate
    )
    uncancelled_count = or_zero(F.sum("kept").over(history_window)) + PRIOR_ORDERS * (
        1 - base_rate
    )
    buyer_history = per_period.select(
        "usr_id", "period", log(cancelled_count / uncancelled_count).alias("record")
    )
    return orders.join(prepare_skew_join(buyer_history), ["usr_id", "period"])


def _binned_features() -> dict[str, Column]:
    total = col("total_amount")
    discount_share = least(
        or_zero(safe_ratio(non_negative("total_discount"), total)), lit(1.0)
    )
    # A timestamp of exactly midnight means only the date was provided, so it gets its own bin.
    is_date_only = col("order_date") == day_start("order_date")
    return {
        "size": F.round(log1p(non_negative(total)), 1),
        "has_total": coalesce(total >= 0, lit(False)),
        "discount_share": F.round(discount_share, 1),
        "hour": when(is_date_only, -1).otherwise(hour("order_date")),
        "record": F.round("record", 1),
    }


def _feature_vector() -> Column:
    numeric_features = "size, double(has_total), discount_share, record"
    hour_one_hot = "transform(sequence(0, 23), h -> double(hour = h))"
    return array_to_vector(expr(f"concat(array({numeric_features}), {hour_one_hot})"))


@job
def order_cancellation_risk(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Return the cancellation probability and actual outcome of each order on or after ``since``.

    The model is trained on earlier orders only. If all or none of those were cancelled, every
    order gets the same smoothed base rate.

    ``since`` defaults to 91 days ago.
    """
    since = since or periods.today() - periods.QUARTER
    in_scoring_set = col("order_date") >= timestamp_literal(since)
    orders = (
        open_tables(spark, source)["ord_hdr"]
        .filter(isnotnull("order_date"))
        .withColumns(
            {
                "cancelled": col("pay_stat_id") == CANCELLED_PAY_STAT_ID,
                "period": when(in_scoring_set, SCORING_PERIOD).otherwise(
                    month_key("order_date")
                ),
            }
        )
    )
    train_count, cancelled_count = (
        orders.filter(~in_scoring_set).agg(count("*"), count_if("cancelled")).first()
    )
    base_rate = (cancelled_count + 1) / (train_count + 2)
    if cancelled_count in (0, train_count):
        return orders.filter(in_scoring_set).select(
            "ord_id", "cancelled", lit(base_rate).alias("risk")
        )

    feature_cols = _binned_features()
    featurized = _with_buyer_history(orders, base_rate).withColumns(feature_cols)
    bin_counts = materialize(
        featurized.filter(~in_scoring_set).groupBy(*feature_cols, "cancelled").count()
    )
    training_data = bin_counts.withColumns(
        {"features": _feature_vector(), "label": expr("double(cancelled)")}
    )
    estimator = LogisticRegression(weightCol="count", regParam=REGULARIZATION, tol=1e-4)
    model = estimator.fit(training_data)

    scored = model.transform(
        featurized.filter(in_scoring_set).withColumn("features", _feature_vector())
    )
    risk = F.round(vector_to_array("probability")[1], RISK_DIGITS)
    return scored.select("ord_id", "cancelled", risk.alias("risk"))

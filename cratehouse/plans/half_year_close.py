"""Date-dependent jobs configured for the H1 2026 close.

By default, these jobs use dates relative to today and delete nothing unless explicitly configured.
These wrappers pin their arguments so the closing results can be reproduced from the close's export.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cratehouse.plans import analytics, models, reports, upkeep, warehouse
from cratehouse.plans.upkeep.ids import IdRange

CLOSING_DAY = date(2026, 6, 30)
LAST_WEEK_START = date(2026, 6, 24)
LAST_FOUR_WEEKS_START = date(2026, 6, 3)
LAST_MONTH_START = date(2026, 6, 1)
LAST_QUARTER_START = date(2026, 4, 1)
LAST_TWELVE_MONTHS_START = date(2025, 7, 1)

# Id ranges to delete when resetting a trial installation to its seed data.
TRIAL_RESET = {
    "usr_type": IdRange(4),
    "app_user": IdRange(4),
    "product": IdRange(3),
    "ord_hdr": IdRange(3),
    "campaign": IdRange(3),
}


def sales_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return daily sales since the start of the half year."""
    return reports.sales_daily(spark, source, as_of=CLOSING_DAY)


def order_line_extract(spark: SparkSession, source: str) -> DataFrame:
    """Extract the latest order lines since the start of the last quarter."""
    return reports.order_line_extract(spark, source, as_of=CLOSING_DAY)


def stock_cover(spark: SparkSession, source: str) -> DataFrame:
    """Calculate each product's days of stock cover at the last quarter's sales rate."""
    return analytics.stock_cover(spark, source, as_of=CLOSING_DAY)


def buyer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Calculate each buyer's RFM scores as of the closing day."""
    return analytics.buyer_rfm_scores(spark, source, as_of=CLOSING_DAY)


def buyer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return each buyer's segment as of the closing day."""
    return models.buyer_segments(spark, source, as_of=CLOSING_DAY)


def category_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Return forecast and actual demand for the last four weeks."""
    return models.category_demand_forecast(spark, source, start=LAST_FOUR_WEEKS_START)


def order_cancellation_risk(spark: SparkSession, source: str) -> DataFrame:
    """Return the cancellation risk and actual outcome of the last quarter's orders."""
    return models.order_cancellation_risk(spark, source, since=LAST_QUARTER_START)


def rating_from_comment(spark: SparkSession, source: str) -> DataFrame:
    """Predict ratings from the last quarter's comments."""
    return models.rating_from_comment(spark, source, since=LAST_QUARTER_START)


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Return each buyer's product recommendations as of the start of the last month."""
    return models.product_recommendations(spark, source, before=LAST_MONTH_START)


def fact_order_line_catch_up(spark: SparkSession, source: str) -> DataFrame:
    """Return the incremental order line facts for source rows stored in the last week."""
    return warehouse.fact_order_line_catch_up(spark, source, since=LAST_WEEK_START)


def purge_orders(spark: SparkSession, source: str) -> DataFrame:
    """Purge orders older than twelve months from a scratch copy and report what remains."""
    return upkeep.purge_orders(spark, source, cutoff=LAST_TWELVE_MONTHS_START)


def guarded_deletes(spark: SparkSession, source: str) -> DataFrame:
    """Run the trial reset on a scratch copy and report which deletes succeed."""
    return upkeep.guarded_deletes(spark, source, deletes=TRIAL_RESET)

"""Shop performance metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    isnotnull,
    lag,
    when,
)

from cratehouse.functions.cleaning import or_zero, review_rating
from cratehouse.functions.dates import order_month_start
from cratehouse.functions.money import money_sum, safe_ratio
from cratehouse.operators.sizing import small_tasks
from cratehouse.plans.sales import sale_lines
from cratehouse.session import job, materialize
from cratehouse.sources.store import open_tables


@job
def shop_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return each shop's product count, sales, buyer count, mean review rating and stored rating.

    Lines are aggregated in stages (by order, buyer, then shop), so distinct counts are exact and a
    large shop's rows are never shuffled to a single partition.
    """
    tables = open_tables(spark, source)
    per_order = (
        sale_lines(tables)
        .groupBy("shop_id", "usr_id", "ord_id")
        .agg(
            count("*").alias("line_count"),
            money_sum("amount").alias("amount"),
            F.sum(review_rating()).alias("stars"),
            count(review_rating()).alias("reviews"),
        )
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("line_count", "stars", "reviews")]
    agg_exprs.append(money_sum("amount").alias("amount"))
    per_buyer = per_order.groupBy("shop_id", "usr_id").agg(
        *agg_exprs, count("*").alias("orders")
    )
    sales = per_buyer.groupBy("shop_id").agg(
        *agg_exprs,
        F.sum("orders").alias("order_count"),
        count("*").alias("buyer_count"),
    )
    with small_tasks(tables["ord_dtl"]):
        sales = materialize(sales)
    product_counts = (
        tables["product"].groupBy("shop_id").agg(count("*").alias("product_count"))
    )

    metric_cols = (
        "product_count",
        "line_count",
        "order_count",
        "buyer_count",
        "amount",
    )
    return (
        tables["shop"]
        .join(product_counts, "shop_id", "left")
        .join(sales, "shop_id", "left")
        .select(
            "shop_id",
            *(or_zero(name).alias(name) for name in metric_cols),
            safe_ratio(col("stars"), col("reviews")).alias("line_rating"),
            or_zero("rating_avg").cast("decimal(5,2)").alias("rating_avg"),
        )
    )


@job
def shop_monthly_growth(spark: SparkSession, source: str) -> DataFrame:
    """Calculate each shop's monthly sales, month-over-month growth and market share.

    Growth and share are null when their denominator is not positive.
    """
    lines = sale_lines(open_tables(spark, source)).filter(isnotnull("order_date"))
    monthly = lines.groupBy("shop_id", order_month_start()).agg(
        money_sum("amount").alias("amount")
    )
    monthly = materialize(monthly)
    # Safe to broadcast: one row per calendar month, regardless of the number of shops.
    market_totals = broadcast(
        monthly.groupBy("month_start").agg(F.sum("amount").alias("market"))
    )

    shop_window = Window.partitionBy("shop_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(shop_window) == add_months(
        "month_start", -1
    )
    lagged_amount = or_zero(when(is_consecutive, lag("amount").over(shop_window)))
    with_previous = monthly.withColumn("previous_amount", lagged_amount)
    amount = col("amount")
    previous_amount = col("previous_amount")
    return with_previous.join(market_totals, "month_start").select(
        "shop_id",
        "month_start",
        amount,
        previous_amount,
        safe_ratio(amount - previous_amount, previous_amount).alias("growth"),
        safe_ratio(amount, col("market")).alias("market_share"),
    )

"""Sales over time and by status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    isnotnull,
    lit,
    month,
    quarter,
    trunc,
    when,
    year,
)

from cratehouse.functions.cleaning import non_negative, or_zero
from cratehouse.functions.dates import order_day, order_month_start
from cratehouse.functions.money import MONEY_TOTAL, QUANTITY_TOTAL, money_sum, order_net
from cratehouse.operators.sizing import small_tasks
from cratehouse.operators.spans import date_spine
from cratehouse.plans.sales import sale_lines
from cratehouse.session import job, materialize
from cratehouse.sources.codes import get_code_names
from cratehouse.sources.store import open_tables

DAYS_PER_WEEK = 7
# 52 weeks, so year-over-year comparisons use the same weekday.
PRIOR_YEAR_DAYS = 364


@job
def category_sales_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Roll up each category's dated sales by month, quarter, year and overall, for drill-down.

    Each order belongs to one month, so even order counts are additive. Coarser grains are therefore
    computed from the monthly aggregates rather than from the order lines.
    """
    tables = open_tables(spark, source)
    per_order = (
        sale_lines(tables)
        .filter(isnotnull("order_date"))
        .groupBy("ord_id", "cat_id", order_month_start())
        .agg(
            count("*").alias("line_count"),
            F.sum(non_negative("qty")).alias("qty"),
            money_sum("amount").alias("amount"),
        )
        .withColumn("order_count", lit(1))
    )
    metrics = {
        "line_count": F.sum("line_count"),
        "order_count": F.sum("order_count"),
        "qty": F.sum("qty").cast(QUANTITY_TOTAL),
        "amount": money_sum("amount"),
    }
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    monthly = per_order.groupBy(
        "cat_id",
        year("month_start").alias("year_num"),
        quarter("month_start").alias("quarter_num"),
        month("month_start").alias("month_num"),
    ).agg(*agg_exprs)
    with small_tasks(tables["ord_dtl"]):
        monthly = materialize(monthly)

    period_cols = ("year_num", "quarter_num", "month_num")
    rolled_up = (
        monthly.rollup("cat_id", *period_cols)
        .agg(*agg_exprs)
        .filter(isnotnull("cat_id"))
    )
    grain = (
        when(isnotnull("month_num"), "month")
        .when(isnotnull("quarter_num"), "quarter")
        .when(isnotnull("year_num"), "year")
        .otherwise("all")
    )
    category_names = get_code_names(tables["lookup_code"], "category", "cat_name")
    with_names = rolled_up.join(category_names, "cat_id", "left")
    return with_names.select(
        grain.alias("grain"), *period_cols, "cat_id", "cat_name", *metrics
    )


@job
def sales_daily_trend(spark: SparkSession, source: str) -> DataFrame:
    """Calculate daily net sales with trailing 7-day, month-to-date and prior-year amounts.

    Days without orders are included. Each daily total is exploded onto the later dates it
    contributes to, which avoids an unpartitioned window over the whole calendar.
    """
    orders = open_tables(spark, source)["ord_hdr"].filter(isnotnull("order_date"))
    agg_exprs = count("*").alias("orders"), money_sum(order_net()).alias("net")
    daily = materialize(orders.groupBy(order_day()).agg(*agg_exprs))

    lag_days = col("age")
    shifted_totals = daily.withColumn(
        "age", explode(lit([*range(DAYS_PER_WEEK), PRIOR_YEAR_DAYS]))
    ).withColumn("order_day", date_add("order_day", lag_days))
    trend = (
        date_spine(daily, "order_day")
        .join(shifted_totals, "order_day", "left")
        .groupBy("order_day")
        .agg(
            or_zero(F.sum(when(lag_days == 0, col("orders")))).alias("order_count"),
            money_sum(when(lag_days == 0, col("net"))).alias("net_amount"),
            money_sum(when(lag_days < DAYS_PER_WEEK, col("net"))).alias("net_7_days"),
            money_sum(when(lag_days == PRIOR_YEAR_DAYS, col("net"))).alias(
                "net_prior_year"
            ),
        )
    )
    month_window = Window.partitionBy(trunc("order_day", "month")).orderBy("order_day")
    first_day = daily.agg(F.min("order_day")).scalar()
    has_prior_year = datediff("order_day", first_day) >= PRIOR_YEAR_DAYS
    return trend.select(
        "order_day",
        "order_count",
        "net_amount",
        "net_7_days",
        F.sum("net_amount")
        .over(month_window)
        .cast(MONEY_TOTAL)
        .alias("net_month_to_date"),
        when(has_prior_year, col("net_prior_year")).alias("net_prior_year"),
    )


@job
def payment_shipping_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by payment and shipping status, e.g. paid but unshipped, or vice versa.

    An order whose lines have different shipping statuses is counted under each status.
    """
    tables = open_tables(spark, source)
    status_cols = ("pay_stat_id", "shp_stat_id")
    matrix = (
        sale_lines(tables)
        .groupBy("ord_id", "order_date", *status_cols)
        .agg(count("*").alias("lines"), money_sum("amount").alias("amount"))
        .groupBy(*status_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("order_count"),
            money_sum("amount").alias("amount"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )
    with small_tasks(tables["ord_dtl"]):
        matrix = materialize(matrix)
    for code_type in ("pay_stat", "shp_stat"):
        status_names = get_code_names(
            tables["lookup_code"], code_type, f"{code_type}_name"
        )
        matrix = matrix.join(status_names, f"{code_type}_id", "left")
    return matrix.select(
        "pay_stat_id",
        "pay_stat_name",
        "shp_stat_id",
        "shp_stat_name",
        "line_count",
        "order_count",
        "amount",
        "oldest_order_date",
    )

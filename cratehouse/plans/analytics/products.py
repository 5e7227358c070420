"""Product sales, pricing and review analytics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    median,
    struct,
    when,
)

from cratehouse import periods
from cratehouse.functions.cleaning import non_negative, or_zero, review_rating, tidy
from cratehouse.functions.dates import order_day, order_month_start
from cratehouse.functions.money import (
    MONEY,
    MONEY_TOTAL,
    QUANTITY_TOTAL,
    money_sum,
    safe_ratio,
)
from cratehouse.operators.ranking import Scan, top_per_group
from cratehouse.plans.sales import ordered_lines, sellable_products
from cratehouse.session import job
from cratehouse.sources.store import open_tables

# Cumulative sales thresholds, in percent. A product gets the first class whose threshold has not
# been reached by the products ranked above it.
ABC_SHARES = {"A": 80, "B": 95}
LOW_RATING = 2


@job
def top_products_per_category(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Rank the top ``count`` products by sales per category and month. Ties go to the lower id."""
    tables = open_tables(spark, source)
    monthly = (
        ordered_lines(tables)
        .filter(isnotnull("order_date"))
        .groupBy("prd_id", order_month_start())
        .agg(F.count("*").alias("line_count"), money_sum("amount").alias("amount"))
        .join(sellable_products(tables), "prd_id")
    )
    group_cols = ("month_start", "cat_id")
    ranked = top_per_group(
        monthly, "sales_rank", group_cols, [desc("amount"), "prd_id"], count
    )
    return ranked.select(*group_cols, "sales_rank", "prd_id", "line_count", "amount")


@job
def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank all products with positive sales and assign ABC classes by cumulative sales share.

    Class A covers the first 80% of the sales amount, B the next 15% and C the long tail.
    """
    tables = open_tables(spark, source)
    totals = (
        ordered_lines(tables)
        .groupBy("prd_id")
        .agg(money_sum("amount").alias("amount"))
        .filter("amount > 0")
        .join(sellable_products(tables), "prd_id", "left_semi")
    )
    scan = Scan.over(totals, [desc("amount"), "prd_id"])
    grand_total = scan.result().agg(F.sum("amount")).scalar()
    ranked = scan.sums(sales_rank=lit(1), running_amount=col("amount")).result()

    running_total = col("running_amount").cast(MONEY_TOTAL)
    prior_total_x100 = (running_total - col("amount")) * 100
    cases = (
        when(prior_total_x100 < grand_total * pct, name)
        for name, pct in ABC_SHARES.items()
    )
    return ranked.select(
        "prd_id",
        "amount",
        "sales_rank",
        running_total.alias("running_amount"),
        coalesce(*cases, lit("C")).alias("abc_class"),
    )


@job
def stock_cover(
    spark: SparkSession, source: str, as_of: date | None = None, days: int = 91
) -> DataFrame:
    """Calculate each product's days of stock cover and last sale date.

    The sales rate is measured over the ``days`` days ending on ``as_of``. Cover is null for
    products with no sales in that period.

    ``as_of`` defaults to today.
    """
    as_of = as_of or periods.today()
    tables = open_tables(spark, source)
    day = col("order_day")
    recent_qty = when(day > as_of - timedelta(days), non_negative("qty"))
    product_sales = (
        ordered_lines(tables)
        .withColumn("order_day", order_day())
        .filter(day <= as_of)
        .groupBy("prd_id")
        .agg(F.sum(recent_qty).alias("qty_sold"), F.max(day).alias("last_sold"))
        .join(sellable_products(tables), "prd_id", "left_semi")
    )
    stock = non_negative("stock")
    return (
        tables["product"]
        .join(product_sales, "prd_id", "left")
        .select(
            "prd_id",
            stock.alias("stock"),
            or_zero("qty_sold").cast(QUANTITY_TOTAL).alias("qty_sold"),
            safe_ratio(stock * days, col("qty_sold")).alias("days_of_cover"),
            "last_sold",
        )
    )


@job
def price_against_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Compare each product's unit selling prices with its catalogue price.

    Only lines with a positive quantity and price are included. The mean is weighted by quantity.
    """
    tables = open_tables(spark, source)
    per_price = (
        ordered_lines(tables)
        .filter("qty > 0 AND unit_price > 0")
        .groupBy("prd_id", "unit_price")
        .agg(F.count("*").alias("lines"), F.sum("qty").alias("qty"))
    )
    unit_price = col("unit_price")
    list_price = non_negative("price").cast(MONEY)
    lines = col("lines")
    with_catalog = per_price.join(sellable_products(tables), "prd_id")
    return with_catalog.groupBy("prd_id", list_price.alias("list_price")).agg(
        F.sum(lines).alias("line_count"),
        F.sum(when(unit_price < list_price, lines).otherwise(0)).alias("lines_below"),
        F.sum(when(unit_price > list_price, lines).otherwise(0)).alias("lines_above"),
        F.min(unit_price).cast(MONEY).alias("min_price"),
        F.max(unit_price).cast(MONEY).alias("max_price"),
        safe_ratio(F.sum(unit_price * col("qty")), F.sum("qty")).alias("mean_price"),
    )


@job
def product_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's rating statistics and latest comment, using reviews rated 1 to 5.

    The median is exact. Spark keeps a count per distinct value, and ratings in steps of 0.1 have
    only 41 possible values, so the aggregation buffer stays small even for best sellers.
    """
    reviews = open_tables(spark, source)["ord_dtl"].filter(review_rating().isNotNull())
    comment = tidy("comment_text")
    dated_comment = struct("created_at", "ord_id", "seq", comment.alias("text"))
    return reviews.groupBy("prd_id").agg(
        F.count("*").alias("review_count"),
        count_if(col("rating") <= LOW_RATING).alias("low_count"),
        safe_ratio(F.sum("rating"), F.count("*")).alias("mean_rating"),
        F.round(median("rating"), 2).alias("median_rating"),
        F.max(when(comment.isNotNull(), dated_comment)).text.alias("latest_comment"),
    )

"""Listings of raw, uncleaned values read directly from the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratehouse.session import job
from cratehouse.sources.codes import get_code_names
from cratehouse.sources.store import open_tables


@job
def receipts(spark: SparkSession, source: str) -> DataFrame:
    """List order lines with customer, shop and product, sorted by receipt and line number.

    ``total`` is quantity times unit price before any discount, and null if either is missing.
    """
    tables = open_tables(spark, source)
    customers = tables["app_user"].selectExpr("usr_id", "name AS customer")
    headers = (
        tables["ord_hdr"]
        .select("ord_id", "order_date", "usr_id")
        .join(customers, "usr_id")
    )
    shops = tables["shop"].selectExpr("shop_id", "shop_name AS shop")
    products = tables["product"].selectExpr("prd_id", "shop_id", "name AS product")
    lines = tables["ord_dtl"].join(products.join(shops, "shop_id"), "prd_id")
    # Including the line number in the sort key lets a very large order span multiple partitions.
    return (
        lines.join(headers, "ord_id")
        .orderBy("ord_id", "seq")
        .select(
            col("ord_id").alias("receipt_no"),
            "order_date",
            "customer",
            "shop",
            "product",
            "qty",
            "unit_price",
            (col("qty") * col("unit_price")).alias("total"),
        )
    )


@job
def campaign_periods(spark: SparkSession, source: str) -> DataFrame:
    """List campaigns by id with their period name, excluding those with no matching period."""
    tables = open_tables(spark, source)
    period_names = get_code_names(tables["lookup_code"], "period", "period_name")
    campaigns = tables["campaign"].join(period_names, "period_id")
    return campaigns.selectExpr(
        "cmp_id",
        "name AS campaign_name",
        "discount",
        "start_date",
        "end_date",
        "period_name",
    ).orderBy("cmp_id")

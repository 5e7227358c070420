"""Audits that explain discrepancies between reported metrics and source orders."""

from collections.abc import Callable
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cratehouse.functions.cleaning import non_negative, or_zero
from cratehouse.functions.dates import order_day
from cratehouse.functions.money import (
    MONEY,
    MONEY_TOTAL,
    line_amount,
    line_gross,
    money_sum,
    order_net,
)
from cratehouse.operators.joins import flag_key_exists
from cratehouse.operators.sets import aggregate_into_rows, union_with_label
from cratehouse.plans.sales import sale_lines
from cratehouse.plans.warehouse.model import CLEANING_RULES
from cratehouse.session import job
from cratehouse.sources.codes import get_codes
from cratehouse.sources.store import open_tables


@job
def cleaning_impact(spark: SparkSession, source: str) -> DataFrame:
    """Count the values that the refresh's cleaning rules silently change, per column.

    ``filled`` counts nulls replaced with 0, ``emptied`` counts strings replaced with null, and
    ``altered`` counts values that are trimmed, uppercased or clamped to 0. A spike between
    consecutive exports indicates an upstream issue.
    """
    tables = open_tables(spark, source)

    def count_changes(column: str, rule: Callable[[str], Column]) -> Column:
        raw, cleaned = col(column), rule(column)
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(raw.isNull() & cleaned.isNotNull()).alias("filled"),
            count_if(raw.isNotNull() & cleaned.isNull()).alias("emptied"),
            count_if(raw != cleaned).alias("altered"),
        )

    counts_by_table = {
        name: aggregate_into_rows(tables[name], starmap(count_changes, rules.items()))
        for name, rules in CLEANING_RULES.items()
    }
    return union_with_label("table_name", counts_by_table)


@job
def dropped_lines_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the order lines excluded from the line fact table, with the amount lost and the reason.

    The reason is the first of ``no_order``, ``no_product`` and ``no_shop`` that applies.
    """
    tables = open_tables(spark, source)
    products = flag_key_exists(tables["product"], tables["shop"], "shop_id", "has_shop")
    lines = flag_key_exists(tables["ord_dtl"], tables["ord_hdr"], "ord_id", "has_order")
    lines = lines.join(products.select("prd_id", "has_shop"), "prd_id", "left")
    reason = (
        when(~col("has_order"), "no_order")
        .when(isnull("has_shop"), "no_product")
        .when(~col("has_shop"), "no_shop")
    )
    amount = line_amount().cast(MONEY_TOTAL).alias("amount")
    dropped_lines = lines.filter(reason.isNotNull())
    return dropped_lines.select(
        "ord_id", "seq", "prd_id", reason.alias("reason"), amount
    )


@job
def header_line_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find orders whose header totals do not reconcile with their lines.

    Daily sales use header totals while all other reports use lines, so these orders cause
    discrepancies. The finding is ``no_lines`` if the order has no lines, or ``differs`` if its
    gross amount or discount is more than a cent away from the line total.
    """
    tables = open_tables(spark, source)
    line_totals = (
        tables["ord_dtl"]
        .groupBy("ord_id")
        .agg(
            count("*").alias("line_count"),
            F.round(F.sum(line_gross()), 2).cast(MONEY_TOTAL).alias("line_gross"),
            money_sum(non_negative("discount")).alias("line_discount"),
        )
    )
    comparison_df = (
        tables["ord_hdr"]
        .join(line_totals, "ord_id", "left")
        .select(
            "ord_id",
            when(isnull("line_count"), "no_lines")
            .otherwise("differs")
            .alias("finding"),
            or_zero("line_count").alias("line_count"),
            non_negative("total_amount").cast(MONEY).alias("total_amount"),
            or_zero("line_gross").alias("line_gross"),
            non_negative("total_discount").cast(MONEY).alias("total_discount"),
            or_zero("line_discount").alias("line_discount"),
        )
    )
    return comparison_df.filter(
        "line_count = 0 OR abs(total_amount - line_gross) > 0.01"
        " OR abs(total_discount - line_discount) > 0.01"
    )


@job
def category_type_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Find products whose category differs from their type's category, with the affected sales.

    Reports use the product's category, so these sales may be misattributed.
    """
    tables = open_tables(spark, source)
    types = get_codes(tables["lookup_code"], "prd_type")
    types = types.selectExpr("prd_type_id", "cat_id AS type_cat_id")
    mismatched_products = (
        tables["product"].join(types, "prd_type_id").filter("cat_id != type_cat_id")
    )

    sales_tables = {name: tables[name] for name in ("ord_dtl", "ord_hdr", "shop")}
    sales = (
        sale_lines({**sales_tables, "product": mismatched_products})
        .groupBy("prd_id")
        .agg(count("*").alias("line_count"), money_sum("amount").alias("amount"))
    )
    return mismatched_products.join(sales, "prd_id", "left").select(
        "prd_id",
        "cat_id",
        "prd_type_id",
        "type_cat_id",
        or_zero("line_count").alias("line_count"),
        or_zero("amount").alias("amount"),
    )


@job
def late_orders_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each day's late-arriving orders: those stored on a later day, after reports ran."""
    orders = open_tables(spark, source)["ord_hdr"].filter(isnotnull("order_date"))
    delay_days = non_negative(datediff("created_at", "order_date"))
    is_late = delay_days > 0
    return orders.groupBy(order_day()).agg(
        count("*").alias("order_count"),
        money_sum(order_net()).alias("net_amount"),
        count_if(is_late).alias("late_count"),
        money_sum(when(is_late, order_net())).alias("late_net_amount"),
        F.max(delay_days).alias("max_delay_days"),
    )

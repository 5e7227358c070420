"""DataFrame transformations that define the star schema's dimension and fact tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cratehouse.functions.cleaning import display_name, non_negative, or_zero, tidy
from cratehouse.functions.dates import (
    calendar_attributes,
    date_key,
    timestamp_literal,
    month_key,
    truncate_to_seconds,
)
from cratehouse.functions.money import line_amount, money_or_fail
from cratehouse.operators.joins import hashed, with_size_hint
from cratehouse.operators.merge import merge_dimension
from cratehouse.operators.sets import union_all
from cratehouse.operators.spans import explode_date_range
from cratehouse.sources.schemas import AUDIT_TIMES, MONTH_PARTITION

# Source table -> column -> cleaning function applied when loading the star schema.
CLEANING_RULES = {
    "shop": {"shop_name": display_name, "rating_avg": or_zero},
    "product": {
        "name": display_name,
        "description": tidy,
        "price": non_negative,
        "stock": non_negative,
        "discount": non_negative,
    },
    "campaign": {"name": display_name, "discount": non_negative},
    "ord_hdr": {"total_amount": non_negative, "total_discount": non_negative},
    "ord_dtl": {
        "qty": non_negative,
        "unit_price": non_negative,
        "discount": non_negative,
        "comment_text": tidy,
    },
}


def _apply_cleaning_rules(df: DataFrame, table: str) -> DataFrame:
    return df.withColumns(
        {name: rule(name) for name, rule in CLEANING_RULES[table].items()}
    )


def _as_dimension_rows(df: DataFrame, table: str) -> DataFrame:
    return _apply_cleaning_rules(df, table).withColumns(
        {name: truncate_to_seconds(name) for name in AUDIT_TIMES}
    )


def _order_date_columns() -> list[Column]:
    return [
        col("order_date"),
        date_key("order_date").alias("order_date_key"),
        month_key("order_date").alias(MONTH_PARTITION),
    ]


def clean_shop(shop: DataFrame) -> DataFrame:
    """Clean rows for the shop dimension. Null ratings become 0; negative ratings are preserved."""
    return _as_dimension_rows(shop, "shop")


def clean_product(product: DataFrame) -> DataFrame:
    """Clean rows for the product dimension."""
    return _as_dimension_rows(product, "product").withColumnRenamed("name", "prd_name")


def clean_campaign(campaign: DataFrame) -> DataFrame:
    """Clean rows for the campaign dimension. Campaign dates are not validated."""
    return _as_dimension_rows(campaign, "campaign").withColumnRenamed(
        "name", "cmp_name"
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension with surrogate keys, and the source table (``entity``) that feeds it."""

    table: str
    entity: str
    natural_key: str
    surrogate_key: str
    clean: Callable[[DataFrame], DataFrame]

    def merged(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the dimension after cleaning ``source_df`` and upserting it into ``target_df``."""
        cleaned = self.clean(source_df)
        return merge_dimension(target_df, cleaned, self.natural_key, self.surrogate_key)


SHOP = Dimension("dw_dim_shop", "shop", "shop_id", "shop_key", clean_shop)
PRODUCT = Dimension("dw_dim_product", "product", "prd_id", "prd_key", clean_product)
CAMPAIGN = Dimension("dw_dim_campaign", "campaign", "cmp_id", "cmp_key", clean_campaign)
DIMENSIONS = (SHOP, PRODUCT, CAMPAIGN)


def calendar_bounds(orders: DataFrame, campaign: DataFrame) -> DataFrame:
    """Return ``first_day`` and ``last_day`` across orders and campaigns; empty if no orders."""
    date_ranges = union_all(
        [
            orders.selectExpr(
                "order_date AS start_date", "order_date AS end_date", "1 AS sale"
            ),
            campaign.select("start_date", "end_date"),
        ]
    )
    bounds = date_ranges.agg(
        F.min("start_date").cast("date").alias("first_day"),
        F.max("end_date").cast("date").alias("last_day"),
        count("sale").alias("orders"),
    )
    return bounds.filter("orders > 0").drop("orders")


def build_date_dimension(orders: DataFrame, campaign: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day within the calendar bounds."""
    days = explode_date_range(col("first_day"), col("last_day")).alias("day")
    attributes = calendar_attributes(col("day"))
    return (
        calendar_bounds(orders, campaign)
        .select(days)
        .withColumns(attributes)
        .drop("day")
    )


def build_order_facts(orders: DataFrame) -> DataFrame:
    """Build one fact row per order, using header totals rather than recomputing them from lines."""
    return _apply_cleaning_rules(orders, "ord_hdr").select(
        "ord_id",
        *_order_date_columns(),
        "usr_id",
        "pay_stat_id",
        "total_amount",
        "total_discount",
    )


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_amount`` to order lines and clean their measures and comment text."""
    with_amount = lines.withColumn(
        "line_amount", money_or_fail(line_amount(), "line_amount")
    )
    return _apply_cleaning_rules(with_amount, "ord_dtl")


def product_keys(
    product: DataFrame, dim_product: DataFrame, dim_shop: DataFrame
) -> DataFrame:
    """Map each product still in the source to its surrogate key and that of its current shop."""
    natural_keys = product.select("prd_id", "shop_id")
    key_lookup = natural_keys.join(dim_shop.select("shop_id", "shop_key"), "shop_id")
    key_lookup = key_lookup.join(dim_product.select("prd_id", "prd_key"), "prd_id")
    return with_size_hint(
        key_lookup.select("prd_id", "prd_key", "shop_key"), natural_keys
    )


def build_line_facts(
    lines: DataFrame, orders: DataFrame, key_lookup: DataFrame, by_order: bool = False
) -> DataFrame:
    """Build one fact row per line whose order exists and whose product is in ``key_lookup``.

    Shop and product keys share one lookup table, so the lines are shuffled once for both. Headers
    are joined first, so that an order date filter reduces the lines before the skewed key join.
    With ``by_order`` they are joined last instead, which leaves the facts evenly partitioned by
    order id so they can be written without another shuffle.
    """
    headers = orders.select("ord_id", "order_date", "usr_id")
    if by_order:
        joined = lines.join(key_lookup, "prd_id").join(hashed(headers), "ord_id")
    else:
        joined = lines.join(headers, "ord_id").join(key_lookup, "prd_id")
    return clean_order_lines(joined).select(
        "ord_id",
        "seq",
        *_order_date_columns(),
        "usr_id",
        "shop_key",
        "prd_key",
        "shp_stat_id",
        "qty",
        "unit_price",
        "discount",
        "line_amount",
        "rating",
        "comment_text",
    )


def filter_facts_by_date(
    fact: DataFrame, start: date, before: date | None = None
) -> DataFrame:
    """Filter either fact table to order dates in ``[start, before)``, pruning month partitions."""
    month = col(MONTH_PARTITION)
    time = col("order_date")
    fact = fact.filter(
        (month >= month_key(timestamp_literal(start)))
        & (time >= timestamp_literal(start))
    )
    if before:
        fact = fact.filter(
            (month <= month_key(timestamp_literal(before)))
            & (time < timestamp_literal(before))
        )
    return fact

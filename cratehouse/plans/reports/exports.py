"""JSON exports over a lookback window, for dashboard tools.

``source`` is a refreshed warehouse, or source tables from which the star schema is derived on the
fly. Dashboards may pass ``days`` and ``limit`` as strings; non-numeric values use the default.
"""

import math
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, desc, isnotnull

from cratehouse import periods
from cratehouse.functions.cleaning import non_negative
from cratehouse.functions.dates import format_iso_timestamp, order_day
from cratehouse.functions.money import money_sum, order_net
from cratehouse.operators.ranking import number_rows
from cratehouse.plans.warehouse import loading
from cratehouse.plans.warehouse.loading import (
    LINE_FACT,
    LOOKUP_KINDS,
    ORDER_FACT,
    open_star,
)
from cratehouse.plans.warehouse.model import PRODUCT, SHOP, filter_facts_by_date
from cratehouse.session import job, materialize
from cratehouse.sources.codes import CODE_COLUMNS
from cratehouse.sources.json_export import export_json
from cratehouse.sources.store import Tables

SALES_DAYS = 180
EXTRACT_DAYS = 90
EXTRACT_LIMIT = 50_000

EXTRACT_COLUMNS = (
    "ord_id",
    "seq",
    "order_date",
    "order_day",
    "usr_id",
    "shp_stat_id",
    "shp_stat_name",
    "qty",
    "unit_price",
    "gross_line_amount",
    "line_discount",
    "net_line_amount",
    "line_amount",
    "rating",
    "comment_text",
    "shop_key",
    "shop_id",
    "shop_name",
    "rating_avg",
    "prd_key",
    "prd_id",
    "prd_name",
    "description",
    "cat_id",
    "cat_name",
    "prd_type_id",
    "prd_type_name",
    "list_price",
    "prd_discount",
    "pay_stat_id",
    "pay_stat_name",
    "total_amount",
    "total_discount",
)


def parse_number_or_default(value: object, default: float) -> float:
    """Parse ``value`` as a finite number, falling back to ``default``."""
    try:
        number = float(value)
    except (TypeError, ValueError):
        return default
    return number if math.isfinite(number) else default


def period_start(as_of: date, days: float) -> datetime:
    """Return the start of ``as_of`` minus ``days``, clamped to the ``datetime`` range."""
    try:
        return datetime.combine(as_of, time()) - timedelta(days=days)
    except OverflowError:
        return datetime.min if days > 0 else datetime.max


def aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order header totals by day, from a batch or streaming DataFrame."""
    return (
        orders.filter(isnotnull("order_date"))
        .groupBy(order_day())
        .agg(
            money_sum(non_negative("total_amount")).alias("gross_amount"),
            money_sum(non_negative("total_discount")).alias("total_discount"),
            money_sum(order_net()).alias("net_amount"),
            count("*").alias("order_count"),
        )
    )


@job
def sales_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    days: float | str = SALES_DAYS,
) -> DataFrame:
    """Export daily gross, discount, net and order count, starting ``days`` before ``as_of``.

    Includes orders of any payment status and omits days without orders. Writes JSON Lines to the
    new directory ``output``, oldest day first, and returns the exported rows.

    ``as_of`` defaults to today.
    """
    as_of = as_of or periods.today()
    orders = open_star(spark, source, [ORDER_FACT])[ORDER_FACT]
    recent_orders = filter_facts_by_date(
        orders, period_start(as_of, parse_number_or_default(days, SALES_DAYS))
    )
    return export_json(
        aggregate_daily_sales(recent_orders).orderBy("order_day"), output
    )


def _enrich_lines(lines: DataFrame, orders: DataFrame, star: Tables) -> DataFrame:
    """Join order, shop, product and lookup attributes onto the fact lines."""
    headers = orders.select("ord_id", "pay_stat_id", "total_amount", "total_discount")
    shops = star[SHOP.table].select("shop_key", "shop_id", "shop_name", "rating_avg")
    products = star[PRODUCT.table].selectExpr(
        "prd_key",
        "prd_id",
        "prd_name",
        "description",
        "cat_id",
        "prd_type_id",
        "price AS list_price",
        "discount AS prd_discount",
    )
    enriched = (
        lines.join(headers, "ord_id").join(shops, "shop_key").join(products, "prd_key")
    )
    for table, kind in LOOKUP_KINDS.items():
        key = CODE_COLUMNS[kind]
        lookup_df = star[table].selectExpr(
            key, f"name AS {key.removesuffix('_id')}_name"
        )
        enriched = enriched.join(lookup_df, key, "left")
    return enriched


def _newest_first() -> list[Column]:
    return [desc("order_date"), desc("ord_id"), asc("seq")]


def _find_cutoff_day(lines: DataFrame, limit: int) -> date | None:
    """Return the latest day with more than ``limit`` lines on or after it, or ``None``."""
    running_count = 0
    for day, daily_count in sorted(
        lines.groupBy(order_day()).count().collect(), reverse=True
    ):
        running_count += daily_count
        if running_count > limit:
            return day
    return None


@job
def order_line_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    days: float | str = EXTRACT_DAYS,
    limit: float | str = EXTRACT_LIMIT,
) -> DataFrame:
    """Export the latest ``limit`` order lines dated on or after ``as_of`` minus ``days``.

    Here ``list_price`` is the product's catalogue price. Writes JSON Lines to the new directory
    ``output``, newest order first, and returns the exported rows.

    Daily counts first determine the fewest days needed to reach the limit. Only those days are
    ranked, using a distributed sort because even a single day can be very large. The limit is
    applied before joining to the dimensions.

    ``as_of`` defaults to today.
    """
    as_of = as_of or periods.today()
    star = open_star(
        spark, source, (*loading.LINE_FACT_WITH_DIMENSIONS, ORDER_FACT, *LOOKUP_KINDS)
    )
    start = period_start(as_of, parse_number_or_default(days, EXTRACT_DAYS))
    row_limit = max(math.floor(parse_number_or_default(limit, EXTRACT_LIMIT)), 0)

    lines = filter_facts_by_date(star[LINE_FACT], start)
    orders = filter_facts_by_date(star[ORDER_FACT], start)
    if isinstance(star, loading.VirtualStar):
        # The lines are read twice, so materialize them to avoid recomputing their joins.
        lines = materialize(lines)
    if cutoff_day := _find_cutoff_day(lines, row_limit):
        orders = filter_facts_by_date(orders, cutoff_day)
        ranked = number_rows(
            filter_facts_by_date(lines, cutoff_day), "place", _newest_first()
        )
        lines = ranked.filter(col("place") <= row_limit)

    gross = col("qty") * col("unit_price")
    derived_cols = {
        "order_date": format_iso_timestamp("order_date"),
        "order_day": order_day(),
        "gross_line_amount": gross,
        "line_discount": col("discount"),
        "net_line_amount": gross - col("discount"),
    }
    extract = _enrich_lines(lines, orders, star).orderBy(*_newest_first())
    return export_json(
        extract.withColumns(derived_cols).select(*EXTRACT_COLUMNS), output
    )

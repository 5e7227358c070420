"""Shared definition of a sale for the audits, analyses and models.

A sale line is an order line whose order, product and product's shop all exist. These are exactly
the lines that a refresh loads into an empty warehouse. Payment and shipping status are ignored.
"""

from pyspark.sql import DataFrame

from cratehouse.functions.money import line_amount
from cratehouse.sources.store import Tables

_HEADER_COLUMNS = ("ord_id", "order_date", "usr_id", "pay_stat_id")


def sellable_products(tables: Tables) -> DataFrame:
    """Return the products whose shop exists, with their shop, category and catalogue price."""
    products_with_shop = tables["product"].join(tables["shop"], "shop_id", "left_semi")
    return products_with_shop.select("prd_id", "shop_id", "cat_id", "price")


def ordered_lines(tables: Tables) -> DataFrame:
    """Inner join lines to their orders, adding order date, buyer, payment status and ``amount``.

    For per-product metrics, aggregate this result before joining ``sellable_products`` to avoid
    skew from best-selling products.
    """
    lines = tables["ord_dtl"].withColumn("amount", line_amount())
    return lines.join(tables["ord_hdr"].select(*_HEADER_COLUMNS), "ord_id")


def sale_lines(tables: Tables) -> DataFrame:
    """Return the sale lines, with the columns of both ``ordered_lines`` and ``sellable_products``.

    Orders are joined last so that per-order aggregations can reuse that partitioning.
    """
    lines = tables["ord_dtl"].join(sellable_products(tables), "prd_id")
    return ordered_lines({"ord_dtl": lines, "ord_hdr": tables["ord_hdr"]})

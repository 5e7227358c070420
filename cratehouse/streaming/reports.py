"""Reports over the streaming output tables, for use between batch refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cratehouse.functions.money import money_sum
from cratehouse.session import job, scratch_location
from cratehouse.sources.store import Snapshot, open_tables
from cratehouse.streaming.catalog import (
    DIMENSION_TABLE,
    get_current_products,
    dim_product_stream,
)
from cratehouse.streaming.sales import FACT_TABLE, fact_order_line_stream

_STREAMS = {FACT_TABLE: fact_order_line_stream, DIMENSION_TABLE: dim_product_stream}


def _open_stream_output(spark: SparkSession, location: str, table: str) -> Snapshot:
    """Open ``location`` if it has ``table``; otherwise stream from it into a scratch store."""
    if table in (tables := open_tables(spark, location)):
        return tables
    output = scratch_location(spark, "store")
    _STREAMS[table](spark, location, output)
    return open_tables(spark, output)


@job
def live_product_sales(
    spark: SparkSession, source: str, catalog: str | None = None
) -> DataFrame:
    """Return each product's streamed sales to date with its latest name, price and stock.

    Shows which best sellers are low on stock without waiting for a refresh. ``source`` is the
    output of ``fact_order_line_stream`` and ``catalog`` (default: ``source``) is the output of
    ``dim_product_stream``; both streams may still be running. If a location holds source tables
    instead, its stream is run over them first. Products without sales are omitted.
    """
    sales = (
        _open_stream_output(spark, source, FACT_TABLE)[FACT_TABLE]
        .groupBy("prd_id")
        .agg(
            count("*").alias("line_count"),
            money_sum("line_amount").alias("sales_amount"),
            F.max("order_date_key").alias("last_date_key"),
        )
    )
    products = get_current_products(
        _open_stream_output(spark, catalog or source, DIMENSION_TABLE)
    )
    return sales.join(
        products.select("prd_id", "prd_name", "price", "stock"), "prd_id", "left"
    )

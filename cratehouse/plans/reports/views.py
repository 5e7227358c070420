"""Session-scoped reporting views.

``source`` is a refreshed warehouse or a set of source tables. With source tables, the star schema
tables that the view reads are first loaded into a temporary warehouse. For persistent views, pass
``database`` to ``warehouse_full_refresh``.
"""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.plans.warehouse.loading import open_materialized_star
from cratehouse.plans.warehouse.views import CAMPAIGN_PRODUCT, ORDER_LINE_FLAT
from cratehouse.session import job


@job
def order_line_flat(spark: SparkSession, source: str) -> DataFrame:
    """Register the ``order_line_flat`` view of denormalized order lines.

    Here ``list_price`` is the line amount before discount. Header totals repeat on each line of an
    order and must not be summed. Filters on year or month are pushed down to the scan.
    """
    return ORDER_LINE_FLAT.offer(
        open_materialized_star(spark, source, ORDER_LINE_FLAT.tables)
    )


@job
def campaign_product(spark: SparkSession, source: str) -> DataFrame:
    """Register the ``campaign_product`` view, with one row per campaign and product.

    Past and future campaigns are included.
    """
    return CAMPAIGN_PRODUCT.offer(
        open_materialized_star(spark, source, CAMPAIGN_PRODUCT.tables)
    )

"""Jobs that reload selected warehouse tables and leave the rest unchanged."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cratehouse.operators.sets import union_with_label
from cratehouse.plans.warehouse import loading
from cratehouse.session import job
from cratehouse.sources.codes import CODE_COLUMNS
from cratehouse.sources.schemas import AUDIT, MONTH_PARTITION
from cratehouse.sources.store import TableStore, open_store, open_tables


def _reload(
    spark: SparkSession,
    source: str,
    warehouse: str | None,
    table_names: Collection[str],
) -> TableStore:
    store = open_store(spark, warehouse)
    with store.update() as draft:
        loading.load_tables(draft, open_tables(spark, source), table_names)
    return store


@job
def lookup_dims(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reload the category, product type, payment status and shipping status dimensions.

    Codes are copied verbatim: names keep their case and whitespace, and unused codes are retained.
    Returns the union of the four stored tables.
    """
    store = _reload(spark, source, warehouse, loading.LOOKUP_KINDS)
    dimensions = {
        name: store[name].withColumnRenamed(CODE_COLUMNS[kind], "code_id")
        for name, kind in loading.LOOKUP_KINDS.items()
    }
    combined = union_with_label("table_name", dimensions)
    return combined.select("table_name", "code_id", "name", "cat_id", *AUDIT)


@job
def dim_date(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reload the date dimension.

    It spans the earliest order date or campaign start through the latest order date or campaign
    end. It is empty if there are no orders, even if campaigns exist.
    """
    return _reload(spark, source, warehouse, [loading.DATE_DIMENSION])[
        loading.DATE_DIMENSION
    ]


@job
def bridge_campaign_product(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reload the campaign-product bridge table. Natural keys are copied without validation."""
    return _reload(spark, source, warehouse, [loading.BRIDGE])[loading.BRIDGE]


@job
def fact_order(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reload the order fact: one row per order, with a date key and non-negative totals.

    The table is partitioned by order month so that date range queries can prune partitions.
    """
    store = _reload(spark, source, warehouse, [loading.ORDER_FACT])
    return store[loading.ORDER_FACT].drop(MONTH_PARTITION)


@job
def fact_order_line(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the shop and product dimensions, then reload the line fact with their surrogate keys.

    A line is loaded if its order, its product and the product's shop exist; see
    ``dropped_lines_audit`` for excluded lines. The table is partitioned by order month. Returns the
    line fact with the shop and product natural keys alongside their surrogate keys.
    """
    store = _reload(spark, source, warehouse, loading.LINE_FACT_WITH_DIMENSIONS)
    return loading.with_natural_keys(
        store[loading.LINE_FACT].drop(MONTH_PARTITION), store
    )

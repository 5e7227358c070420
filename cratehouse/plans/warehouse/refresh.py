"""Full warehouse refresh, run standalone or after changes to the source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cratehouse.functions.cleaning import or_zero
from cratehouse.functions.money import MONEY_TOTAL, money_sum
from cratehouse.operators.joins import with_size_hint, prune_to_batch_keys
from cratehouse.operators.sets import union_with_label
from cratehouse.plans.intake.orders import OUTCOME_TABLE, ingest_orders
from cratehouse.plans.warehouse import loading
from cratehouse.plans.warehouse.catalog import store_edits
from cratehouse.plans.warehouse.loading import LINE_FACT, ORDER_FACT
from cratehouse.plans.warehouse.model import SHOP
from cratehouse.plans.warehouse.staging import staging_steps
from cratehouse.plans.warehouse.views import register_views
from cratehouse.session import BackgroundSteps, run_in_parallel, job
from cratehouse.sources.schemas import STAGING_TABLE_NAMES, STAR_TABLES
from cratehouse.sources.store import (
    Snapshot,
    TableStore,
    open_store,
    open_tables,
    open_working_copy,
)

CONTROL_COLUMNS = {ORDER_FACT: "total_amount", LINE_FACT: "line_amount"}


def refresh(warehouse: TableStore, source: Snapshot) -> None:
    """Stage the source tables, rebuild the star schema from staging and commit it atomically.

    The three dimensions with surrogate keys are the only state carried over. A source schema
    mismatch, duplicate key or amount overflow raises an error and leaves the warehouse unchanged.
    """
    with warehouse.update() as draft:
        steps = staging_steps(draft, source)
        steps["lookup_code"] = partial(source.verified, "lookup_code")
        # Each star table starts loading as soon as its inputs are staged.
        with BackgroundSteps(draft.spark, steps) as staged:
            loading.load_tables(draft, staged, STAR_TABLES, check_keys=True)


def _ensure_initial_load(warehouse: TableStore, source: Snapshot) -> None:
    """Run the initial load if the line fact is missing. A loaded warehouse is left unchanged."""
    if LINE_FACT not in warehouse:
        refresh(warehouse, source)


@job
def warehouse_full_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild all 17 warehouse tables from the source tables.

    The refresh is idempotent: a rerun on the same source changes no rows or keys. If ``database``
    is given, the star tables and both reporting views are registered under it in the session
    catalog. Returns each table's stored row count and, for the two fact tables, a control total of
    their amounts for reconciliation.
    """

    def summarize_table(name: str) -> DataFrame:
        column = CONTROL_COLUMNS.get(name)
        total = money_sum(column) if column else lit(None).cast(MONEY_TOTAL)
        return store[name].agg(
            count("*").alias("row_count"), total.alias("control_total")
        )

    store = open_store(spark, warehouse)
    refresh(store, open_tables(spark, source))
    if database:
        register_views(store, database)
    table_names = (*STAGING_TABLE_NAMES.values(), *STAR_TABLES)
    return union_with_label(
        "table_name", {name: summarize_table(name) for name in table_names}
    )


@job
def warehouse_refresh_after_edits(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply the catalogue edits, refresh the warehouse and report how shop sales are restated.

    The dimensions keep no history (SCD Type 1): moving a product reassigns its past sales to the
    new shop, and deleting one removes them from the line fact. A new warehouse is first loaded
    without the edits. The edited source tables are written to ``output``. Returns each shop's line
    count and amount before and after.
    """
    store = open_store(spark, warehouse)
    edited = open_working_copy(spark, source, output)

    def aggregate_shop_sales(suffix: str) -> DataFrame:
        line_count = count("*")
        amount = money_sum("line_amount")
        by_shop = store[LINE_FACT].groupBy("shop_key")
        return by_shop.agg(
            line_count.alias(f"lines_{suffix}"), amount.alias(f"amount_{suffix}")
        )

    original = open_tables(spark, source)
    edits = original["catalog_edit"]
    run_in_parallel(
        spark,
        [
            lambda: _ensure_initial_load(store, original),
            lambda: store_edits(edited, edits),
        ],
    )
    before = aggregate_shop_sales("before")
    refresh(store, edited)
    after = aggregate_shop_sales("after")

    comparison = (
        store[SHOP.table]
        .join(before, "shop_key", "left")
        .join(after, "shop_key", "left")
    )
    metrics = ("lines_before", "amount_before", "lines_after", "amount_after")
    return comparison.select(
        "shop_id", *(or_zero(name).alias(name) for name in metrics)
    )


@job
def append_orders_and_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest posted orders and load them into the fact tables.

    The inbox is ingested into the source tables at ``output``. In parallel, a new warehouse gets
    its initial load from the existing orders. The subsequent refresh preserves surrogate keys, and
    reruns do not duplicate orders. Returns the accepted orders' line facts with header totals.
    """
    store = open_store(spark, warehouse)
    working_copy = open_working_copy(spark, source, output)

    def ingest_inbox() -> None:
        with working_copy.update() as draft:
            ingest_orders(draft, open_tables(spark, source)["order_inbox"])

    run_in_parallel(
        spark,
        [lambda: _ensure_initial_load(store, open_tables(spark, source)), ingest_inbox],
    )
    refresh(store, working_copy)

    accepted = working_copy[OUTCOME_TABLE].filter("status = 'accepted'")
    totals = prune_to_batch_keys(
        store[ORDER_FACT], accepted, "ord_id", "total_amount", "total_discount"
    )
    new_orders = with_size_hint(totals.join(accepted, "ord_id", "left_semi"), accepted)
    lines = store[LINE_FACT]
    pruned_lines = prune_to_batch_keys(
        lines, accepted, "ord_id", *lines.drop("ord_id").columns
    )
    new_lines = pruned_lines.join(new_orders, "ord_id")
    return loading.with_natural_keys(new_lines, store).select(
        "ord_id",
        "seq",
        "order_date",
        "order_date_key",
        "usr_id",
        "shop_id",
        "prd_id",
        "qty",
        "unit_price",
        "discount",
        "line_amount",
        "total_amount",
        "total_discount",
    )

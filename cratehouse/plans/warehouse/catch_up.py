"""Incrementally load new orders and order lines into the fact tables."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull

from cratehouse import periods
from cratehouse.functions.cleaning import or_zero
from cratehouse.functions.dates import timestamp_literal
from cratehouse.functions.money import money_sum
from cratehouse.operators.joins import prune_to_batch_keys
from cratehouse.operators.sets import union_all
from cratehouse.plans.warehouse import loading, model
from cratehouse.plans.warehouse.loading import DATE_DIMENSION, LINE_FACT, ORDER_FACT
from cratehouse.session import run_in_parallel, job, materialize
from cratehouse.sources.schemas import MONTH_PARTITION, STAR_TABLES
from cratehouse.sources.store import Draft, Tables, TableStore, open_store, open_tables


def load_incremental(warehouse: TableStore, source: Tables, since: date) -> None:
    """Append facts for all order headers and lines created at or after ``since``.

    This covers backdated orders, lines added to existing orders, and existing lines with a
    late-arriving header, product or shop. Any ``since`` at or before the previous load is safe.
    New shops and products are assigned surrogate keys first; updates to existing ones would restate
    historical facts, so they are deferred to the next full refresh. The order fact and the date
    dimension are also updated if they exist.
    """
    is_new = col("created_at") >= timestamp_literal(since)
    orders = source["ord_hdr"]
    with warehouse.update() as draft:
        dims = (model.SHOP, model.PRODUCT)
        shops, products = run_in_parallel(
            draft.spark,
            (partial(_add_new_members, draft, source, dim, is_new) for dim in dims),
        )
        new_shop_products = (
            source["product"].join(shops, "shop_id", "left_semi").select("prd_id")
        )
        lines = materialize(
            _lines_to_load(source, is_new, union_all([products, new_shop_products]))
        )
        headers = prune_to_batch_keys(orders, lines, "ord_id", "order_date", "usr_id")
        facts = model.build_line_facts(
            lines, headers, loading.current_keys(source, draft)
        )
        _append_missing(draft, LINE_FACT, facts)
        if ORDER_FACT in draft:
            _append_missing(
                draft, ORDER_FACT, model.build_order_facts(orders.filter(is_new))
            )
        if DATE_DIMENSION in draft:
            loading.load_tables(draft, source, [DATE_DIMENSION])


def _add_new_members(
    draft: Draft, source: Tables, dimension: model.Dimension, is_new: Column
) -> DataFrame:
    """Insert missing dimension members. Return their natural keys and those of all new rows."""
    dim_df = draft[dimension.table]
    source_df = source[dimension.entity]
    missing = source_df.join(dim_df, dimension.natural_key, "left_anti")
    if not missing.isEmpty():
        draft.replace(dimension.table, dimension.merged(dim_df, missing))
    return union_all([missing, source_df.filter(is_new)]).select(dimension.natural_key)


def _lines_to_load(
    source: Tables, is_new: Column, new_products: DataFrame
) -> DataFrame:
    """Return new order lines, plus existing lines that reference a new order or product."""
    old_lines = source["ord_dtl"].filter(~is_new)
    new_orders = source["ord_hdr"].filter(is_new)
    pruned_by_order = prune_to_batch_keys(old_lines, new_orders, *old_lines.columns)
    dfs = [
        source["ord_dtl"].filter(is_new),
        pruned_by_order.join(new_orders, "ord_id", "left_semi"),
    ]
    new_products = materialize(new_products)
    if not new_products.isEmpty():
        other_columns = old_lines.drop("prd_id").columns
        pruned_by_product = prune_to_batch_keys(
            old_lines, new_products, "prd_id", *other_columns
        )
        dfs.append(pruned_by_product.join(new_products, "prd_id", "left_semi"))
    return union_all(dfs).distinct()


def _append_missing(draft: Draft, fact_table: str, candidates: DataFrame) -> None:
    """Append candidates not yet in the fact table, scanning only the affected month partitions."""
    candidates = materialize(candidates)
    months = [
        month for (month,) in candidates.select(MONTH_PARTITION).distinct().collect()
    ]
    partition_filter = coalesce(
        col(MONTH_PARTITION).isin(months), isnull(MONTH_PARTITION)
    )
    key = STAR_TABLES[fact_table].key
    existing_keys = prune_to_batch_keys(
        draft[fact_table].filter(partition_filter), candidates, *key
    )
    draft.append(fact_table, candidates.join(existing_keys, key, "left_anti"))


@job
def fact_order_line_catch_up(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Incrementally load the line fact with records created at or after ``since``.

    If the line fact does not exist, it is first backfilled with all earlier records. The load is
    idempotent and rewrites no existing files. Returns, per order date, the line count before the
    incremental load and the line count and amount after it.

    ``since`` defaults to a week ago.
    """
    since = since or periods.today() - periods.WEEK
    tables = open_tables(spark, source)
    store = open_store(spark, warehouse)
    if LINE_FACT not in store:
        is_historical = col("created_at") < timestamp_literal(since)
        backfill = {
            name: tables[name].filter(is_historical) for name in ("ord_hdr", "ord_dtl")
        }
        backfill |= {name: tables[name] for name in ("shop", "product")}
        with store.update() as draft:
            loading.load_tables(draft, backfill, loading.LINE_FACT_WITH_DIMENSIONS)

    day = col("order_date_key")
    before = (
        store[LINE_FACT].groupBy(day.alias("day")).agg(count("*").alias("lines_before"))
    )
    load_incremental(store, tables, since)
    after = (
        store[LINE_FACT]
        .groupBy(day)
        .agg(count("*").alias("line_count"), money_sum("line_amount").alias("amount"))
    )
    return after.join(before, day.eqNullSafe(col("day")), "left").select(
        day, or_zero("lines_before").alias("lines_before"), "line_count", "amount"
    )

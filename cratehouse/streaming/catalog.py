"""Streaming jobs for product and campaign changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cratehouse.operators.joins import flag_key_exists, prune_to_batch_keys
from cratehouse.operators.merge import max_surrogate_key, merge_dimension
from cratehouse.operators.sets import union_all
from cratehouse.plans.intake.campaign_products import CAMPAIGN_PRODUCT_KEY
from cratehouse.plans.warehouse.catalog import get_latest_edits
from cratehouse.plans.warehouse.loading import BRIDGE
from cratehouse.plans.warehouse.model import PRODUCT, clean_product
from cratehouse.session import job, materialize
from cratehouse.sources.schemas import AUDIT_TIMES
from cratehouse.sources.store import Draft, Tables, open_store, open_tables
from cratehouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_inbox_stream,
    run_stream,
)

DIMENSION_TABLE = "live_dim_product"
RECENT_PRODUCTS_TABLE = "live_dim_product_recent"
# Compact recent rows into the base table once they exceed this fraction of the dimension's size.
FOLD_SHARE = 0.05


def get_current_products(tables: Tables) -> DataFrame:
    """Return the current product dimension, with recently edited rows overriding base rows."""
    return union_all(
        [
            tables[RECENT_PRODUCTS_TABLE],
            tables[DIMENSION_TABLE].join(
                tables[RECENT_PRODUCTS_TABLE], "prd_id", "left_anti"
            ),
        ]
    )


def _upsert_products(
    target_df: DataFrame, updates_df: DataFrame, last_key: int
) -> DataFrame:
    """Upsert products into the dimension, recording each ``edit_id`` as ``last_edit_id``."""
    cleaned_df = clean_product(updates_df).withColumnRenamed("edit_id", "last_edit_id")
    return merge_dimension(
        target_df, cleaned_df, "prd_id", "prd_key", "last_edit_id", last_key
    )


def _apply_edits(draft: Draft, batch: DataFrame) -> None:
    edits_df = materialize(get_latest_edits(batch, PRODUCT))
    base_df = draft[DIMENSION_TABLE]
    recent_df = draft[RECENT_PRODUCTS_TABLE]
    max_key = max_surrogate_key(union_all([base_df, recent_df]), "prd_key")
    affected_base_df = base_df.join(edits_df, "prd_id", "left_semi").join(
        recent_df, "prd_id", "left_anti"
    )
    draft.replace(
        RECENT_PRODUCTS_TABLE,
        _upsert_products(
            union_all([recent_df, affected_base_df]), edits_df, last_key=max_key
        ),
    )
    if draft[RECENT_PRODUCTS_TABLE].count() > FOLD_SHARE * max_key:
        draft.replace_all(
            **{
                DIMENSION_TABLE: get_current_products(draft),
                RECENT_PRODUCTS_TABLE: recent_df.limit(0),
            }
        )


@job
def dim_product_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert catalog edits into a product dimension initialized from the source products.

    Each row tracks its last applied edit, so a late-arriving older edit has no effect. Surrogate
    keys are stable, and deletes are ignored because historical facts still reference the row. To
    avoid rewriting the whole dimension for a small batch, edited rows accumulate in a separate
    table until they exceed the compaction threshold. Returns the current dimension (see
    ``get_current_products``) without audit timestamps.
    """
    store = open_store(spark, output)
    if DIMENSION_TABLE not in store:
        products_df = open_tables(spark, source)["product"]
        initial_df = products_df.withColumn("edit_id", lit(None).cast("bigint"))
        with store.update() as draft:
            draft.replace(
                DIMENSION_TABLE,
                _upsert_products(draft[DIMENSION_TABLE], initial_df, last_key=0),
            )

    edits_df = read_inbox_stream(spark, inbox or source, "catalog_edit", pacing).filter(
        ~col("is_deleted")
    )
    run_stream(edits_df, store, "dim_product", _apply_edits, pacing)
    return get_current_products(store).drop(*AUDIT_TIMES)


@job
def campaign_bridge_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming campaign-product pairs and append new ones to the bridge table.

    The bridge is initialized from ``cmp_prd``. A pair is accepted only if its campaign and product
    both exist. Returns the current bridge, with ``is_new`` flagging pairs added by the stream.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, output)
    if BRIDGE not in store:
        with store.update() as draft:
            draft.replace(BRIDGE, tables["cmp_prd"])

    def append_new_pairs(draft: Draft, batch: DataFrame) -> None:
        valid_df = (
            batch.distinct()
            .join(tables["campaign"].select("cmp_id"), "cmp_id")
            .join(tables["product"].select("prd_id"), "prd_id")
        )
        existing_df = prune_to_batch_keys(draft[BRIDGE], batch, "prd_id", "cmp_id")
        draft.append(
            BRIDGE, valid_df.join(existing_df, CAMPAIGN_PRODUCT_KEY, "left_anti")
        )

    entries_df = read_inbox_stream(
        spark, inbox or source, "cmp_prd_entry", pacing
    ).select(CAMPAIGN_PRODUCT_KEY)
    run_stream(entries_df, store, "campaign_bridge", append_new_pairs, pacing)
    flagged_df = flag_key_exists(
        store[BRIDGE], tables["cmp_prd"], CAMPAIGN_PRODUCT_KEY, "was_stored"
    )
    return flagged_df.selectExpr(*CAMPAIGN_PRODUCT_KEY, "NOT was_stored AS is_new")

"""Apply catalogue edits and merge them into the shop, product and campaign dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, isnotnull, struct, when

from cratehouse.operators.ranking import first_per_group
from cratehouse.plans.warehouse.model import (
    CAMPAIGN,
    DIMENSIONS,
    PRODUCT,
    SHOP,
    Dimension,
)
from cratehouse.session import job
from cratehouse.sources.schemas import SOURCE_TABLES
from cratehouse.sources.store import Tables, TableStore, open_store, open_tables

PRODUCT_ATTRIBUTES = (
    "name",
    "description",
    "price",
    "stock",
    "discount",
    "cat_id",
    "prd_type_id",
    "shop_id",
)


def get_latest_edits(catalog_edit: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest edit (highest ``edit_id``) for each natural key of the dimension."""
    in_scope = (col("entity") == dimension.entity) & isnotnull(dimension.natural_key)
    return first_per_group(
        catalog_edit.filter(in_scope), [dimension.natural_key], [desc("edit_id")]
    )


def apply_catalog_edits(
    tables: Tables, catalog_edit: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return a catalogue table with its latest edits applied as full-row upserts or deletes."""
    edits = get_latest_edits(catalog_edit, dimension)
    # The edit feed stores the shop name in the "name" column.
    upserts = edits.filter(~col("is_deleted")).withColumn("shop_name", col("name"))
    unchanged = tables[dimension.entity].join(edits, dimension.natural_key, "left_anti")
    return unchanged.unionByName(SOURCE_TABLES[dimension.entity].conform(upserts))


def store_edits(store: TableStore, catalog_edit: DataFrame) -> None:
    """Commit shop, product and campaign edits as a single store version, without validation."""
    with store.update() as draft:
        edited = {
            dim.entity: apply_catalog_edits(draft, catalog_edit, dim)
            for dim in DIMENSIONS
        }
        draft.replace_all(**edited)


def _merge_before_and_after_edits(
    spark: SparkSession, source: str, warehouse: str | None, dimension: Dimension
) -> DataFrame:
    tables = open_tables(spark, source)
    store = open_store(spark, warehouse)

    def upsert(source_df: DataFrame) -> DataFrame:
        with store.update() as draft:
            draft.replace(
                dimension.table, dimension.merged(draft[dimension.table], source_df)
            )
        return store[dimension.table]

    was_loaded = dimension.table in store
    initial = store[dimension.table] if was_loaded else upsert(tables[dimension.entity])
    edited = apply_catalog_edits(tables, tables["catalog_edit"], dimension)
    final = upsert(edited)
    key, *columns = final.columns
    initial_keys = initial.select(dimension.natural_key, col(key).alias("first_key"))
    if was_loaded:
        # On a rerun, rows inserted by the edits are already in the dimension.
        inserted = edited.join(
            tables[dimension.entity], dimension.natural_key, "left_anti"
        )
        initial_keys = initial_keys.join(inserted, dimension.natural_key, "left_anti")
    return final.join(initial_keys, dimension.natural_key, "left").select(
        key, "first_key", *columns
    )


@job
def merge_dim_shop(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert edited shops into their dimension, initializing it from the source if missing.

    Surrogate keys are stable, and deleted shops are retained so that historical facts still join.
    Returns the dimension with ``first_key``, each shop's surrogate key before the edits.
    """
    return _merge_before_and_after_edits(spark, source, warehouse, SHOP)


@job
def merge_dim_product(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert edited products into their dimension, initializing it from the source if missing.

    Surrogate keys are stable, nulls overwrite existing values, and deleted products are retained.
    Returns the dimension with ``first_key``, each product's surrogate key before the edits.
    """
    return _merge_before_and_after_edits(spark, source, warehouse, PRODUCT)


@job
def merge_dim_campaign(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert edited campaigns into their dimension, initializing it from the source if missing.

    Surrogate keys are stable, and deleted campaigns are retained. Returns the dimension with
    ``first_key``, each campaign's surrogate key before the edits.
    """
    return _merge_before_and_after_edits(spark, source, warehouse, CAMPAIGN)


@job
def product_dimension_changes(spark: SparkSession, source: str) -> DataFrame:
    """Preview the effect of pending edits on the product dimension, without writing.

    Each edited product is ``added``, ``changed`` (with the attributes that differ once both sides
    are cleaned) or ``same``. A deletion is ``retired``, or ``never_loaded`` for an unknown id.
    """

    def pack_attributes(df: DataFrame, alias: str, *extra_columns: str) -> DataFrame:
        cleaned = PRODUCT.clean(df).withColumnRenamed("prd_name", "name")
        return cleaned.select(
            "prd_id", struct(*PRODUCT_ATTRIBUTES).alias(alias), *extra_columns
        )

    tables = open_tables(spark, source)
    edited = pack_attributes(
        get_latest_edits(tables["catalog_edit"], PRODUCT), "new", "is_deleted"
    )
    comparison = edited.join(
        pack_attributes(tables["product"], "old"), "prd_id", "left"
    )

    old, new = col("old"), col("new")
    changed_cols = (
        when(~old[name].eqNullSafe(new[name]), name) for name in PRODUCT_ATTRIBUTES
    )
    change_kind = (
        when(col("is_deleted"), when(old.isNull(), "never_loaded").otherwise("retired"))
        .when(old.isNull(), "added")
        .when(old.eqNullSafe(new), "same")
        .otherwise("changed")
    )
    return comparison.select(
        "prd_id",
        change_kind.alias("change_kind"),
        when(change_kind == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )

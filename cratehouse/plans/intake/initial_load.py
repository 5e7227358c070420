"""Initial load of exported tables into a store, enforcing all constraints of the order database.

A row is rejected with the first of these reasons that applies:

``missing_value``
    A required value is null or empty.
``too_large``
    A string exceeds its column's byte limit.
``unknown_parent``
    A foreign key references a row that is missing from the export.
``refused_parent``
    A foreign key references a rejected row, so rejections cascade through all levels.
``duplicate``
    A loaded row with a lower row key has the same unique key.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    octet_length,
    struct,
    when,
)

from cratehouse.functions.logic import any_of
from cratehouse.operators.joins import prepare_skew_join
from cratehouse.operators.sets import union_all, union_with_label
from cratehouse.session import run_in_parallel, job, materialize
from cratehouse.sources import rules
from cratehouse.sources.schemas import REJECT_TABLE_NAMES, SOURCE_TABLES
from cratehouse.sources.store import Draft, Snapshot, Tables, open_store, open_tables

# Lookup codes are loaded first. Each group then references only tables loaded before it.
LOAD_ORDER = (
    ("app_user", "campaign"),
    ("shop", "ord_hdr"),
    ("product",),
    ("ord_dtl", "cmp_prd"),
)
# Keys that identify exported rows. Within an exported campaign, seq may repeat but prd_id may not.
ROW_KEYS = {
    **{name: table.key for name, table in SOURCE_TABLES.items()},
    "cmp_prd": ["cmp_id", "prd_id"],
}
# Unique constraints on loaded rows. The one on lookup_code applies only to product types.
UNIQUE_KEYS = {
    "lookup_code": ["cat_id", "name"],
    "app_user": ["username"],
    "shop": ["usr_id"],
    "cmp_prd": ["cmp_id", "seq"],
}


def load_export(draft: Draft, export: Snapshot) -> None:
    """Load each exported table into a draft, routing invalid rows to its reject table."""

    def write_table(name: str, validated: DataFrame) -> None:
        is_valid = isnull("reason")
        outputs = {
            name: validated.filter(is_valid),
            REJECT_TABLE_NAMES[name]: validated.filter(~is_valid),
        }
        draft.replace_all(**outputs)

    def validate_keys(name: str, df: DataFrame) -> DataFrame:
        validated = materialize(_flag_orphans(df, name, draft))
        return _flag_duplicates(validated, name) if name in UNIQUE_KEYS else validated

    def read_table(name: str) -> DataFrame:
        return export.verified(name).withColumn("reason", _row_validation_error(name))

    def load_table(name: str) -> None:
        write_table(name, validate_keys(name, read_table(name)))

    # Product types reference categories in the same table, so write the other codes first.
    codes = read_table("lookup_code")
    is_product_type = col("kind").eqNullSafe("prd_type")
    write_table("lookup_code", codes.filter(~is_product_type))
    write_table(
        "lookup_code",
        union_all(
            [
                codes.filter(~is_product_type),
                validate_keys("lookup_code", codes.filter(is_product_type)),
            ]
        ),
    )
    for names in LOAD_ORDER:
        run_in_parallel(draft.spark, (partial(load_table, name) for name in names))


def _row_validation_error(name: str) -> Column:
    """Return the rejection reason from a table's row-level checks, or null if they pass."""
    missing = [
        rules.is_missing(name, column)
        for column in rules.REQUIRED_TEXT_COLUMNS.get(name, ())
    ]
    too_large = [
        rules.is_too_long(name, column) for column in rules.TEXT_LIMITS.get(name, ())
    ]
    if name == "lookup_code":
        kind = col("kind")
        byte_length = octet_length("name")
        missing.append((kind != "period") & rules.is_missing(name, "name"))
        missing.append((kind == "prd_type") & rules.is_missing(name, "cat_id"))
        too_large += [
            (kind == code_kind) & (byte_length > limit)
            for code_kind, limit in rules.CODE_NAME_LIMITS.items()
        ]
    return when(any_of(missing), "missing_value").when(any_of(too_large), "too_large")


def _flag_orphans(df: DataFrame, name: str, tables: Tables) -> DataFrame:
    """Fill in ``reason`` for rows that reference a missing or rejected parent row."""
    joined, parent_statuses = df, []
    for column, target in rules.FOREIGN_KEYS[name].items():
        parent = rules.Parent.named(target)
        quarantine = {parent.table: tables[REJECT_TABLE_NAMES[parent.table]]}
        parent_ids = {
            "loaded": parent.ids(tables, column),
            "refused": parent.ids(quarantine, column),
        }
        joined = joined.join(
            union_with_label(f"{column}_fate", parent_ids), column, "left"
        )
        parent_statuses.append(col(f"{column}_fate"))
    unknown = when(
        any_of(status.isNull() for status in parent_statuses), "unknown_parent"
    )
    rejected = when(
        any_of(status == "refused" for status in parent_statuses), "refused_parent"
    )
    return joined.withColumn("reason", coalesce("reason", unknown, rejected)).select(
        df.columns
    )


def _flag_duplicates(df: DataFrame, name: str) -> DataFrame:
    """Flag otherwise valid rows that share a unique key, except the one with the lowest row key."""
    row_key = struct(*ROW_KEYS[name])
    by_unique_key = df.filter(isnull("reason")).groupBy(UNIQUE_KEYS[name])
    duplicate_keys = by_unique_key.agg(
        F.min(row_key).alias("first"), count("*").alias("rows")
    ).filter("rows > 1")
    joined = df.join(
        prepare_skew_join(materialize(duplicate_keys)), UNIQUE_KEYS[name], "left"
    )
    reason = coalesce("reason", when(row_key > col("first"), "duplicate"))
    return joined.withColumn("reason", reason).select(df.columns)


@job
def source_initial_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load an export into a new store, quarantining rows that violate a constraint.

    Dependent rows are quarantined too, which preserves referential integrity. Each row is written
    unchanged to its table or to ``<table>_refused``. The load is idempotent, but will not overwrite
    a store that has since ingested a feed. Returns the table name, ``|``-delimited key and reason
    for each rejected row.
    """
    store = open_store(spark, output)
    if unexpected_tables := store.folders.keys() - {
        *REJECT_TABLE_NAMES,
        *REJECT_TABLE_NAMES.values(),
    }:
        raise ValueError(
            f"{store.root} is in use: it holds {', '.join(sorted(unexpected_tables))}"
        )
    with store.update() as draft:
        load_export(draft, open_tables(spark, source))
    rejected_by_table = {
        name: store[REJECT_TABLE_NAMES[name]].select(
            concat_ws("|", *key).alias("key_text"), "reason"
        )
        for name, key in ROW_KEYS.items()
    }
    return union_with_label("table_name", rejected_by_table)

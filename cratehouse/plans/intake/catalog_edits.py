"""Ingest shop, product and campaign edits while enforcing table constraints.

Every edit gets one status:

``refused``
    The edit lacks a required value, exceeds a text length limit, references an unknown row, gives
    an owner a second shop, or deletes a row that is still referenced.
``superseded``
    An edit of the same row with a higher ``edit_id`` was accepted, in this run or an earlier one.
``added``, ``replaced``, ``removed`` or ``absent``
    The edit was applied; ``absent`` means the row to delete did not exist.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from cratehouse.operators.joins import (
    flag_key_exists,
    prepare_skew_join,
    prune_to_batch_keys,
)
from cratehouse.operators.sets import union_all, union_with_label
from cratehouse.plans.intake.deliveries import filter_unprocessed, check_foreign_keys
from cratehouse.session import job, materialize
from cratehouse.sources import rules
from cratehouse.sources.schemas import AUDIT_TIMES, SOURCE_TABLES
from cratehouse.sources.store import Draft, Tables, open_tables, open_working_copy

OUTCOME_TABLE = "catalog_edit_outcome"
# Process shops first so a product can reference a shop created in the same run.
ENTITIES = ("shop", "product", "campaign")
# Statuses of edits that modified a table. The sequential replay load shares the outcome table and
# writes "deleted" instead of "removed".
APPLIED_STATUSES = ("added", "replaced", "removed", "deleted")


def apply_edits(draft: Draft, feed: DataFrame) -> DataFrame:
    """Validate new edits, apply the latest valid one per row to a draft, and return the outcomes."""
    edits = materialize(filter_unprocessed(feed, draft[OUTCOME_TABLE], "edit_id"))
    unsupported = edits.filter(~col("entity").isin(*ENTITIES))
    outcomes = [
        unsupported.selectExpr("*", "'unknown entity' AS reason", "'refused' AS status")
    ]
    for entity in ENTITIES:
        (key,) = SOURCE_TABLES[entity].key
        entity_edits = edits.filter(col("entity") == entity).withColumn(
            "own_id", col(key)
        )
        validated = materialize(_with_rejection_reason(entity_edits, entity, draft))
        if entity == "shop":
            validated = materialize(_with_one_shop_per_owner(validated, draft["shop"]))
        outcomes.append(materialize(_with_status(validated, entity, draft)))
        write_edits(
            draft, entity, outcomes[-1].filter(col("status").isin(*APPLIED_STATUSES))
        )
    all_outcomes = union_all(outcomes)
    rejected = all_outcomes.filter("status = 'refused'")
    draft.append_all(
        catalog_edit_outcome=all_outcomes, catalog_edit_quarantine=rejected
    )
    return all_outcomes


def text_length_violations(entity: str) -> dict[str, Column]:
    """Map each text column to a predicate that is true when an edit exceeds its byte limit."""
    # The "shop_name" column is called "name" in the feed.
    return {
        column: octet_length(column.removeprefix("shop_")) > limit
        for column, limit in rules.TEXT_LIMITS[entity].items()
    }


def _with_rejection_reason(edits: DataFrame, entity: str, tables: Tables) -> DataFrame:
    """Validate edits against the current tables and add a rejection ``reason`` (null if valid)."""
    (key,) = SOURCE_TABLES[entity].key
    deletions = edits.filter("is_deleted")
    child_tables = [
        child for child, keys in rules.FOREIGN_KEYS.items() if keys.get(key) == entity
    ]
    referenced = union_all(
        prune_to_batch_keys(tables[child], deletions, key) for child in child_tables
    ).distinct()
    validated = flag_key_exists(
        check_foreign_keys(edits, entity, tables),
        prepare_skew_join(referenced),
        key,
        "in_use",
    )
    required_cols = rules.REQUIRED_EDIT_COLUMNS[entity]
    upsert_error = coalesce(
        *(
            when(rules.is_missing("catalog_edit", name), f"{name} is missing")
            for name in required_cols
        ),
        *(
            when(too_long, f"{name} is too long")
            for name, too_long in text_length_violations(entity).items()
        ),
        concat(lit("unknown "), "unknown_id"),
    )
    reason = (
        when(isnull(key), f"{key} is missing")
        .when(~col("is_deleted"), upsert_error)
        .when(col("in_use"), "still in use")
    )
    return validated.select(*edits.columns, reason.alias("reason"))


def _with_one_shop_per_owner(edits: DataFrame, shops: DataFrame) -> DataFrame:
    """Reject an owner's second shop. The existing shop takes precedence, then the earliest edit."""
    is_valid_upsert = isnull("reason") & ~col("is_deleted")
    upserts = edits.filter(is_valid_upsert).select("usr_id", "shop_id", "edit_id")
    owner_shops = union_all(
        [upserts, prune_to_batch_keys(shops, upserts, "usr_id", "shop_id")]
    )
    first_shop = F.min(struct("edit_id", "shop_id"))["shop_id"].alias("first_shop")
    joined = edits.join(
        prepare_skew_join(owner_shops.groupBy("usr_id").agg(first_shop)),
        "usr_id",
        "left",
    )
    is_second_shop = is_valid_upsert & (col("shop_id") != col("first_shop"))
    reason = when(is_second_shop, "owner has another shop").otherwise(col("reason"))
    return joined.withColumn("reason", reason).drop("first_shop")


def _with_status(edits: DataFrame, entity: str, tables: Tables) -> DataFrame:
    (key,) = SOURCE_TABLES[entity].key
    is_accepted = col("status").isin(*APPLIED_STATUSES, "absent")
    prior_edits = tables[OUTCOME_TABLE].filter((col("entity") == entity) & is_accepted)
    valid = edits.filter(isnull("reason")).select("own_id", "edit_id")
    history = union_all(
        [valid, prune_to_batch_keys(prior_edits, valid, "own_id", "edit_id")]
    )
    latest = history.groupBy("own_id").agg(F.max("edit_id").alias("latest"))
    joined = edits.join(prepare_skew_join(latest), "own_id", "left")
    joined = flag_key_exists(
        joined, prune_to_batch_keys(tables[entity], edits, key), key, "was_stored"
    )
    row_exists = col("was_stored")
    status = (
        when(isnotnull("reason"), "refused")
        .when(col("edit_id") < col("latest"), "superseded")
        .when(col("is_deleted"), when(row_exists, "removed").otherwise("absent"))
        .otherwise(when(row_exists, "replaced").otherwise("added"))
    )
    return joined.select(*edits.columns, status.alias("status"))


def write_edits(draft: Draft, entity: str, edits: DataFrame) -> None:
    """Apply accepted upserts and deletes to a draft's table. Expects at most one edit per id."""
    if edits.isEmpty():
        return
    table = SOURCE_TABLES[entity]
    audit_cols = {name: coalesce(name, "received_at") for name in AUDIT_TIMES}
    upserts = edits.filter(~col("is_deleted")).withColumns(
        {"shop_name": col("name"), **audit_cols}
    )
    unchanged = draft[entity].join(edits, table.key, "left_anti")
    draft.replace(entity, union_all([unchanged, table.conform(upserts)]))


@job
def apply_catalog_edits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Apply the catalogue edits in ``inbox`` (default: ``source``) to the tables at ``output``.

    Edits that violate a constraint are quarantined with a reason. Among valid edits, the highest
    ``edit_id`` per row wins, so a late-arriving older edit cannot overwrite or restore a row. The
    load is idempotent. Returns this run's outcome counts per table.
    """
    store = open_working_copy(spark, source, output)
    with store.update() as draft:
        outcomes = apply_edits(
            draft, open_tables(spark, inbox or source)["catalog_edit"]
        )
    metrics = (
        "added_rows",
        "replaced_rows",
        "removed_rows",
        "superseded_edits",
        "refused_edits",
    )
    counts = [
        count_if(col("status") == name.split("_")[0]).alias(name) for name in metrics
    ]
    per_table = {
        name: outcomes.filter(col("entity") == name).agg(*counts) for name in ENTITIES
    }
    return union_with_label("table_name", per_table)

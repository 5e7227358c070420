"""Ingest new lines for existing orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from cratehouse.functions.logic import any_of
from cratehouse.operators.joins import prune_to_batch_keys
from cratehouse.operators.ranking import first_per_group
from cratehouse.operators.sequences import continue_sequence
from cratehouse.operators.sets import union_with_label
from cratehouse.plans.intake.deliveries import (
    with_audit_timestamps,
    filter_unprocessed,
    check_foreign_keys,
)
from cratehouse.plans.intake.documents import LINE_FIELDS
from cratehouse.session import job, materialize
from cratehouse.sources.rules import is_out_of_range, is_too_long
from cratehouse.sources.store import Draft, Tables, open_tables, open_working_copy

OUTCOME_TABLE = "ord_dtl_entry_outcome"
REQUIRED_COLUMNS = ("ord_id", "prd_id", "shp_stat_id")
# These columns have a wider type in the feed than in the target table.
DOWNCAST_COLUMNS = ("unit_price", "discount", "rating")


def append_lines(draft: Draft, feed: DataFrame) -> None:
    """Record an outcome for each new ``feed`` entry and append valid ones to a draft's ``ord_dtl``."""
    entries = materialize(
        _validate_entries(
            filter_unprocessed(feed, draft[OUTCOME_TABLE], "entry_id"), draft
        )
    )
    existing_keys = prune_to_batch_keys(draft["ord_dtl"], feed, "ord_id", "seq")
    assigned_seqs = _assign_line_numbers(
        entries.filter(isnull("refusal")), existing_keys
    )
    is_appended = isnotnull("granted_seq")
    status = coalesce(
        "refusal", when(is_appended, "appended").otherwise("duplicate_seq")
    )
    outcomes = materialize(
        entries.join(assigned_seqs, "entry_id", "left").withColumn("status", status)
    )

    comment = when(col("comment_text") != "", col("comment_text"))
    normalized = outcomes.withColumns(
        {"seq": col("granted_seq"), "comment_text": comment}
    )
    draft.append_all(
        ord_dtl=with_audit_timestamps(normalized.filter(is_appended)),
        ord_dtl_entry_outcome=normalized,
        ord_dtl_entry_quarantine=outcomes.filter(~is_appended),
    )


def _validate_entries(entries: DataFrame, tables: Tables) -> DataFrame:
    """Add ``refusal``: the rejection reason from row-level and foreign key checks, or null."""
    out_of_range = any_of(is_out_of_range("ord_dtl", name) for name in DOWNCAST_COLUMNS)
    rejection_reason = (
        when(any_of(isnull(name) for name in REQUIRED_COLUMNS), "missing_value")
        .when(out_of_range | is_too_long("ord_dtl", "comment_text"), "too_large")
        .when(isnotnull("unknown_id"), "unknown_parent")
    )
    return check_foreign_keys(entries, "ord_dtl", tables).withColumn(
        "refusal", rejection_reason
    )


def _assign_line_numbers(entries: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return ``granted_seq`` for each entry that can be assigned an unused line number.

    All entries are numbered before deduplication. A duplicate number never exceeds the order's
    current maximum, so rejecting its entry afterwards does not affect any other entry's number.
    """
    key = ["ord_id", "seq"]
    numbered = continue_sequence(
        entries.select("entry_id", *key), existing_keys, "ord_id", "entry_id"
    )
    deduplicated = first_per_group(numbered.filter(isnotnull("seq")), key, ["entry_id"])
    return deduplicated.join(existing_keys, key, "left_anti").selectExpr(
        "entry_id", "seq AS granted_seq"
    )


@job
def order_line_append(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Append incoming lines to their orders, assigning line numbers where missing.

    Entries are applied in ``entry_id`` order. Those rejected as ``missing_value``, ``too_large``,
    ``unknown_parent`` or ``duplicate_seq`` are quarantined and do not consume a line number. The
    job is idempotent. Returns the outcome of every entry.
    """
    store = open_working_copy(spark, source, output)
    with store.update() as draft:
        append_lines(draft, open_tables(spark, inbox or source)["ord_dtl_entry"])
    return store[OUTCOME_TABLE]


@job
def price_lines(spark: SparkSession, source: str) -> DataFrame:
    """Replace each incoming line's price with its product's catalogue price.

    Lines with an unknown product are flagged instead of failing the batch.
    """
    tables = open_tables(spark, source)
    entries = (
        tables["ord_dtl_entry"].select("entry_id", "ord_id", "prd_id", "qty").distinct()
    )
    prices = tables["product"].selectExpr(
        "prd_id", "price AS unit_price", "'priced' AS status"
    )
    status = coalesce("status", lit("unknown_product")).alias("status")
    return entries.join(prices, "prd_id", "left").select(
        *entries.columns, "unit_price", status
    )


@job
def union_line_batches(spark: SparkSession, source: str) -> DataFrame:
    """Union existing and incoming lines, labelling each row's source in ``origin``.

    No rows are validated or dropped. Columns use the wider of the two types to preserve precision.
    """
    tables = open_tables(spark, source)
    combined = union_with_label(
        "origin", {"stored": tables["ord_dtl"], "new": tables["ord_dtl_entry"]}
    )
    return combined.select("origin", "entry_id", "ord_id", *LINE_FIELDS, "created_at")

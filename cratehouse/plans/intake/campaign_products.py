"""Ingest the campaign product feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, when

from cratehouse.operators.joins import prune_to_batch_keys
from cratehouse.operators.ranking import first_per_group
from cratehouse.operators.sequences import continue_sequence
from cratehouse.plans.intake.deliveries import (
    with_audit_timestamps,
    filter_unprocessed,
    check_foreign_keys,
)
from cratehouse.session import job, materialize
from cratehouse.sources.store import Draft, open_tables, open_working_copy

OUTCOME_TABLE = "cmp_prd_entry_outcome"
CAMPAIGN_PRODUCT_KEY = ["cmp_id", "prd_id"]


def add_campaign_products(draft: Draft, feed: DataFrame) -> None:
    """Append new campaign-product pairs to the draft's ``cmp_prd`` and log new entries' outcomes."""
    entries = filter_unprocessed(feed, draft[OUTCOME_TABLE], "entry_id")
    entries = materialize(check_foreign_keys(entries, "cmp_prd", draft))
    existing_pairs = prune_to_batch_keys(
        draft["cmp_prd"], feed, *CAMPAIGN_PRODUCT_KEY, "seq"
    )

    deduplicated = first_per_group(
        entries.filter(isnull("unknown_id")), CAMPAIGN_PRODUCT_KEY, ["entry_id"]
    )
    new_pairs = deduplicated.join(existing_pairs, CAMPAIGN_PRODUCT_KEY, "left_anti")
    inserts = materialize(
        continue_sequence(new_pairs, existing_pairs, "cmp_id", "entry_id")
    )

    status = (
        when(isnull("cmp_id") | isnull("prd_id"), "missing_value")
        .when(isnotnull("unknown_id"), "unknown_parent")
        .when(isnull("seq"), "exists")
        .otherwise("added")
    )
    outcomes = entries.join(inserts.select("entry_id", "seq"), "entry_id", "left")
    draft.append_all(
        cmp_prd=with_audit_timestamps(inserts),
        cmp_prd_entry_outcome=outcomes.withColumn("status", status),
    )


@job
def campaign_product_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load campaign-product pairs from the feed, skipping duplicates.

    Each entry's status is ``added``, ``missing_value``, ``unknown_parent`` or ``exists`` (duplicate
    pair). New pairs continue their campaign's sequence numbers in ``entry_id`` order. The load is
    idempotent. Returns the outcome of every entry.
    """
    store = open_working_copy(spark, source, output)
    with store.update() as draft:
        add_campaign_products(
            draft, open_tables(spark, inbox or source)["cmp_prd_entry"]
        )
    return store[OUTCOME_TABLE]

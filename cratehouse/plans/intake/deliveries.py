"""Ingestion steps shared by all feeds. Each record is processed once, even if redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from cratehouse.operators.joins import (
    fits_broadcast,
    flag_key_exists,
    prune_to_batch_keys,
)
from cratehouse.sources.rules import FOREIGN_KEYS, Parent
from cratehouse.sources.schemas import with_audit_times
from cratehouse.sources.store import Tables


def deduplicate_feed(feed: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate feed rows by ``id_col``."""
    if fits_broadcast(feed):
        # Repartition so a small batch is not coalesced into one task and parsed on a single core.
        feed = feed.repartition(
            feed.sparkSession.sparkContext.defaultParallelism, id_col
        )
    return feed.dropDuplicates([id_col])


def filter_unprocessed(feed: DataFrame, outcomes: DataFrame, id_col: str) -> DataFrame:
    """Return the deduplicated feed rows whose ``id_col`` has no recorded outcome.

    Outcomes are committed together with the accepted rows, so this filter makes reruns, replayed
    batches and redeliveries idempotent.
    """
    deduplicated = deduplicate_feed(feed, id_col)
    return deduplicated.join(
        prune_to_batch_keys(outcomes, feed, id_col), id_col, "left_anti"
    )


def check_foreign_keys(
    df: DataFrame, table: str, tables: Tables, skip: str = ""
) -> DataFrame:
    """Add ``unknown_id``, naming the first unmatched foreign key of ``table``, ignoring ``skip``."""
    flagged, violations = df, []
    for column, parent in FOREIGN_KEYS[table].items():
        if column != skip:
            parent_ids = prune_to_batch_keys(
                Parent.named(parent).ids(tables, column), df, column
            )
            flagged = flag_key_exists(flagged, parent_ids, column, f"has_{column}")
            violations.append(when(~col(f"has_{column}"), column))
    return flagged.select(*df.columns, coalesce(*violations).alias("unknown_id"))


def with_audit_timestamps(df: DataFrame) -> DataFrame:
    """Set the audit timestamps to ``received_at`` so they are deterministic across reruns."""
    return with_audit_times(df, col("received_at"))

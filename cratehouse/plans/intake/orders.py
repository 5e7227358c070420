"""Order ingestion: record an outcome for every request and write each order atomically.

Requests are applied in ``doc_id`` order. Each gets the first status that applies:

``invalid``
    The body is not an order document, or a required field is missing.
``conflict``
    The order id already exists, or was assigned to an earlier request.
``error``
    A value is invalid for its column, a foreign key has no match, or a line number is duplicated.
``accepted``
    The header and lines are stored.

A rejected request does not reserve its order id, so it can be corrected and resubmitted. Requests
therefore need no sequential processing: the first valid request per order id is accepted.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from cratehouse.operators.joins import (
    flag_key_exists,
    with_size_hint,
    prepare_skew_join,
    prune_to_batch_keys,
)
from cratehouse.operators.sets import union_all
from cratehouse.plans.intake import documents
from cratehouse.plans.intake.deliveries import (
    with_audit_timestamps,
    filter_unprocessed,
    check_foreign_keys,
)
from cratehouse.plans.intake.documents import HEADER_FIELDS
from cratehouse.session import run_in_parallel, job, materialize, scratch_location
from cratehouse.sources.store import Draft, Tables, open_tables, open_working_copy

OUTCOME_TABLE = "order_inbox_outcome"


def ingest_orders(draft: Draft, inbox: DataFrame) -> None:
    """Record an outcome for each new request in ``inbox`` and append accepted orders to a draft.

    Existing orphan lines (lines without a header) may share an accepted order's id. They are moved
    to ``ord_dtl_quarantine``; otherwise they would join to that order and could duplicate its keys.
    """
    parsed = documents.parse_requests(
        filter_unprocessed(inbox, draft[OUTCOME_TABLE], "doc_id")
    ).drop("body")
    requests = materialize(
        documents.check_required_fields(parsed).withColumns(documents.header_values())
    )
    lines = materialize(_numbered_lines(requests.filter("verdict = 'ok'")))
    checked = materialize(_with_rejection_reason(requests, lines, draft))
    results = materialize(_with_status(checked, draft))

    is_accepted = col("status") == "accepted"
    accepted = results.filter(is_accepted)
    new_ids = with_size_hint(
        accepted.select("doc_id", "ord_id"), inbox.select("doc_id")
    )
    confirmation_cols = ("ord_id", "total_amount", "total_discount")
    outcomes = results.withColumns(
        {name: when(is_accepted, col(name)) for name in confirmation_cols}
    )
    rejected = with_size_hint(results.filter(~is_accepted), inbox)
    quarantined = (
        inbox.select("doc_id", "body")
        .join(rejected, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    existing_lines = draft["ord_dtl"]
    new_lines = with_audit_timestamps(lines.join(new_ids, "doc_id", "left_semi"))

    def write_tables() -> None:
        draft.append_all(
            ord_hdr=with_audit_timestamps(accepted),
            ord_dtl=new_lines,
            order_inbox_outcome=outcomes,
            order_inbox_quarantine=quarantined,
        )

    def count_orphans() -> int:
        return (
            prune_to_batch_keys(existing_lines, new_ids, "ord_id")
            .join(new_ids, "ord_id", "left_semi")
            .count()
        )

    _, orphan_count = run_in_parallel(draft.spark, [write_tables, count_orphans])
    if orphan_count:
        draft.append(
            "ord_dtl_quarantine", existing_lines.join(new_ids, "ord_id", "left_semi")
        )
        draft.replace(
            "ord_dtl",
            union_all([existing_lines.join(new_ids, "ord_id", "left_anti"), new_lines]),
        )


def _first_error(*checks: tuple[Column, Column | str]) -> Column:
    return coalesce(*(when(failed, reason) for failed, reason in checks))


def _numbered_lines(requests: DataFrame) -> DataFrame:
    lines = documents.explode_order_lines(requests, "ord_id", "received_at")
    seq_window = Window.partitionBy("doc_id").orderBy("seq", "line_index")
    return lines.withColumn("repeats_seq", col("seq") == lag("seq").over(seq_window))


def _find_line_errors(lines: DataFrame, tables: Tables) -> DataFrame:
    """Return the index and error of the first invalid line for each request that has one."""
    checked = check_foreign_keys(lines, "ord_dtl", tables, skip="ord_id")
    error = _first_error(
        (isnotnull("misfit"), concat("misfit", lit(" does not fit"))),
        (isnull("seq"), "seq does not fit"),
        (isnotnull("unknown_id"), concat(lit("unknown "), "unknown_id")),
        (col("repeats_seq"), "repeated seq"),
    )
    invalid_lines = checked.withColumn("reason", error).filter(isnotnull("reason"))
    return invalid_lines.groupBy("doc_id").agg(
        F.min(struct("line_index", "reason")).alias("line_fault")
    )


def _with_rejection_reason(
    requests: DataFrame, lines: DataFrame, tables: Tables
) -> DataFrame:
    """Return each request's header with its rejection ``reason``, which is null if it is valid."""
    checked = check_foreign_keys(requests, "ord_hdr", tables)
    checked = checked.join(_find_line_errors(lines, tables), "doc_id", "left")
    validation_status = col("verdict")
    error = _first_error(
        (validation_status == "malformed", "body is not one JSON object"),
        (
            validation_status == "bad_header",
            "header lacks ord_id, usr_id, pay_stat_id or lines",
        ),
        (
            validation_status == "bad_line",
            "line lacks prd_id, qty, unit_price or shp_stat_id",
        ),
        (isnotnull("line_fault"), col("line_fault.reason")),
        *((isnull(name), f"{name} does not fit") for name in HEADER_FIELDS),
        (isnotnull("unknown_id"), concat(lit("unknown "), "unknown_id")),
    )
    return checked.select(
        "doc_id",
        "received_at",
        *HEADER_FIELDS,
        "verdict",
        error.alias("reason"),
        coalesce("bad_line_index", "line_fault.line_index").alias("line_index"),
    )


def _with_status(checked: DataFrame, tables: Tables) -> DataFrame:
    """Resolve order id conflicts and add each request's ``status``."""
    valid_requests = checked.filter(isnull("reason"))
    first_valid = valid_requests.groupBy("ord_id").agg(F.min("doc_id").alias("winner"))
    existing_keys = prune_to_batch_keys(tables["ord_hdr"], checked, "ord_id")
    flagged = flag_key_exists(checked, existing_keys, "ord_id", "is_stored")
    flagged = flagged.join(prepare_skew_join(first_valid), "ord_id", "left")
    status = (
        when(col("verdict") != "ok", "invalid")
        .when(col("is_stored") | (col("doc_id") > col("winner")), "conflict")
        .when(isnotnull("reason"), "error")
        .otherwise("accepted")
    )
    is_conflict = status == "conflict"
    return flagged.withColumns(
        {
            "status": status,
            "reason": when(is_conflict, "ord_id is taken").otherwise(col("reason")),
            "line_index": when(~is_conflict, col("line_index")),
        }
    ).drop("verdict", "is_stored", "winner")


@job
def order_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest submitted orders into the order tables and record an outcome for every request.

    Headers, lines, outcomes and quarantined requests are committed atomically. Existing orders are
    never modified, and the job is idempotent. Returns the outcome of every request, including the
    order id and totals for accepted ones.
    """
    store = open_working_copy(spark, source, output)
    with store.update() as draft:
        ingest_orders(draft, open_tables(spark, inbox or source)["order_inbox"])
    return store[OUTCOME_TABLE]


@job
def order_refusal_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Count rejected requests by status and reason, including how many were later corrected.

    ``later_accepted`` counts those whose order id was accepted in a later request; the rest may be
    lost sales. ``source`` is either the output of an ingestion run or an export, in which case its
    inbox is ingested into a scratch location as a dry run.
    """
    tables = open_tables(spark, source)
    if OUTCOME_TABLE not in tables:
        dry_run_path = scratch_location(spark, "trial")
        order_ingest(spark, source, dry_run_path)
        tables = open_tables(spark, dry_run_path)
    accepted = tables[OUTCOME_TABLE].selectExpr("ord_id", "doc_id AS accepted_doc_id")
    return (
        tables["order_inbox_quarantine"]
        .join(accepted, "ord_id", "left")
        .groupBy("status", "reason")
        .agg(
            count("*").alias("requests"),
            count_if(col("accepted_doc_id") > col("doc_id")).alias("later_accepted"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )

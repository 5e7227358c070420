"""Streaming jobs over the order request inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, isnull, lit

from cratehouse.functions.cleaning import or_zero
from cratehouse.functions.dates import hour_start
from cratehouse.operators.sets import union_all
from cratehouse.plans.intake.deliveries import filter_unprocessed
from cratehouse.plans.intake.documents import parse_requests
from cratehouse.plans.intake.orders import OUTCOME_TABLE, ingest_orders
from cratehouse.session import job
from cratehouse.sources.store import Draft, open_store, open_working_copy
from cratehouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_inbox_stream,
    run_stream,
)

HOURLY_COUNTS = ("deliveries", "requests", "malformed", "lines_posted")


@job
def order_ingest_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream order requests into the order tables, using the same rules as ``order_ingest``.

    An accepted order id can never be reused, and a redelivered request keeps its original outcome.
    As long as first deliveries arrive in request number order, outcomes are independent of
    micro-batch boundaries and restarts. Returns the outcome of every request processed so far.
    """
    store = open_working_copy(spark, source, output)
    requests = read_inbox_stream(spark, inbox or source, "order_inbox", pacing)
    run_stream(requests, store, "order_ingest", ingest_orders, pacing)
    return store[OUTCOME_TABLE]


def _count_requests(draft: Draft, batch: DataFrame) -> None:
    new_requests = filter_unprocessed(batch, draft["live_seen_request"], "doc_id")
    hour = hour_start("received_at").alias("hour_start")
    per_request = parse_requests(new_requests).select(
        hour,
        lit(1).alias("requests"),
        isnull("doc").cast("int").alias("malformed"),
        array_size("doc.lines").alias("lines_posted"),
    )
    per_delivery = batch.select(hour, lit(1).alias("deliveries"))
    counts = union_all([draft["live_inbox_hourly"], per_request, per_delivery])
    sum_exprs = (or_zero(F.sum(name)).alias(name) for name in HOURLY_COUNTS)
    draft.replace("live_inbox_hourly", counts.groupBy("hour_start").agg(*sum_exprs))
    draft.append("live_seen_request", new_requests)


@job
def inbox_hourly_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly order inbox counts to detect client retries and malformed payloads.

    ``deliveries`` counts every row. ``requests``, ``malformed`` and ``lines_posted`` count each
    request once, no matter how late its duplicates arrive. Returns the current hourly table.
    """
    store = open_store(spark, output)
    requests = read_inbox_stream(spark, inbox or source, "order_inbox", pacing)
    run_stream(requests, store, "inbox_hourly", _count_requests, pacing)
    return store["live_inbox_hourly"]

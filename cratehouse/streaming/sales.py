"""Streaming jobs over order headers and lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, isnull, lit

from cratehouse.functions.dates import date_key
from cratehouse.functions.money import line_amount, money_or_fail
from cratehouse.operators.joins import prune_to_batch_keys
from cratehouse.operators.sets import union_all, union_with_label
from cratehouse.plans.reports.exports import aggregate_daily_sales
from cratehouse.plans.sales import sellable_products
from cratehouse.session import job, materialize
from cratehouse.sources.schemas import MONTH_PARTITION, TABLES
from cratehouse.sources.store import Draft, Tables, open_store, open_tables
from cratehouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_inbox_stream,
    run_stream,
)

DAILY_SALES_TABLE = "live_sales_daily"
FACT_TABLE = "live_fact_order_line"
SEEN_ORDERS_TABLE = "live_seen_order"
PENDING_LINES_TABLE = "live_waiting_line"
RELEASED_LINES_TABLE = "live_released_line"

# Each state store partition writes a file per micro-batch, and one row per day needs only a few.
STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


@job
def sales_daily_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily sales as headers arrive; a late order updates the total for its order date.

    The streaming state is one row per calendar day. Returns the current daily table.
    """

    def overwrite_daily_sales(draft: Draft, daily_totals: DataFrame) -> None:
        draft.replace(DAILY_SALES_TABLE, daily_totals)

    store = open_store(spark, output)
    totals = aggregate_daily_sales(
        read_inbox_stream(spark, inbox or source, "ord_hdr", pacing)
    )
    run_stream(
        totals,
        store,
        "sales_daily",
        overwrite_daily_sales,
        pacing,
        "complete",
        STATE_PARTITION_SETTINGS,
    )
    return store[DAILY_SALES_TABLE]


def _match_lines(draft: Draft, batch: DataFrame, products: DataFrame) -> None:
    """Join new and pending lines to their headers and append the matches to the fact table."""
    batch = materialize(batch)
    new_headers = batch.filter("feed = 'ord_hdr'").select(
        "ord_id", date_key("order_date").alias("order_date_key"), "usr_id"
    )
    batch_lines = batch.filter("feed = 'ord_dtl'")
    pending_lines = draft[PENDING_LINES_TABLE]
    headers = union_all(
        [
            new_headers,
            prune_to_batch_keys(
                draft[SEEN_ORDERS_TABLE], batch_lines, *new_headers.columns
            ),
        ]
    )
    new_lines = TABLES[PENDING_LINES_TABLE].conform(
        batch_lines.join(products, "prd_id")
    )
    joined = new_lines.join(headers.withColumn("match", lit("new")), "ord_id", "left")
    released = prune_to_batch_keys(
        pending_lines, new_headers, *pending_lines.columns
    ).join(new_headers, "ord_id")
    lines = materialize(
        union_all([joined, released.withColumn("match", lit("released"))])
    )

    facts = lines.filter(isnotnull("match")).withColumns(
        {
            "line_amount": money_or_fail(line_amount(), "line_amount"),
            MONTH_PARTITION: expr("order_date_key div 100"),
        }
    )
    unmatched = lines.filter(isnull("match"))
    released = lines.filter("match = 'released'")
    draft.append_all(
        **{
            FACT_TABLE: facts,
            SEEN_ORDERS_TABLE: new_headers,
            PENDING_LINES_TABLE: unmatched,
            RELEASED_LINES_TABLE: released,
        }
    )
    # Each header arrives only once, so released lines need not be purged until they exceed half of
    # the pending table. This avoids rewriting orphan lines in every micro-batch.
    if 2 * draft[RELEASED_LINES_TABLE].count() > draft[PENDING_LINES_TABLE].count():
        draft.replace_all(
            **{
                PENDING_LINES_TABLE: get_pending_lines(draft),
                RELEASED_LINES_TABLE: released.limit(0),
            }
        )


def get_pending_lines(tables: Tables) -> DataFrame:
    """Return the lines in a stream's output whose header has not arrived yet."""
    return tables[PENDING_LINES_TABLE].join(
        tables[RELEASED_LINES_TABLE], ["ord_id", "seq"], "left_anti"
    )


@job
def fact_order_line_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load the order line fact table from headers and lines that may arrive in either order.

    A line is buffered until its header arrives, with no timeout. A stream-stream join would keep
    every line in state forever; this job buffers only lines that arrive before their header.
    Products and shops are read from ``source``. Returns the current fact table.
    """
    products = sellable_products(open_tables(spark, source)).select("prd_id", "shop_id")
    required_columns = {
        "ord_hdr": ("ord_id", "order_date", "usr_id"),
        "ord_dtl": ("ord_id", "seq", "prd_id", "qty", "unit_price", "discount"),
    }
    feeds = {
        name: read_inbox_stream(spark, inbox or source, name, pacing).select(*columns)
        for name, columns in required_columns.items()
    }

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        _match_lines(draft, batch, products)

    store = open_store(spark, output)
    run_stream(
        union_with_label("feed", feeds), store, "fact_order_line", process_batch, pacing
    )
    return store[FACT_TABLE].drop(MONTH_PARTITION)

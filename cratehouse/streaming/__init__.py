"""Streaming jobs that update tables as files arrive, and a report on those tables.

All streams accept the same options:

``output``
    The store to update. It also holds the stream's checkpoint, so rerunning the job with the same
    ``output`` resumes the stream.
``inbox``
    The landing directory, where files arrive under ``<table>.parquet/``. Defaults to ``source``.
``pacing``
    The trigger configuration: maximum micro-batch size, and whether to stop once all available
    files are processed.

Late data must never be dropped, so no job uses a watermark. State that must be retained
indefinitely is therefore persisted in tables, to avoid unbounded state growth on executors.
"""

from cratehouse.streaming.catalog import campaign_bridge_stream, dim_product_stream
from cratehouse.streaming.inbox import inbox_hourly_stream, order_ingest_stream
from cratehouse.streaming.reports import live_product_sales
from cratehouse.streaming.sales import fact_order_line_stream, sales_daily_stream

__all__ = [
    "campaign_bridge_stream",
    "dim_product_stream",
    "fact_order_line_stream",
    "inbox_hourly_stream",
    "live_product_sales",
    "order_ingest_stream",
    "sales_daily_stream",
]

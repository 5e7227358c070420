"""Test each stream across micro-batches, including failure, batch replay and recovery."""

import os
import random
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cratehouse import streaming
from cratehouse.sources.store import TableStore, open_store, open_tables
from cratehouse.streaming import catalog, runner
from cratehouse.streaming.runner import TriggerConfig
from cratehouse.streaming.sales import get_pending_lines
from tests import one_at_a_time
from tests.markets import make_product, make_clean_market
from tests.one_at_a_time import normalize_numeric_comments
from tests.support import (
    SQL_FILES,
    arrow_table,
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_tuples,
)

BATCHES = 3


def read_shuffled_rows(export_dir: str, name: str) -> list[dict]:
    rows = read_rows(export_dir, name)
    return random.Random(name).sample(rows, len(rows))


def deliver(
    inbox: Path, name: str, rows: list[dict], batch: int, batches: int = BATCHES
) -> None:
    table_dir = inbox / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    batch_rows = rows[len(rows) * batch // batches : len(rows) * (batch + 1) // batches]
    path = table_dir / f"{batch}.parquet"
    pq.write_table(arrow_table(name, batch_rows), path)
    mtime = path.stat().st_mtime + batch
    os.utime(path, (mtime, mtime))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run_interrupted(spark, messy, tmp_path, output, monkeypatch):
    """Run a job, inject a failure right after it publishes its second batch, then restart it."""
    original_update = TableStore.update

    @contextmanager
    def update_then_fail(store):
        with original_update(store) as draft:
            yield draft
        if 1 in store.progress.values():
            raise OSError("the machine is gone")

    def run(job, **input_rows: list[dict]):
        inbox = tmp_path / "inbox"
        job_args = (spark, messy, output, str(inbox), TriggerConfig(files_per_batch=1))
        for name, rows in input_rows.items():
            deliver(inbox, name, rows, 0)
            deliver(inbox, name, rows, 1)
        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "update", update_then_fail)
            with pytest.raises(StreamingQueryException, match="the machine is gone"):
                job(*job_args)
        store_at_failure = open_store(spark, output)
        for name, rows in input_rows.items():
            deliver(inbox, name, rows, 2)
        result = job(*job_args)
        assert list(open_store(spark, output).progress.values()) == [BATCHES - 1]
        return store_at_failure, result

    return run


def test_order_ingest(spark, messy, output, run_interrupted):
    sorted_rows = sorted(read_rows(messy, "order_inbox"), key=lambda row: row["doc_id"])
    redelivered = read_shuffled_rows(messy, "order_inbox")[:150]
    _, result = run_interrupted(
        streaming.order_ingest_stream, order_inbox=sorted_rows + redelivered
    )

    responses, headers, lines = one_at_a_time.ingest(messy)
    assert_same_rows(collect_tuples(result), responses)
    tables = open_tables(spark, output)
    for name, new_rows in {"ord_hdr": headers, "ord_dtl": lines}.items():
        expected = as_tuples(name, read_rows(messy, name) + new_rows)
        assert normalize_numeric_comments(
            collect_tuples(tables[name])
        ) == normalize_numeric_comments(expected)
    assert tables["order_inbox_quarantine"].count() == len(responses) - len(headers)


def test_inbox_hourly(messy, run_interrupted):
    rows = read_shuffled_rows(messy, "order_inbox")
    _, result = run_interrupted(streaming.inbox_hourly_stream, order_inbox=rows)

    hourly_counts = defaultdict(Counter)
    seen_doc_ids = set()
    for row in rows:
        counts = hourly_counts[
            row["received_at"].replace(minute=0, second=0, microsecond=0)
        ]
        counts["deliveries"] += 1
        if row["doc_id"] not in seen_doc_ids:
            seen_doc_ids.add(row["doc_id"])
            doc = one_at_a_time.parse(row["body"])
            line_count = len(one_at_a_time.extract_line_objects(doc))
            counts.update(
                requests=1, malformed=int(doc is None), lines_posted=line_count
            )
    expected = [
        (hour, *(counts[c] for c in result.columns[1:]))
        for hour, counts in hourly_counts.items()
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_sales_daily(messy, run_interrupted):
    store_at_failure, result = run_interrupted(
        streaming.sales_daily_stream, ord_hdr=read_shuffled_rows(messy, "ord_hdr")
    )
    assert 0 < store_at_failure["live_sales_daily"].count() < result.count()
    assert_matches_sql(result, "sales_daily_stream", messy)


def test_fact_order_line(spark, messy, output, run_interrupted):
    input_rows = {
        name: read_shuffled_rows(messy, name) for name in ("ord_hdr", "ord_dtl")
    }
    store_at_failure, result = run_interrupted(
        streaming.fact_order_line_stream, **input_rows
    )
    assert_matches_sql(result, "fact_order_line_stream", messy)

    pending_order_ids = set(
        collect_tuples(get_pending_lines(open_tables(spark, output)), "ord_id")
    )
    assert pending_order_ids < set(
        collect_tuples(get_pending_lines(store_at_failure), "ord_id")
    )
    assert pending_order_ids.isdisjoint(
        (row["ord_id"],) for row in input_rows["ord_hdr"]
    )


@pytest.mark.parametrize(("fold_share", "rewrites"), [(0, 3), (10, 0)])
def test_product_dimension(
    messy, output, run_interrupted, monkeypatch, fold_share, rewrites
):
    monkeypatch.setattr(catalog, "FOLD_SHARE", fold_share)
    store_at_failure, result = run_interrupted(
        streaming.dim_product_stream,
        catalog_edit=read_shuffled_rows(messy, "catalog_edit"),
    )
    expected = (
        connect_duckdb(messy)
        .sql(SQL_FILES["dim_product_stream"].read_text())
        .fetchall()
    )
    assert_same_rows(
        collect_tuples(result.drop("prd_key")), [row[1:] for row in expected]
    )

    keys = collect_tuples(result, "prd_key prd_id")
    assert [key for key, _ in keys] == list(range(1, len(expected) + 1))
    assert set(
        collect_tuples(catalog.get_current_products(store_at_failure), "prd_key prd_id")
    ) <= set(keys)
    initial_ids = [row["prd_id"] for row in read_rows(messy, "product")]
    assert [prd_id for _, prd_id in keys[: len(initial_ids)]] == initial_ids
    assert len(list(Path(output).glob("live_dim_product/*"))) == 1 + rewrites


def test_campaign_bridge(messy, run_interrupted):
    _, result = run_interrupted(
        streaming.campaign_bridge_stream,
        cmp_prd_entry=read_shuffled_rows(messy, "cmp_prd_entry"),
    )
    assert_matches_sql(result, "campaign_bridge_stream", messy)


def test_long_running_stream_compacts_appends(
    spark, messy, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(runner, "APPENDS_PER_COMPACTION", 2)
    rows = read_shuffled_rows(messy, "cmp_prd_entry")
    for batch in range(5):
        deliver(tmp_path, "cmp_prd_entry", rows, batch, batches=5)
    result = streaming.campaign_bridge_stream(
        spark, messy, output, str(tmp_path), TriggerConfig(1)
    )
    assert_matches_sql(result, "campaign_bridge_stream", messy)
    # One folder each for the initial load, the first four batches (compacted) and the fifth batch.
    assert len(open_store(spark, output).folders["dw_bridge_campaign_product"]) == 3


def test_polling_stream_ingests_files_until_stopped(spark, messy, tmp_path, output):
    def wait_for(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    job_args = (spark, str(tmp_path), output, None, TriggerConfig(poll_seconds=0.2))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(streaming.sales_daily_stream, *job_args)
        try:
            wait_for(lambda: spark.streams.active)
            deliver(
                tmp_path / "upload",
                "ord_hdr",
                read_rows(messy, "ord_hdr"),
                0,
                batches=1,
            )
            (tmp_path / "upload" / "ord_hdr.parquet").rename(
                tmp_path / "ord_hdr.parquet"
            )
            wait_for(lambda: open_store(spark, output).version)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), "sales_daily_stream", messy)


def test_reads_file_with_old_modification_time(spark, messy, tmp_path, output):
    rows = read_shuffled_rows(messy, "ord_hdr")
    for batch in range(BATCHES):
        deliver(tmp_path, "ord_hdr", rows, batch)
        if batch == BATCHES - 1:
            os.utime(
                tmp_path / "ord_hdr.parquet" / f"{batch}.parquet", (86_400, 86_400)
            )
        result = streaming.sales_daily_stream(spark, str(tmp_path), output)
    assert_matches_sql(result, "sales_daily_stream", messy)


def test_live_report_reads_fact_and_dimension_stream_outputs(spark, export, tmp_path):
    edit = {
        "edit_id": 1,
        "entity": "product",
        "is_deleted": False,
        **make_product(1, price=45, stock=2),
    }
    source = export(**make_clean_market(catalog_edit=[edit]))
    facts_path = str(tmp_path / "facts")
    products_path = str(tmp_path / "products")
    streaming.fact_order_line_stream(spark, source, facts_path)
    streaming.dim_product_stream(spark, source, products_path)
    assert collect_tuples(
        streaming.live_product_sales(spark, facts_path, products_path)
    ) == [
        (1, 2, 117, 20260115, "KALE", 45, 2),
        (2, 2, 170, 20260115, "PLUM", 85, 100),
    ]

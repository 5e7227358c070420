"""Test scalability properties of query plans that results on small datasets cannot reveal."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cratehouse import streaming
from cratehouse.operators.joins import with_size_hint, prepare_skew_join
from cratehouse.plans import analytics, intake, reports, upkeep, warehouse
from cratehouse.plans.analytics import campaigns
from cratehouse.session import changed_settings
from cratehouse.sources.store import Draft
from tests.markets import (
    make_header,
    make_inbox,
    make_line,
    posted_order,
    make_clean_market,
)
from tests.support import arrow_table, assert_matches_sql

# AQE skewed-partition thresholds, scaled down to the size of the test data.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16kb",
}
# High enough to broadcast a batch, but too low to broadcast MANY_ORDERS.
LOW_BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "8kb"}
MANY_ORDERS = [make_header(ord_id) for ord_id in range(40_000)]


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, scattered):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    totals = df.groupBy("key").count()

    def get_max_partition_share(key_totals: DataFrame) -> float:
        joined = df.join(key_totals, "key").select(
            "*", spark_partition_id().alias("task")
        )
        return joined.toPandas().task.value_counts(normalize=True).max()

    with changed_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        assert get_max_partition_share(totals) > 0.33
        assert get_max_partition_share(prepare_skew_join(totals)) < 0.1


@pytest.mark.parametrize(("origin_rows", "is_broadcast"), [(100, True), (10**9, False)])
def test_join_result_is_broadcast_only_when_small(
    spark, plan, origin_rows, is_broadcast
):
    origin_df = spark.range(origin_rows)
    large_df = spark.range(10**12)
    keys = with_size_hint(origin_df.join(large_df, "id"), origin_df)
    plan_text = plan(large_df.join(keys, "id", "left_anti"))
    assert ("BroadcastHashJoin LeftAnti" in plan_text) == is_broadcast


def test_top_ten_limit_is_applied_before_shuffle(spark, messy, plan):
    assert "row_number(), 10, Partial" in plan(
        analytics.top_products_per_category(spark, messy)
    )


def test_scan_pushes_down_key_range_and_prunes_columns(spark, messy, plan):
    plan_text = plan(upkeep.orders_by_key(spark, messy))
    assert "GreaterThanOrEqual(ord_id,1), LessThanOrEqual(ord_id,200)" in plan_text
    assert "total_amount" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        reports.order_line_flat,
        analytics.campaign_sales,
        analytics.campaign_overlaps,
        analytics.line_best_campaign,
        upkeep.draw_campaign_products,
    ],
)
def test_plan_has_only_equi_joins_and_no_python_udfs(spark, messy, plan, job):
    plan_text = plan(job(spark, messy))
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan_text
    ]


def test_salting_skewed_start_date_preserves_overlaps(spark, export, monkeypatch):
    monkeypatch.setattr(campaigns, "OFFERS_PER_SALT", 3)
    source = export(
        campaign=[
            {
                "cmp_id": n,
                "start_date": f"2026-01-1{n % 3}",
                "end_date": f"2026-01-1{n % 4}",
            }
            for n in range(60)
        ],
        cmp_prd=[
            {"cmp_id": n, "seq": p, "prd_id": p} for n in range(60) for p in {0, n % 5}
        ],
    )
    assert_matches_sql(
        analytics.campaign_overlaps(spark, source), "campaign_overlaps", source
    )


@pytest.fixture
def steps(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame that a job checkpoints or writes."""
    plans, df_cls = [], type(spark.range(0))
    checkpoint = df_cls.checkpoint
    write = Draft._write

    def record_plan(df: DataFrame) -> DataFrame:
        execution = df._jdf.queryExecution()
        plans.append(spark._jvm.PythonSQLUtils.explainString(execution, "formatted"))
        return df

    monkeypatch.setattr(df_cls, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(
        Draft, "_write", lambda draft, name, df: write(draft, name, record_plan(df))
    )
    return plans


def find_table_scans(table: str, plans: list[str]) -> list[str]:
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return [node for node in nodes if re.search(f"Location: .*/{table}[./]", node)]


def test_ingest_scans_only_headers_in_batch_id_range(spark, export, steps):
    requests = make_inbox(*map(posted_order, range(39_990, 40_090)))
    source = export(**make_clean_market(ord_hdr=MANY_ORDERS, order_inbox=requests))
    with changed_settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        assert (
            intake.order_ingest(spark, source).where("status = 'conflict'").count()
            == 10
        )
    (scan,) = find_table_scans("ord_hdr", steps)
    assert "GreaterThanOrEqual(ord_id,39990), LessThanOrEqual(ord_id,40089)" in scan


def test_catch_up_joins_only_headers_of_new_lines(spark, export, tmp_path, steps):
    market = make_clean_market(ord_hdr=MANY_ORDERS)
    warehouse.fact_order_line(spark, export(**market), str(tmp_path))
    market["ord_dtl"].append(make_line(777, 1, created_at="2026-06-25"))
    source = export(**market)
    steps.clear()
    with changed_settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        warehouse.fact_order_line_catch_up(
            spark, source, str(tmp_path), date(2026, 6, 24)
        )
    (scan,) = [
        scan for scan in find_table_scans("ord_hdr", steps) if "created_at" not in scan
    ]
    assert "GreaterThanOrEqual(ord_id,777), LessThanOrEqual(ord_id,777)" in scan


def test_micro_batch_prunes_old_headers_and_does_not_rewrite_orphans(
    spark, export, tmp_path, steps
):
    source = export(**make_clean_market())
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"

    def run_batch(batch_id: int, **feeds: list[dict]) -> int:
        for name, rows in feeds.items():
            (inbox / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(name, rows), inbox / f"{name}.parquet/{batch_id}.parquet"
            )
        steps.clear()
        with changed_settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
            fact = streaming.fact_order_line_stream(
                spark, source, str(output), str(inbox)
            )
        return fact.count()

    assert (
        run_batch(
            0, ord_hdr=MANY_ORDERS, ord_dtl=[make_line(-n, 1) for n in range(1, 10)]
        )
        == 0
    )
    assert run_batch(1, ord_hdr=[make_header(-1)], ord_dtl=[make_line(39_999, 1)]) == 2
    (scan,) = find_table_scans("live_seen_order", steps)
    assert "GreaterThanOrEqual(ord_id,39999)" in scan
    assert pq.read_table(output / "live_waiting_line").num_rows == 9


def test_extract_scans_lines_once(spark, messy, steps):
    extract = reports.order_line_extract(
        spark, messy, as_of=date(2026, 6, 30), limit=20
    )
    assert len(find_table_scans("ord_dtl", steps)) == 1
    assert extract.count() == 20 and not any(
        "ord_dtl" in name for name in extract.inputFiles()
    )


def count_join_output_rows(node) -> int:
    """Return the total number of rows output by all joins in an executed plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_join_output_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_join_output_rows(node.plan())
    row_count = node.metrics().apply("numOutputRows").value() if "Join" in name else 0
    return row_count + sum(
        count_join_output_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_join_output_scales_linearly_with_orders_and_campaigns(spark, export):
    def measure_join_rows(size: int) -> int:
        pairs = [(i, prd_id) for i in range(size) for prd_id in (1, 2)]
        date_range = {"start_date": "2026-01-01", "end_date": "2026-02-01"}
        market = make_clean_market(
            ord_hdr=MANY_ORDERS[:size],
            ord_dtl=[make_line(ord_id, prd_id, prd_id) for ord_id, prd_id in pairs],
            campaign=[{"cmp_id": cmp_id, **date_range} for cmp_id in range(size)],
            cmp_prd=[
                {"cmp_id": cmp_id, "seq": item, "prd_id": item}
                for cmp_id, item in pairs
            ],
        )
        sales = analytics.campaign_sales(spark, export(**market))
        assert {row.order_count for row in sales.collect()} == {size}
        return count_join_output_rows(sales._jdf.queryExecution().executedPlan())

    assert measure_join_rows(200) <= 2.1 * measure_join_rows(100)

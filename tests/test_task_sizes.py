"""Jobs that group by order must spread a larger input over more tasks."""

import pytest

from cratehouse.operators import sizing
from cratehouse.operators.joins import estimated_bytes
from cratehouse.session import changed_settings
from cratehouse.sources.store import open_tables
from tests.markets import make_header, make_line, make_clean_market
from tests.support import CLOSING_JOBS

TWO_PARTITIONS = {
    sizing.PARTITIONS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}
GROUPING_JOBS = [
    "shop_scorecard",
    "category_sales_by_period",
    "payment_shipping_matrix",
    "product_recommendations",
]


def max_tasks_per_stage(spark, job: str, source: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert CLOSING_JOBS[job](spark, source).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_infos = map(
        tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids
    )
    stages = (
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    )
    return max(stage.numCompletedTasks for stage in stages if stage)


@pytest.mark.parametrize("job", GROUPING_JOBS)
def test_task_count_scales_with_input_size(spark, export, monkeypatch, job):
    def export_market(num_orders: int) -> str:
        headers = [make_header(ord_id) for ord_id in range(num_orders)]
        return export(
            **make_clean_market(
                ord_hdr=headers, ord_dtl=[make_line(n, 1) for n in range(num_orders)]
            )
        )

    small = export_market(5_000)
    large = export_market(20_000)
    monkeypatch.setattr(
        sizing, "TASK_BYTES", estimated_bytes(open_tables(spark, small)["ord_dtl"])
    )
    with changed_settings(spark, TWO_PARTITIONS):
        small_task_count, large_task_count = (
            max_tasks_per_stage(spark, job, source) for source in (small, large)
        )
    assert large_task_count >= 3 * small_task_count


def test_small_tasks_keeps_finer_partitioning_and_restores_session_config(spark):
    def get_partition_settings() -> list[str]:
        return [
            spark.conf.get(key) for key in (sizing.PARTITIONS, sizing.PARTITION_BYTES)
        ]

    with changed_settings(
        spark, {sizing.PARTITIONS: "900", sizing.PARTITION_BYTES: "1k"}
    ):
        with sizing.small_tasks(spark.range(10)):
            assert get_partition_settings() == ["900", "1024"]
        with sizing.small_tasks(spark.range(1 << 30)):
            assert get_partition_settings() == ["2048", "1024"]
        assert get_partition_settings() == ["900", "1k"]

"""Test how often a warehouse refresh and its views shuffle the order lines."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cratehouse.operators import joins
from cratehouse.plans import reports, warehouse
from cratehouse.plans.warehouse import loading
from cratehouse.plans.warehouse.loading import LINE_FACT, ORDER_FACT
from cratehouse.sources.store import open_tables
from tests.markets import make_inbox, posted_order, make_clean_market


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(spark, monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each table's latest write."""
    plans, writer_cls = {}, type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def record_and_write(self, path: str, **options) -> None:
        plans[path.split("/")[-2]] = get_executed_plan(self._df)
        original_parquet(self, path, **options)

    monkeypatch.setattr(writer_cls, "parquet", record_and_write)
    return plans


def test_refresh_shuffles_lines_once_and_compresses_files(
    spark, export, tmp_path, written
):
    source = export(**make_clean_market(order_inbox=make_inbox(posted_order(123))))
    assert (
        warehouse.append_orders_and_refresh(spark, source, str(tmp_path)).count() == 1
    )
    assert (
        re.findall(r"Exchange \w+partitioning\((\w+)", written[LINE_FACT])
        == ["ord_id"] * 2
    )
    assert "Exchange" not in written[ORDER_FACT]
    (path,) = open_tables(spark, str(tmp_path))["stg_product"].inputFiles()
    assert (
        pq.read_metadata(urlparse(path).path).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_permanent_view_prunes_unused_lookup_joins(spark, export, tmp_path):
    paths = {
        "warehouse": str(tmp_path / "warehouse"),
        "exports": str(tmp_path / "exports"),
    }
    reports.reporting_run(
        spark, export(**make_clean_market()), database="narrow", **paths
    )
    sales = spark.table("narrow.order_line_flat").select("pay_stat_name", "line_amount")
    plan = get_executed_plan(sales)
    assert "pay_stat_id" in plan and sales.count() == 4
    assert not [
        key
        for key in ("date_key", "cat_id", "prd_type_id", "shp_stat_id")
        if key in plan
    ]


DISTINCT_KEYS = [
    (n, seq) for n in (1, None) for seq in (None, -(2**63), -64, -1, 0, 1, 63, 64, 65)
]


def test_distinct_keys_pass_validation_without_per_key_count(spark, monkeypatch):
    monkeypatch.setattr(
        loading, "repeated_keys", lambda *_: pytest.fail("every key is shuffled")
    )
    lines = spark.createDataFrame(DISTINCT_KEYS, "ord_id long, seq long")
    loading.require_unique_key(lines, LINE_FACT)


@pytest.mark.parametrize("again", [(1, None), (1, -1), (1, 63), (1, 64), (None, 0)])
def test_duplicate_key_is_rejected(spark, again):
    lines = spark.createDataFrame([*DISTINCT_KEYS, again], "ord_id long, seq long")
    with pytest.raises(loading.DuplicateKeyError, match="2 times"):
        loading.require_unique_key(lines, LINE_FACT)


def test_flat_view_uses_sort_merge_join_only_for_large_tables(
    spark, export, scattered, monkeypatch
):
    source = export(**make_clean_market())
    join_pattern = r"SortMergeJoin \[(?:ord_id|shop_key|prd_key)"
    assert not re.findall(
        join_pattern, get_executed_plan(reports.order_line_flat(spark, source))
    )
    monkeypatch.setattr(joins, "_HASHED_BYTES", 0)
    assert (
        len(
            re.findall(
                join_pattern, get_executed_plan(reports.order_line_flat(spark, source))
            )
        )
        == 3
    )

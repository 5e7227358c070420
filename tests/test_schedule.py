from datetime import date
from pathlib import Path

import pytest

from cratehouse import periods
from cratehouse.plans.reports.schedule import get_export_paths, reporting_run
from cratehouse.plans.warehouse.loading import DuplicateKeyError
from cratehouse.plans.warehouse.views import open_warehouse
from cratehouse.sources.store import SchemaMismatchError
from tests.markets import make_header, make_line, make_clean_market
from tests.support import collect_tuples
from tests.test_exports import read_json_export

ORDER_DAY = date(2026, 1, 15)
RUN_DAY = date(2026, 4, 16)


def test_failed_daily_run_preserves_outputs_and_can_be_retried(
    spark, export, tmp_path, monkeypatch
):
    warehouse = str(tmp_path / "warehouse")
    exports = str(tmp_path / "exports")
    monkeypatch.setattr(periods, "today", lambda: RUN_DAY)

    def run_reports(market: dict) -> list[tuple]:
        destinations = {
            "warehouse": warehouse,
            "exports": exports,
            "database": "nightly",
        }
        return collect_tuples(reporting_run(spark, export(**market), **destinations))

    def read_outputs(database: str = "nightly") -> tuple[int, list[str]]:
        daily_path = Path(
            get_export_paths(spark, exports, RUN_DAY)["sales_daily"].removeprefix(
                "file:"
            )
        )
        line_count = spark.newSession().table(f"{database}.order_line_flat").count()
        return line_count, [row["ORDER_DAY"] for row in read_json_export(daily_path)]

    # The orders are 91 days old: too old for the extract, but not for the daily sales.
    market = make_clean_market()
    assert run_reports(market) == [
        (RUN_DAY, "campaign_product", 3, 35, None, None),
        (RUN_DAY, "order_line_extract", 0, 0, None, None),
        (RUN_DAY, "order_line_flat", 4, 287, ORDER_DAY, ORDER_DAY),
        (RUN_DAY, "sales_daily", 1, 1005, ORDER_DAY, ORDER_DAY),
    ]

    market["ord_hdr"].append(make_header(3, "2026-01-16T00:00:00"))
    with pytest.raises(DuplicateKeyError):
        run_reports({**market, "ord_dtl": [make_line(3, 1), make_line(3, 1)]})
    assert read_outputs() == (4, ["2026-01-15"])

    market["ord_dtl"].append(make_line(3, 1))
    assert run_reports(market)[1][2:] == (1, 10, date(2026, 1, 16), date(2026, 1, 16))
    assert read_outputs() == (5, ["2026-01-15", "2026-01-16"])
    assert get_export_paths(spark, exports, ORDER_DAY) == {}

    open_warehouse(spark.newSession(), warehouse, "reopened")
    assert read_outputs("reopened") == read_outputs()


def test_open_warehouse_fails_without_completed_refresh(spark, tmp_path):
    with pytest.raises(SchemaMismatchError, match="no finished refresh"):
        open_warehouse(spark, str(tmp_path))

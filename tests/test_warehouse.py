import re
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cratehouse import streaming
from cratehouse.plans import intake, quality, reports, warehouse
from cratehouse.plans.warehouse.loading import DuplicateKeyError
from cratehouse.plans.warehouse.model import filter_facts_by_date
from cratehouse.sources.schemas import STAGING_TABLE_NAMES, STAR_TABLES
from cratehouse.sources.store import Draft, SchemaMismatchError, open_store, open_tables
from tests import one_at_a_time
from tests.markets import (
    make_header,
    make_inbox,
    make_line,
    make_dirty_market,
    posted_order,
    make_product,
    make_clean_market,
)
from tests.support import (
    CLOSING_JOBS,
    SQL_FILES,
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
    write_export,
)


def collect_tables(spark, location, names=STAR_TABLES) -> dict[str, list[tuple]]:
    tables = open_tables(spark, str(location))
    return {name: collect_tuples(tables[name]) for name in names}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> str:
    """Return the path of a warehouse built from clean market data. Tests must not alter its data."""
    source = write_export(tmp_path_factory.mktemp("tidy"), **make_clean_market())
    location = str(tmp_path_factory.mktemp("warehouse"))
    warehouse.warehouse_full_refresh(spark, source, location)
    return location


def test_refresh_builds_star_schema(spark, loaded):
    tables = open_tables(spark, loaded)
    for name, staging_name in STAGING_TABLE_NAMES.items():
        assert collect_tuples(tables[staging_name]) == as_tuples(
            name, make_clean_market()[name]
        )
    amounts = collect_tuples(tables["dw_fact_order_line"], "ord_id seq line_amount")
    assert amounts == [(1, 1, 37), (1, 2, 85), (2, 1, 80), (2, 2, 85)]
    assert collect_tuples(tables["dw_dim_shop"], "shop_key shop_name") == [
        (1, "HILL FARM")
    ]
    assert collect_tuples(tables["dw_dim_category"], "name") == [
        (" orchard ",),
        ("Greens",),
    ]
    days = collect_tuples(tables["dw_dim_date"])
    assert days[0] == (
        20260101,
        date(2026, 1, 1),
        1,
        5,
        "THURSDAY",
        1,
        1,
        "JANUARY",
        1,
        2026,
        "N",
    )
    assert "".join(day[-1] for day in days) == "NNYYNNNNNYYNNNN"


def test_reports_read_persisted_warehouse(spark, loaded):
    reports.order_line_flat(spark, loaded)
    flat_df = spark.sql("SELECT list_price FROM order_line_flat ORDER BY ord_id, seq")
    assert [row.list_price for row in flat_df.collect()] == [40, 85, 80, 85]
    extract_rows = reports.order_line_extract(
        spark, loaded, as_of=date(2026, 1, 15)
    ).collect()
    expected_newest_first = [(2, 1, 40), (2, 2, 85), (1, 1, 40), (1, 2, 85)]
    assert [
        (row.ord_id, row.seq, row.list_price) for row in extract_rows
    ] == expected_newest_first
    daily_sales_df = reports.sales_daily(spark, loaded, as_of=date(2026, 1, 15))
    assert collect_tuples(daily_sales_df) == [(date(2026, 1, 15), 1065, 60, 1005, 2)]
    reports.campaign_product(spark, loaded)
    assert spark.table("campaign_product").count() == 3


def test_reports_on_persisted_warehouse_match_reference_sql(spark, messy, tmp_path):
    warehouse.warehouse_full_refresh(spark, messy, str(tmp_path))
    for job in (
        "order_line_flat",
        "order_line_extract",
        "campaign_product",
        "sales_daily",
    ):
        assert_matches_sql(CLOSING_JOBS[job](spark, str(tmp_path)), job, messy)


def test_repeated_refresh_preserves_rows_and_surrogate_keys(spark, loaded, export):
    before = collect_tables(spark, loaded)
    reordered = export(
        **{name: rows[::-1] for name, rows in make_clean_market().items()}
    )
    warehouse.warehouse_full_refresh(spark, reordered, loaded)
    assert collect_tables(spark, loaded) == before


@pytest.mark.parametrize(
    ("damage", "error", "message"),
    [
        (
            {"ord_dtl": [make_line(1, 1), make_line(1, 1, 2)]},
            DuplicateKeyError,
            r"dw_fact_order_line .* 1\|1",
        ),
        (
            {"product": [make_product(1), make_product(1)]},
            DuplicateKeyError,
            "dw_dim_product",
        ),
        ({"ord_dtl": [make_line(1, 1, qty=10**9)]}, Exception, "line_amount overflows"),
    ],
)
def test_failed_refresh_leaves_warehouse_unchanged(
    spark, loaded, export, damage, error, message
):
    before = open_store(spark, loaded)
    with pytest.raises(error, match=message):
        warehouse.warehouse_full_refresh(
            spark, export(**make_clean_market(**damage)), loaded
        )
    after = open_store(spark, loaded)
    assert (after.version, after.folders) == (before.version, before.folders)
    assert after["dw_fact_order_line"].count() == 4


def test_integrity_check_detects_injected_violations(spark, loaded, tmp_path):
    assert (
        quality.check_star_integrity(spark, loaded).filter("failed_rows > 0").isEmpty()
    )
    tables = open_tables(spark, loaded)
    with open_store(spark, str(tmp_path)).update() as draft:
        draft.replace_all(**{name: tables[name] for name in STAR_TABLES})
        draft.append("dw_dim_shop", tables["dw_dim_shop"].withColumn("shop_id", lit(9)))
        draft.replace("dw_dim_product", tables["dw_dim_product"].filter("prd_id = 2"))
        draft.replace("dw_dim_date", tables["dw_dim_date"].replace("Y", "y"))
    assert collect_tuples(
        quality.check_star_integrity(spark, str(tmp_path)).filter("failed_rows > 0")
    ) == [
        ("dw_bridge_campaign_product", "resolves", "prd_id", 3, 1),
        ("dw_dim_date", "yes_or_no", "is_weekend", 15, 4),
        ("dw_dim_shop", "unique", "shop_key", 2, 2),
        ("dw_fact_order_line", "resolves", "prd_key", 4, 2),
    ]


def test_staging_rejects_missing_column_or_wrong_type(spark, export):
    source = export(**make_clean_market())
    path = f"{source}/shop.parquet"
    without_usr_id = pq.read_table(path).drop_columns("usr_id")
    pq.write_table(without_usr_id, path)
    with pytest.raises(
        SchemaMismatchError, match="shop.usr_id should be bigint but is missing"
    ):
        warehouse.stage_snapshot(spark, source)
    pq.write_table(without_usr_id.append_column("usr_id", pa.array(["3"])), path)
    with pytest.raises(SchemaMismatchError, match="but is string"):
        warehouse.stage_snapshot(spark, source)


def test_single_table_load_overwrites_only_target_table(spark, export, tmp_path):
    first_source = export(**make_clean_market())
    location = str(tmp_path)
    warehouse.bridge_campaign_product(spark, first_source, location)
    warehouse.fact_order(spark, first_source, location)
    second_source = export(**make_clean_market(ord_hdr=[make_header(7, "2025-03-01")]))
    assert collect_tuples(
        warehouse.fact_order(spark, second_source, location), "ord_id"
    ) == [(7,)]
    assert open_tables(spark, location)["dw_bridge_campaign_product"].count() == 3


@pytest.mark.parametrize(
    ("orders", "days"),
    [([], 0), ([make_header(1, None)], 12), ([make_header(1, "2025-12-30T23:59")], 14)],
)
def test_dim_date_includes_campaign_dates_only_when_orders_exist(
    spark, export, orders, days
):
    assert (
        warehouse.dim_date(spark, export(**make_clean_market(ord_hdr=orders))).count()
        == days
    )


def test_date_range_filter_prunes_month_partitions(spark, loaded, capsys):
    fact_df = open_tables(spark, loaded)["dw_fact_order_line"]
    assert (
        filter_facts_by_date(
            fact_df, date(2026, 1, 15), before=date(2026, 1, 16)
        ).count()
        == 4
    )
    filter_facts_by_date(fact_df, date(2025, 11, 3), before=date(2026, 1, 15)).explain(
        "formatted"
    )
    reports.order_line_flat(spark, loaded).filter("year_num = 2025").explain(
        "formatted"
    )
    partition_filters = re.findall("PartitionFilters: .*", capsys.readouterr().out)
    assert (
        ">= 202511" in partition_filters[0]
        and "<= 202601" in partition_filters[0]
        and "= 2025" in partition_filters[1]
    )


def test_merge_dim_product_is_idempotent(spark, messy, tmp_path):
    first_df, second_df = (
        warehouse.merge_dim_product(spark, messy, str(tmp_path)) for _ in range(2)
    )
    assert collect_tuples(second_df) == collect_tuples(first_df)


def test_interrupted_second_refresh_preserves_first_version(
    spark, export, tmp_path, monkeypatch
):
    edits = [
        {
            "edit_id": 1,
            "entity": "shop",
            "is_deleted": False,
            "shop_id": 0,
            "name": "new",
        },
        {
            "edit_id": 2,
            "entity": "product",
            "is_deleted": False,
            **make_product(2, shop_id=0),
        },
    ]
    source = export(**make_clean_market(catalog_edit=edits))
    location = str(tmp_path)
    original_replace = Draft.replace

    def fail_on_second_fact_write(draft, name, df):
        if name == "dw_fact_order_line" and draft.version == 2:
            raise OSError("storage is gone")
        original_replace(draft, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "replace", fail_on_second_fact_write)
        warehouse.warehouse_refresh_after_edits(spark, source, location)
    assert (
        collect_tuples(reports.order_line_flat(spark, location), "shop_id")
        == [(1,)] * 4
    )

    restated_df = warehouse.warehouse_refresh_after_edits(spark, source, location)
    assert collect_tuples(restated_df) == [(0, 0, 0, 2, 170), (1, 4, 287, 2, 117)]
    shops_df = open_tables(spark, location)["dw_dim_shop"]
    assert collect_tuples(shops_df, "shop_key shop_id") == [(1, 1), (2, 0)]


def test_ingested_orders_are_loaded_into_fact_tables(spark, messy, export, tmp_path):
    _, headers, lines = one_at_a_time.ingest(messy)
    new_orders_db = connect_duckdb(
        export(**{**make_dirty_market(), "ord_hdr": headers, "ord_dtl": lines})
    )
    result = warehouse.append_orders_and_refresh(spark, messy, str(tmp_path))

    line_fact_sql, order_fact_sql = (
        SQL_FILES[n].read_text() for n in ("fact_order_line", "fact_order")
    )
    expected = new_orders_db.sql(
        f"SELECT {', '.join(result.columns)} FROM ({line_fact_sql}) "
        f"JOIN (SELECT ord_id, total_amount, total_discount FROM ({order_fact_sql})) USING (ord_id)"
    ).fetchall()
    assert expected
    assert_same_rows(collect_tuples(result), expected)
    date_keys = collect_tuples(
        open_tables(spark, str(tmp_path))["dw_dim_date"], "date_key"
    )
    assert set(collect_tuples(result, "order_date_key")) <= set(date_keys)


def test_orphan_lines_matching_new_order_id_are_quarantined(spark, export, tmp_path):
    market = make_clean_market(order_inbox=make_inbox(posted_order(123)))
    market["ord_dtl"] += [make_line(123, 1), make_line(123, 2), make_line(124, 1)]
    result = warehouse.append_orders_and_refresh(
        spark, export(**market), output=str(tmp_path)
    )
    assert collect_tuples(result, "ord_id seq line_amount") == [
        (123, 1, Decimal("199.80"))
    ]
    quarantined_df = open_tables(spark, str(tmp_path))["ord_dtl_quarantine"]
    assert collect_tuples(quarantined_df, "ord_id seq") == [(123, 1), (123, 2)]


def test_repeated_incremental_load_matches_full_refresh_without_rewriting_files(
    spark, export, tmp_path
):
    market = make_clean_market()
    late_arrival = {"created_at": "2026-06-25"}
    market["ord_dtl"].append(make_line(3, 1))
    incremental_path = str(tmp_path / "caught_up")
    full_load_path = str(tmp_path / "rebuilt")
    warehouse.warehouse_full_refresh(spark, export(**market), incremental_path)
    old_files = set(
        open_tables(spark, incremental_path)["dw_fact_order_line"].inputFiles()
    )

    market["ord_hdr"] += [
        make_header(3, "2025-11-02", **late_arrival),
        make_header(4, None, **late_arrival),
    ]
    market["ord_dtl"] += [
        make_line(1, 3, **late_arrival),
        make_line(4, 1, 3, **late_arrival),
        make_line(404, 1, **late_arrival),
    ]
    market["product"].append(make_product(3, **late_arrival))
    source = export(**market)
    first_run_df = warehouse.fact_order_line_catch_up(
        spark, source, incremental_path, date(2026, 6, 24)
    )
    columns = "order_date_key lines_before line_count"
    assert collect_tuples(first_run_df, columns) == [
        (None, 0, 1),
        (20251102, 0, 1),
        (20260115, 4, 5),
    ]
    warehouse.fact_order_line_catch_up(
        spark, source, incremental_path, date(2026, 6, 24)
    )

    warehouse.warehouse_full_refresh(spark, source, full_load_path)
    assert collect_tables(spark, incremental_path) == collect_tables(
        spark, full_load_path
    )
    assert old_files < set(
        open_tables(spark, incremental_path)["dw_fact_order_line"].inputFiles()
    )


def test_incremental_load_backfills_lines_with_late_arriving_dimensions(
    spark, export, tmp_path
):
    market = make_clean_market()
    market["ord_dtl"] += [make_line(1, 3, 3), make_line(2, 3, 4)]
    market["product"].append(make_product(3, shop_id=2))
    incremental_path = str(tmp_path / "caught_up")
    full_load_path = str(tmp_path / "rebuilt")
    warehouse.fact_order_line(spark, export(**market), incremental_path)

    market["product"].append(make_product(4))
    market["shop"].append({"shop_id": 2, "shop_name": "Late Farm", "usr_id": 1})
    source = export(**market)
    counts_df = warehouse.fact_order_line_catch_up(
        spark, source, incremental_path, date(2026, 6, 24)
    )
    assert collect_tuples(counts_df, "lines_before line_count") == [(4, 6)]
    warehouse.fact_order_line(spark, source, full_load_path)
    assert collect_tables(spark, incremental_path) == collect_tables(
        spark, full_load_path
    )


@pytest.mark.parametrize("ingest", [intake.order_ingest, streaming.order_ingest_stream])
def test_ingested_order_excludes_existing_orphan_lines(spark, export, tmp_path, ingest):
    market = make_clean_market(order_inbox=make_inbox(posted_order(123)))
    market["ord_dtl"] += [make_line(123, 1), make_line(123, 2), make_line(124, 1)]
    orders_path = str(tmp_path / "orders")
    warehouse_path = str(tmp_path / "star")
    assert collect_tuples(ingest(spark, export(**market), orders_path), "status") == [
        ("accepted",)
    ]
    warehouse.warehouse_full_refresh(spark, orders_path, warehouse_path)
    fact_df = open_tables(spark, warehouse_path)["dw_fact_order_line"].filter(
        "ord_id > 2"
    )
    assert collect_tuples(fact_df, "ord_id seq line_amount") == [
        (123, 1, Decimal("199.80"))
    ]
    order_lines_df = open_tables(spark, orders_path)["ord_dtl"].filter("ord_id > 2")
    assert collect_tuples(order_lines_df, "ord_id seq") == [(123, 1), (124, 1)]


@pytest.mark.parametrize("view", [reports.order_line_flat, reports.campaign_product])
def test_view_reads_warehouse_tables_even_when_given_source_tables(spark, export, view):
    files = view(spark, export(**make_clean_market())).inputFiles()
    assert files and all("/dw_" in path for path in files)


def test_refresh_updates_permanent_views(spark, messy, export, tmp_path):
    warehouse.warehouse_full_refresh(
        spark, export(), str(tmp_path), database="reporting"
    )
    assert spark.table("reporting.order_line_flat").collect() == []
    warehouse.warehouse_full_refresh(spark, messy, str(tmp_path), database="reporting")
    for view in ("order_line_flat", "campaign_product"):
        assert_matches_sql(spark.newSession().table(f"reporting.{view}"), view, messy)

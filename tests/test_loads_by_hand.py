"""Edge-case tests for merges, reports and small loads, with hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

from cratehouse.plans import intake, reports, upkeep, warehouse
from tests.markets import (
    make_header,
    make_line,
    make_product,
    make_clean_market,
    make_user,
)
from tests.support import records, collect_tuples


def test_shop_merge_preserves_surrogate_keys_and_retains_deleted_shops(spark, export):
    source = export(
        shop=records(
            "shop_id shop_name rating_avg usr_id",
            (5, " old ", -1, 1),
            (7, "kept", 2, 2),
        ),
        catalog_edit=records(
            "edit_id entity is_deleted shop_id name usr_id",
            (1, "shop", True, 5, None, None),
            (3, "shop", False, 7, "  ", None),
            (2, "shop", False, 7, "outdated", 9),
            (4, "shop", False, 1, "café", 3),
            (5, "shop", False, 2, "short-lived", 4),
            (6, "shop", True, 2, None, None),
            (7, "shop", False, None, "nameless", 5),
        ),
    )
    merged_df = warehouse.merge_dim_shop(spark, source).drop("created_at", "updated_at")
    assert collect_tuples(merged_df) == [
        (1, 1, 5, "OLD", -1, 1),
        (2, 2, 7, None, 0, None),
        (3, None, 1, "CAFÉ", 0, 3),
    ]


def test_campaign_merge_keeps_inverted_dates_and_truncates_to_seconds(spark, export):
    edit = {
        "edit_id": 1,
        "entity": "campaign",
        "is_deleted": False,
        "cmp_id": 2,
        "discount": -5,
    }
    edit |= {"start_date": "2026-02-02", "end_date": "2026-02-01"}
    market = make_clean_market(
        catalog_edit=[{**edit, "created_at": "2026-03-01T00:00:00.999"}]
    )
    unchanged_row, updated_row = collect_tuples(
        warehouse.merge_dim_campaign(spark, export(**market))
    )
    assert unchanged_row[:5] == (1, 1, 1, "FROST DAYS", 10)
    inverted_dates = datetime(2026, 2, 2), datetime(2026, 2, 1)
    assert updated_row[:9] == (
        2,
        2,
        2,
        None,
        0,
        *inverted_dates,
        None,
        datetime(2026, 3, 1),
    )


def test_product_changes_are_detected_after_cleaning(spark, export):
    def make_edit(prd_id: int, is_deleted: bool = False, **values) -> dict:
        metadata = {"edit_id": prd_id, "entity": "product", "is_deleted": is_deleted}
        return metadata | make_product(prd_id, **values)

    edits = [
        make_edit(1, name=" KALE", price=-1, description=""),
        make_edit(2, shop_id=2, price=1),
    ]
    edits += [make_edit(3, True), make_edit(4, True), make_edit(5)]
    source = export(
        product=[make_product(1), make_product(2), make_product(3)], catalog_edit=edits
    )
    assert collect_tuples(warehouse.product_dimension_changes(spark, source)) == [
        (1, "same", None),
        (2, "changed", "price,shop_id"),
        (3, "retired", None),
        (4, "never_loaded", None),
        (5, "added", None),
    ]


def test_lookup_dims_copy_supported_kinds_verbatim(spark, export):
    codes = records(
        "kind code_id name cat_id",
        ("category", 1, " orchard ", 7),
        ("prd_type", 1, None, 7),
        ("Category", 2, "other case", None),
        ("period", 1, "Winter", None),
    )
    dims_df = warehouse.lookup_dims(spark, export(lookup_code=codes))
    assert collect_tuples(dims_df, "table_name code_id name cat_id") == [
        ("dw_dim_category", 1, " orchard ", None),
        ("dw_dim_prd_type", 1, None, 7),
    ]


def test_campaign_periods_are_sorted_and_exclude_unmatched_campaigns(spark, export):
    campaigns = records(
        "cmp_id name discount period_id",
        (9, " b", -1, 1),
        (3, None, 2, 1),
        (4, "c", 0, 2),
    )
    rows = reports.campaign_periods(
        spark, export(**make_clean_market(campaign=campaigns))
    ).collect()
    assert rows == [
        (3, None, 2, None, None, "Winter"),
        (9, " b", -1, None, None, "Winter"),
    ]


def test_next_ids_do_not_fill_gaps(spark, export):
    source = export(
        ord_hdr=[make_header(2), make_header(9)],
        ord_dtl=[make_line(2, 1), make_line(2, 5), make_line(404, 1)],
    )
    assert collect_tuples(upkeep.next_ids(spark, source)) == [
        ("app_user", None, 1),
        ("campaign", None, 1),
        ("ord_dtl", 2, 6),
        ("ord_dtl", 9, 1),
        ("ord_hdr", None, 10),
        ("product", None, 1),
        ("shop", None, 1),
    ]


def test_sellers_without_shop_excludes_non_sellers(spark, export):
    shops = records("shop_id usr_id", (1, 3), (2, 404), (3, None))
    source = export(
        app_user=[make_user(2), make_user(3, 3), make_user(4, 3)], shop=shops
    )
    assert collect_tuples(upkeep.sellers_without_shop(spark, source)) == [
        (4, "user4", None)
    ]


def test_price_lines_uses_stored_price_even_if_null(spark, export):
    entries = records(
        "entry_id prd_id unit_price", (1, 1, 9), (1, 1, 9), (2, 2, 9), (3, None, 9)
    )
    source = export(
        product=[make_product(1, price=-4), make_product(2)], ord_dtl_entry=entries
    )
    assert collect_tuples(
        intake.price_lines(spark, source), "entry_id unit_price status"
    ) == [
        (1, -4, "priced"),
        (2, None, "priced"),
        (3, None, "unknown_product"),
    ]


def test_union_preserves_duplicates_and_decimal_precision(spark, export):
    entry = {"entry_id": 4, "unit_price": "0.0001"}
    union_df = intake.union_line_batches(
        spark, export(ord_dtl=[make_line(1, 1)], ord_dtl_entry=[entry] * 2)
    )
    new_row = ("new", 4, Decimal("0.0001"), None)
    stored_row = ("stored", None, 10, datetime(2026, 1, 15, 10, 30))
    assert collect_tuples(union_df, "origin entry_id unit_price created_at") == [
        new_row,
        new_row,
        stored_row,
    ]

"""Edge-case tests for data quality checks and audits, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from cratehouse.plans import quality
from tests.markets import (
    CODES,
    make_header,
    make_line,
    make_product,
    make_clean_market,
    make_user,
)
from tests.support import records, collect_tuples


def test_required_check_flags_empty_strings_but_not_spaces(spark, export):
    source = export(
        app_user=[make_user(1, username=""), make_user(2, username=" ")],
        cmp_prd_entry=records("entry_id cmp_id prd_id", (7, None, 1), (7, None, 1)),
        catalog_edit=records(
            "edit_id entity is_deleted shop_id name",
            (1, "shop", True, 5, None),
            (2, "shop", False, 5, ""),
            (3, "product", True, 5, None),
            (4, "voucher", False, None, None),
        ),
    )
    assert collect_tuples(quality.check_required_values(spark, source)) == [
        ("app_user", 1, "username"),
        ("catalog_edit", 2, "name"),
        ("catalog_edit", 2, "usr_id"),
        ("catalog_edit", 3, "prd_id"),
        ("cmp_prd_entry", 7, "cmp_id"),
    ]


def test_redelivered_line_counts_once_in_primary_key_conflict(spark, export):
    entries = records(
        "entry_id ord_id seq", (1, 8, 1), (1, 8, 1), (2, 8, None), (3, 8, None)
    )
    source = export(
        lookup_code=CODES,
        ord_dtl=[make_line(8, 1), make_line(8, 2)],
        ord_dtl_entry=entries,
    )
    violations = collect_tuples(quality.check_primary_keys(spark, source))
    assert violations == [("ord_dtl", "8|1", 2), ("ord_dtl_entry", "1", 2)]


def test_uniqueness_check_uses_exact_match_and_includes_pending_rows(spark, export):
    names = ["ann", "ann", "Ann", "ann ", "", ""]
    market = make_clean_market(
        app_user=[
            make_user(usr_id, username=name) for usr_id, name in enumerate(names)
        ],
        lookup_code=CODES
        + records("kind code_id name cat_id", ("prd_type", 9, "Plum", 2)),
        cmp_prd_entry=records(
            "entry_id cmp_id prd_id", (1, 2, 2), (1, 2, 2), (2, 2, None)
        ),
        catalog_edit=records(
            "edit_id entity is_deleted shop_id usr_id",
            (1, "shop", False, 1, 3),
            (2, "shop", False, 2, 3),
            (3, "shop", True, 4, 3),
        ),
    )
    assert collect_tuples(quality.check_unique_values(spark, export(**market))) == [
        ("campaign_product", "2|2", 2),
        ("shop_owner", "3", 2),
        ("type_name", "2|Plum", 2),
        ("username", "ann", 2),
    ]


def test_foreign_key_check_matches_code_kind_and_accepts_orphaned_parents(
    spark, export
):
    market = make_clean_market()
    market["product"].append(make_product(3, shop_id=9))
    market["ord_dtl"] += [
        make_line(1, 3, 3, shp_stat_id=3),
        make_line(7, 1),
        make_line(7, 2),
    ]
    assert collect_tuples(quality.check_foreign_keys(spark, export(**market))) == [
        ("ord_dtl", "ord_id", 7, 2),
        ("ord_dtl", "shp_stat_id", 3, 1),
        ("product", "shop_id", 9, 1),
    ]


def test_limits_count_bytes_and_apply_after_rounding(spark, export):
    entries = records(
        "entry_id discount rating comment_text",
        (1, "999.9949", "-9.9499", "ก" * 85),
        (2, "999.995", "-9.95", "ก" * 85 + " "),
    )
    edits = records("edit_id name", (1, "é" * 50), (2, "é" * 51))
    source = export(ord_dtl_entry=entries * 2, catalog_edit=edits)
    assert collect_tuples(quality.check_value_limits(spark, source)) == [
        ("catalog_edit", 2, "name", "length"),
        ("ord_dtl_entry", 2, "comment_text", "length"),
        ("ord_dtl_entry", 2, "discount", "range"),
        ("ord_dtl_entry", 2, "rating", "range"),
    ]


def test_text_length_check_counts_values_at_and_over_limit(spark, export):
    names = ["é" * 50, "x" * 100, "é" * 51, "x" * 99]
    source = export(
        product=[make_product(prd_id, name=name) for prd_id, name in enumerate(names)]
    )
    lengths_df = quality.check_stored_text_lengths(spark, source)
    assert collect_tuples(lengths_df.filter("table_name = 'product'")) == [
        ("product", "description", 255, None, 0, 0),
        ("product", "name", 100, 102, 2, 1),
    ]


def test_cleaning_impact_counts_filled_nulled_and_changed_values(spark, export):
    rows = records(
        "prd_id name price", (1, "KALE", None), (2, "  ", -1), (3, "kale", 0)
    )
    impact_df = quality.cleaning_impact(spark, export(product=rows))
    assert collect_tuples(
        impact_df.filter("row_count > 0 AND column_name IN ('name', 'price')")
    ) == [
        ("product", "name", 3, 0, 1, 1),
        ("product", "price", 3, 1, 0, 1),
    ]


def test_dropped_lines_audit_reports_first_matching_reason(spark, export):
    market = make_clean_market()
    market["product"].append(make_product(3, shop_id=9))
    market["ord_dtl"] += [
        make_line(7, 1, 404),
        make_line(1, 3, 404, qty=-1, discount=2),
        make_line(1, 4, 3, qty="0.5", unit_price="0.01"),
    ]
    assert collect_tuples(quality.dropped_lines_audit(spark, export(**market))) == [
        (1, 3, 404, "no_product", -2),
        (1, 4, 3, "no_shop", Decimal("0.01")),
        (7, 1, 404, "no_order", 10),
    ]


def test_reconciliation_tolerates_one_cent_and_rounds_after_summing(spark, export):
    totals = {1: "10.01", 2: "10.02", 3: "-5", 4: "0.01"}
    half_cent_lines = [
        make_line(4, seq, qty="0.5", unit_price="0.01") for seq in range(4)
    ]
    source = export(
        ord_hdr=[
            make_header(ord_id, total_amount=total) for ord_id, total in totals.items()
        ],
        ord_dtl=[make_line(1, 1), make_line(2, 1), *half_cent_lines],
    )
    assert collect_tuples(quality.header_line_reconciliation(spark, source)) == [
        (2, "differs", 1, Decimal("10.02"), 10, 0, 0),
        (3, "no_lines", 0, 0, 0, 0, 0),
    ]


def test_category_mismatch_ignores_unknown_product_types(spark, export):
    products = [
        make_product(1, cat_id=2),
        make_product(2, prd_type_id=404),
        make_product(3, prd_type_id=2),
    ]
    mismatches_df = quality.category_type_mismatch(
        spark, export(**make_clean_market(product=products))
    )
    assert collect_tuples(mismatches_df) == [(1, 2, 1, 1, 2, 117), (3, 1, 2, 2, 0, 0)]


def test_late_orders_are_detected_by_calendar_day(spark, export):
    orders = [
        make_header(
            1,
            "2026-01-15T23:59:59",
            created_at="2026-01-16",
            total_amount=5,
            total_discount=7,
        ),
        make_header(2, "2026-01-15", created_at="2026-01-15T23:59:59", total_amount=10),
        make_header(3, "2026-02-01", created_at="2026-01-01", total_amount=-3),
        make_header(4, None),
    ]
    assert collect_tuples(
        quality.late_orders_by_day(spark, export(ord_hdr=orders))
    ) == [
        (date(2026, 1, 15), 2, 8, 1, -2, 1),
        (date(2026, 2, 1), 1, 0, 0, 0, 0),
    ]

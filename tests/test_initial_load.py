import pytest

from cratehouse.plans import intake, quality
from cratehouse.sources.schemas import REJECT_TABLE_NAMES
from cratehouse.sources.store import open_store, open_tables
from tests.markets import (
    CODES,
    make_header,
    make_line,
    make_product,
    make_clean_market,
    make_user,
)
from tests.support import sort_rows, records, collect_tuples


def test_rejections_cascade_and_duplicate_check_ignores_rejected_rows(spark, export):
    market = make_clean_market()
    market["lookup_code"] = CODES + records(
        "kind code_id name cat_id",
        ("category", 3, "", None),
        ("pay_stat", 4, "x" * 51, None),
        ("period", 2, None, None),
        ("prd_type", 4, "Fig", 3),
        ("prd_type", 5, "Fig", None),
        ("prd_type", 6, "kale", 1),
        ("prd_type", 10, "Plum", 2),
    )
    market["app_user"] += [
        make_user(8, username="twin", tel1="é" * 11),
        make_user(9, username="twin", password=" "),
        make_user(10, username="twin"),
    ]
    market["shop"] += records(
        "shop_id shop_name usr_id", (2, "Late", 10), (3, "Branch", 3)
    )
    market["product"] += [
        make_product(3, shop_id=2),
        make_product(4, shop_id=2, cat_id=404),
    ]
    market["ord_hdr"] += [make_header(3, pay_stat_id=4)]
    market["ord_dtl"] += [make_line(1, 3, 3), make_line(3, 1), make_line(3, 2, 404)]
    market["cmp_prd"] += records("cmp_id seq prd_id", (2, 1, 1), (2, 2, 3))
    assert collect_tuples(intake.source_initial_load(spark, export(**market))) == [
        ("app_user", "10", "duplicate"),
        ("app_user", "8", "too_large"),
        ("cmp_prd", "2|2", "duplicate"),
        ("cmp_prd", "2|3", "refused_parent"),
        ("lookup_code", "category|3", "missing_value"),
        ("lookup_code", "pay_stat|4", "too_large"),
        ("lookup_code", "prd_type|10", "duplicate"),
        ("lookup_code", "prd_type|4", "refused_parent"),
        ("lookup_code", "prd_type|5", "missing_value"),
        ("ord_dtl", "1|3", "refused_parent"),
        ("ord_dtl", "3|1", "refused_parent"),
        ("ord_dtl", "3|2", "unknown_parent"),
        ("ord_hdr", "3", "refused_parent"),
        ("product", "3", "refused_parent"),
        ("product", "4", "unknown_parent"),
        ("shop", "2", "refused_parent"),
        ("shop", "3", "duplicate"),
    ]


def test_no_rows_are_lost_and_output_reloads_without_rejects(spark, messy, tmp_path):
    output = str(tmp_path)
    for _ in range(2):
        assert not intake.source_initial_load(spark, messy, output).isEmpty()
    source_tables = open_tables(spark, messy)
    output_tables = open_tables(spark, output)
    for name, reject_table in REJECT_TABLE_NAMES.items():
        all_rows = collect_tuples(output_tables[name]) + collect_tuples(
            output_tables[reject_table].drop("reason")
        )
        assert sort_rows(all_rows) == collect_tuples(source_tables[name])
    assert quality.check_foreign_keys(spark, output).isEmpty()
    assert intake.source_initial_load(spark, output).isEmpty()


def test_initial_load_fails_if_store_has_ingested_a_feed(spark, export, tmp_path):
    with open_store(spark, str(tmp_path)).update() as transaction:
        transaction.replace("order_inbox_outcome", transaction["order_inbox_outcome"])
    with pytest.raises(ValueError, match="order_inbox_outcome"):
        intake.source_initial_load(spark, export(), str(tmp_path))

from cratehouse.plans import intake, quality
from cratehouse.sources.store import open_tables
from tests.markets import make_product, make_clean_market
from tests.support import collect_tuples


def write(edit_id: int, entity: str, **values) -> dict:
    return {"edit_id": edit_id, "entity": entity, "is_deleted": False, **values}


def delete(edit_id: int, entity: str, **primary_key) -> dict:
    return {"edit_id": edit_id, "entity": entity, "is_deleted": True, **primary_key}


def test_stale_edits_do_not_overwrite_or_restore_rows(spark, export, tmp_path):
    source = export(**make_clean_market())
    output = str(tmp_path)

    def apply_edits(*edits: dict) -> tuple:
        summary_df = intake.apply_catalog_edits(
            spark, source, output, export(catalog_edit=edits)
        )
        stored_rows = collect_tuples(
            open_tables(spark, output)["product"], "prd_id price"
        )
        return (
            collect_tuples(summary_df.filter("table_name = 'product'"))[0][1:],
            stored_rows,
        )

    upserts = write(9, "product", **make_product(1, price=99)), write(
        2, "product", **make_product(3)
    )
    assert apply_edits(*upserts) == ((1, 1, 0, 0, 0), [(1, 99), (2, 85), (3, None)])
    deletes = delete(8, "product", prd_id=3), delete(7, "product", prd_id=4)
    expected_rows = [(1, 99), (2, 85)]
    assert apply_edits(*deletes) == ((0, 0, 1, 0, 0), expected_rows)
    stale_edits = [
        write(2 + prd_id, "product", **make_product(prd_id, price=55))
        for prd_id in (1, 3, 4)
    ]
    assert apply_edits(*stale_edits) == ((0, 0, 0, 3, 0), expected_rows)
    assert apply_edits(*upserts, *deletes, *stale_edits) == (
        (0, 0, 0, 0, 0),
        expected_rows,
    )


def test_edits_violating_constraints_are_quarantined(spark, export, tmp_path):
    cases = [
        (write(1, "shop", shop_id=2, name="New", usr_id=1), None),
        (write(2, "shop", shop_id=3, name="Rival", usr_id=1), "owner has another shop"),
        (
            write(3, "shop", shop_id=4, name="Branch", usr_id=3),
            "owner has another shop",
        ),
        (write(4, "shop", shop_id=1, name="é" * 51, usr_id=3), "shop_name is too long"),
        (delete(5, "shop", shop_id=1), "still in use"),
        (write(6, "product", **make_product(1, shop_id=2)), None),
        (write(7, "product", **make_product(1, shop_id=3)), "unknown shop_id"),
        (write(8, "product", **make_product(2, name="")), "name is missing"),
        (write(9, "product", **make_product(None)), "prd_id is missing"),
        (delete(10, "product", prd_id=2), "still in use"),
        (write(11, "campaign", cmp_id=3, period_id=404), "unknown period_id"),
        (delete(12, "campaign", cmp_id=1), "still in use"),
        (write(13, "voucher"), "unknown entity"),
    ]
    output = str(tmp_path)
    source = export(**make_clean_market(catalog_edit=[edit for edit, _ in cases] * 2))
    intake.apply_catalog_edits(spark, source, output)
    output_tables = open_tables(spark, output)
    expected_rejects = [(edit["edit_id"], reason) for edit, reason in cases if reason]
    assert (
        collect_tuples(output_tables["catalog_edit_quarantine"], "edit_id reason")
        == expected_rejects
    )
    assert collect_tuples(output_tables["shop"], "shop_id shop_name") == [
        (1, "Hill Farm"),
        (2, "New"),
    ]
    assert collect_tuples(output_tables["product"], "prd_id name shop_id") == [
        (1, "kale", 2),
        (2, "plum", 1),
    ]


def test_sample_edits_add_no_constraint_violations(spark, sample_data, tmp_path):
    source = str(sample_data / "sf0.01")
    output = str(tmp_path)
    intake.apply_catalog_edits(spark, source, output)
    for check, columns in (
        (quality.check_required_values, "*"),
        (quality.check_foreign_keys, "table_name column_name missing_id"),
    ):
        before, after = (
            set(collect_tuples(check(spark, path), columns))
            for path in (source, output)
        )
        assert after <= before
    products_df = open_tables(spark, output)["product"]
    assert products_df.filter(
        "cat_id + prd_type_id + shop_id IS NULL OR created_at IS NULL"
    ).isEmpty()

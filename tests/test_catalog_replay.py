import random

from cratehouse.plans import intake
from cratehouse.sources.store import open_tables
from tests import one_at_a_time
from tests.markets import make_product, make_clean_market, make_user
from tests.support import as_tuples, sort_rows, collect_tuples
from tests.test_catalog_edits import delete, write

ACCEPTED = ("added", "replaced", "deleted")


def assert_matches_reference(spark, source: str, output: str) -> None:
    expected_outcomes, expected_tables = one_at_a_time.edit_catalog(source)
    assert collect_tuples(
        intake.catalog_checked_load(spark, source, output)
    ) == sort_rows(expected_outcomes)
    for name, rows in expected_tables.items():
        assert collect_tuples(open_tables(spark, output)[name]) == as_tuples(name, rows)


def test_each_edit_is_validated_against_state_after_prior_edits(
    spark, export, tmp_path
):
    cases = [
        (write(1, "product", **make_product(1, shop_id=2)), "unknown_parent"),
        (write(2, "shop", shop_id=2, name="Branch", usr_id=3), "owner_taken"),
        (write(3, "product", **make_product(1, shop_id=2)), "unknown_parent"),
        (
            write(4, "shop", shop_id=2, name=" ", usr_id=1, description="x" * 300),
            "added",
        ),
        (write(5, "product", **make_product(2, shop_id=2)), "replaced"),
        (delete(6, "shop", shop_id=1), "in_use"),
        (write(7, "product", **make_product(1, shop_id=2)), "replaced"),
        (delete(8, "shop", shop_id=1), "deleted"),
        (delete(9, "shop", shop_id=1), "not_found"),
        (write(10, "product", **make_product(3)), "unknown_parent"),
        (write(11, "shop", shop_id=2, name="Branch", usr_id=3), "replaced"),
        (write(12, "shop", shop_id=2, name="é" * 50, usr_id=3), "replaced"),
        (write(13, "shop", shop_id=2, name="é" * 51, usr_id=404), "too_large"),
        (
            write(14, "product", **make_product(3, name="", shop_id=404)),
            "missing_value",
        ),
        (delete(15, "product", prd_id=2), "in_use"),
        (write(16, "campaign", cmp_id=3, period_id=1), "added"),
        (delete(17, "campaign", cmp_id=3), "deleted"),
        (delete(18, "campaign", cmp_id=1), "in_use"),
        (write(19, "voucher", shop_id=2), "missing_value"),
    ]
    source = export(
        **make_clean_market(catalog_edit=[edit for edit, _ in reversed(cases)] * 2)
    )
    expected = [(edit["edit_id"], status) for edit, status in cases]
    outcomes_df = intake.catalog_checked_load(spark, source, str(tmp_path))
    assert collect_tuples(outcomes_df, "edit_id status") == expected
    output_tables = open_tables(spark, str(tmp_path))
    expected_rejects = [outcome for outcome in expected if outcome[1] not in ACCEPTED]
    assert (
        collect_tuples(output_tables["catalog_edit_quarantine"], "edit_id status")
        == expected_rejects
    )
    assert collect_tuples(output_tables["shop"], "shop_id shop_name usr_id") == [
        (2, "é" * 50, 3)
    ]
    assert collect_tuples(output_tables["product"], "prd_id shop_id") == [
        (1, 2),
        (2, 2),
    ]


def test_random_conflicting_edits_match_reference(spark, export, scattered, tmp_path):
    rng, edits = random.Random(5), []
    for edit_id in range(150):
        shop_id = rng.randint(1, 5)
        prd_id = rng.randint(1, 4)
        choices = [
            write(
                edit_id, "shop", shop_id=shop_id, name="Stall", usr_id=rng.randint(1, 5)
            ),
            write(
                edit_id,
                "product",
                **make_product(prd_id, shop_id=shop_id, price=edit_id)
            ),
            delete(edit_id, "shop", shop_id=shop_id),
            delete(edit_id, "product", prd_id=prd_id),
        ]
        edits += rng.choices(choices, [3, 3, 2, 1])
    market = make_clean_market(
        app_user=[make_user(usr_id) for usr_id in range(1, 6)], catalog_edit=edits
    )
    # Seed existing constraint violations: an owner with two shops and a product with no shop.
    market["shop"].append({"shop_id": 2, "shop_name": "Twin", "usr_id": 3})
    market["product"].append(make_product(3, shop_id=4))
    assert_matches_reference(spark, export(**market), str(tmp_path))


def test_sample_edits_match_reference(spark, sample_data, tmp_path):
    assert_matches_reference(spark, str(sample_data / "sf0.01"), str(tmp_path))


def test_superseded_edits_are_stale_and_redelivered_edits_keep_status(
    spark, export, tmp_path
):
    source = export(**make_clean_market())
    output = str(tmp_path)
    initial_edits = [
        write(11, "product", **make_product(3)),
        delete(13, "product", prd_id=3),
        write(14, "product", **make_product(1, price=99)),
        write(15, "product", **make_product(2, name=None)),
    ]
    late_edits = [
        write(n, "product", **make_product(n % 9, price=55)) for n in (1, 2, 12)
    ]
    for edits in (initial_edits, initial_edits + late_edits):
        outcomes_df = intake.catalog_checked_load(
            spark, source, output, export(catalog_edit=edits)
        )
    assert collect_tuples(outcomes_df, "edit_id status") == [
        (1, "stale"),
        (2, "replaced"),
        (11, "added"),
        (12, "stale"),
        (13, "deleted"),
        (14, "replaced"),
        (15, "missing_value"),
    ]
    assert collect_tuples(open_tables(spark, output)["product"], "prd_id price") == [
        (1, 99),
        (2, 55),
    ]

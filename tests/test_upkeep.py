import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import pytest

from cratehouse.plans import upkeep
from cratehouse.plans.upkeep.ids import IdRange
from cratehouse.session import changed_settings
from cratehouse.sources.store import Draft, open_tables
from tests.markets import (
    CODES,
    make_header,
    make_line,
    make_product,
    make_clean_market,
    make_user,
)
from tests.support import FORCE_SHUFFLE_SETTINGS, collect_tuples

CUTOFF = date(2025, 7, 1)


def test_each_run_provisions_shops_for_sellers_without_one(spark, export, tmp_path):
    source = export(
        **make_clean_market(app_user=[make_user(usr_id, 3) for usr_id in (9, 3, 5, 7)])
    )
    started_at = datetime.now(UTC).replace(tzinfo=None)
    results = [
        upkeep.provision_shops(spark, source, str(tmp_path), ["A", "B"])
        for _ in range(3)
    ]
    new_shops = [
        collect_tuples(result, "shop_id shop_name usr_id") for result in results
    ]
    assert new_shops == [[(2, "A", 5), (3, "B", 7)], [(4, "A", 9)], []]
    timestamps = collect_tuples(
        open_tables(spark, str(tmp_path))["shop"], "shop_id created_at"
    )
    assert [created_at >= started_at for _, created_at in timestamps] == [
        False,
        True,
        True,
        True,
    ]


def test_guarded_deletes_account_for_earlier_deletes(spark, export, tmp_path):
    source = export(**make_clean_market(ord_dtl=[], cmp_prd=[]))
    deletes = {
        "usr_type": IdRange(3),
        "product": IdRange(),
        "shop": IdRange(1, 1),
        "app_user": IdRange(3),
        "shp_stat": IdRange(high=1),
        "campaign": IdRange(50),
    }
    assert collect_tuples(
        upkeep.guarded_deletes(spark, source, str(tmp_path), deletes=deletes)
    ) == [
        ("app_user", 1, 0, "done", 2),
        ("campaign", 0, 0, "done", 2),
        ("product", 2, 0, "done", 0),
        ("shop", 1, 0, "done", 0),
        ("shp_stat", 1, 0, "done", 1),
        ("usr_type", 2, 1, "refused", 4),
    ]
    tables = open_tables(spark, str(tmp_path))
    assert collect_tuples(tables["app_user"], "usr_id") == [(1,), (2,)]
    assert tables["lookup_code"].count() == len(CODES) - 1


def test_child_rows_can_be_deleted_before_parent_rows(spark, export):
    deletes = {"ord_dtl": IdRange(2), "ord_hdr": IdRange(2)}
    report_df = upkeep.guarded_deletes(
        spark, export(**make_clean_market()), deletes=deletes
    )
    assert collect_tuples(report_df) == [
        ("ord_dtl", 2, 0, "done", 2),
        ("ord_hdr", 1, 0, "done", 1),
    ]


def test_interrupted_purge_creates_no_orphans_and_completes_on_retry(
    spark, export, tmp_path, monkeypatch
):
    orders = [
        make_header(1, "2025-06-30T23:59:59"),
        make_header(2, "2025-07-01"),
        make_header(3, None),
    ]
    source = export(
        ord_hdr=orders, ord_dtl=[make_line(ord_id, 1) for ord_id in (1, 2, 3, 404)]
    )
    original_replace = Draft.replace

    def fail_on_header_rewrite(draft, name, df):
        if name == "ord_hdr" and draft.version > 1:
            raise OSError("storage is gone")
        original_replace(draft, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "replace", fail_on_header_rewrite)
        upkeep.purge_orders(spark, source, str(tmp_path), cutoff=CUTOFF)
    tables_at_failure = open_tables(spark, str(tmp_path))
    assert collect_tuples(tables_at_failure["ord_hdr"], "ord_id") == [(1,), (2,), (3,)]
    assert collect_tuples(tables_at_failure["ord_dtl"], "ord_id") == [
        (2,),
        (3,),
        (404,),
    ]

    expected = [(2, True, 1), (3, True, 1), (404, False, 1)]
    assert (
        collect_tuples(upkeep.purge_orders(spark, source, str(tmp_path), cutoff=CUTOFF))
        == expected
    )
    assert upkeep.purge_orders(spark, source, str(tmp_path), cutoff=None).isEmpty()


def test_types_are_sampled_uniformly_within_category(spark, export):
    products = [make_product(prd_id, cat_id=prd_id % 3 + 1) for prd_id in range(3000)]
    source = export(lookup_code=CODES, product=products)
    assignments = collect_tuples(upkeep.pick_type_per_product(spark, source))
    type_counts = Counter(row[1:] for row in assignments)
    assert set(type_counts) == {(1, 1), (2, 2), (2, 3), (3, None)}
    assert abs(type_counts[2, 2] - 500) < 4 * math.sqrt(250)

    reordered = export(lookup_code=CODES[::-1], product=products[::-1])
    assert collect_tuples(upkeep.pick_type_per_product(spark, reordered)) == assignments
    assert (
        collect_tuples(upkeep.pick_type_per_product(spark, source, seed=1))
        != assignments
    )


def test_campaigns_sample_uniformly_from_unassigned_products(spark, export):
    product_ids = [i * i for i in range(40)]
    existing = {
        cmp_id: product_ids[:3] + product_ids[10:30:2] + [product_ids[-1], 404]
        for cmp_id in range(1, 1501)
    }
    existing |= {-1: product_ids, -2: product_ids[1:-1], -3: []}
    tables = {
        "product": [make_product(prd_id) for prd_id in product_ids],
        "campaign": [{"cmp_id": cmp_id, "period_id": 1} for cmp_id in existing],
        "cmp_prd": [
            {"cmp_id": cmp_id, "seq": 2 * seq, "prd_id": prd_id}
            for cmp_id, products in existing.items()
            for seq, prd_id in enumerate(products, 1)
        ],
    }
    rows = collect_tuples(upkeep.draw_campaign_products(spark, export(**tables)))
    samples = defaultdict(dict)
    for cmp_id, prd_id, seq in rows:
        assert (
            prd_id in product_ids
            and prd_id not in existing[cmp_id]
            and prd_id not in samples[cmp_id]
        )
        samples[cmp_id][prd_id] = seq - 2 * len(existing[cmp_id])
    assert all(
        sorted(sample.values()) == list(range(1, len(sample) + 1))
        for sample in samples.values()
    )
    assert (
        -1 not in samples
        and set(samples.pop(-2)) == {product_ids[0], product_ids[-1]}
        and len(samples.pop(-3)) >= 5
    )

    sample_sizes = [len(sample) for sample in samples.values()]
    assert len(sample_sizes) == 1500 and set(sample_sizes) == set(range(5, 16))
    assert sum(sample_sizes) / len(sample_sizes) == pytest.approx(10, abs=0.3)
    product_counts = Counter(prd_id for sample in samples.values() for prd_id in sample)
    assert list(product_counts.values()) == pytest.approx(
        [sum(sample_sizes) / 26] * 26, rel=0.15
    )

    with changed_settings(spark, FORCE_SHUFFLE_SETTINGS):
        reordered = export(**{name: table[::-1] for name, table in tables.items()})
        assert collect_tuples(upkeep.draw_campaign_products(spark, reordered)) == rows

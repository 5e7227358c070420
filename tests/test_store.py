import pytest

from cratehouse.sources.store import open_store, open_tables, open_working_copy
from tests.markets import make_clean_market
from tests.support import collect_tuples

BRIDGE = "dw_bridge_campaign_product"


def make_bridge_df(spark, *ids: int):
    return spark.createDataFrame(
        [(row_id, row_id) for row_id in ids], "prd_id int, cmp_id int"
    )


def test_draft_is_invisible_until_commit_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    store = open_store(spark, str(tmp_path / "a folder"))
    with store.update() as draft:
        draft.replace(BRIDGE, make_bridge_df(spark, 1))
        assert draft[BRIDGE].count() == 1
        assert open_store(spark, store.root)[BRIDGE].isEmpty()
    snapshot_df = store[BRIDGE]
    with store.update() as draft:
        draft.replace(BRIDGE, make_bridge_df(spark, 2))
    assert collect_tuples(snapshot_df) == [(1, 1)]
    assert collect_tuples(open_tables(spark, store.root)[BRIDGE]) == [(2, 2)]


def test_stale_writer_cannot_commit(spark, tmp_path):
    stale_writer = open_store(spark, str(tmp_path))
    first_writer = open_store(spark, str(tmp_path))
    with first_writer.update() as draft:
        draft.replace(BRIDGE, make_bridge_df(spark, 1))
    with pytest.raises(FileExistsError), stale_writer.update() as draft:
        draft.replace(BRIDGE, make_bridge_df(spark, 2))
    assert collect_tuples(open_tables(spark, str(tmp_path))[BRIDGE]) == [(1, 1)]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    for row_id in (1, 2):
        with store.update() as draft:
            draft.append(BRIDGE, make_bridge_df(spark, row_id))
    appended_folders = store.folders[BRIDGE]
    assert store.unused_folders() == []
    with store.update() as draft:
        draft.compact(BRIDGE)
    assert collect_tuples(store[BRIDGE]) == [(1, 1), (2, 2)]
    assert store.unused_folders() == appended_folders


def test_working_copy_does_not_modify_source(spark, export, tmp_path):
    source = export(**make_clean_market())
    with open_working_copy(spark, source, str(tmp_path)).update() as draft:
        draft.append("cmp_prd", make_bridge_df(spark, 9))
        draft.replace("shop", draft["shop"].limit(0))
    original = open_tables(spark, source)
    modified = open_tables(spark, str(tmp_path))
    assert [original[name].count() for name in ("cmp_prd", "shop", "product")] == [
        3,
        1,
        2,
    ]
    assert [modified[name].count() for name in ("cmp_prd", "shop", "product")] == [
        4,
        0,
        2,
    ]

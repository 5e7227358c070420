import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from cratehouse.llm.sharding import (
    _fisher_yates,
    shard_of,
    shuffled_shards,
    with_slots,
    write_shards,
)
from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support import sort_rows, read_rows, collect_tuples


def assert_gapless(shard_slots: list[tuple[int, int]]) -> None:
    sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_write_shards_round_trips_all_rows(spark, tmp_path, rows):
    docs = make_documents_df(spark, rows, "shard", "place", "slot", "doc", "rows")
    stored = with_slots(
        write_shards(docs, str(tmp_path / "out"), shards=3, bucket_bytes=100_000)
    )
    assert collect_tuples(stored, "doc_id text doc rows") == sort_rows(
        (*row, "doc", "rows") for row in rows
    )
    assert_gapless(collect_tuples(stored, "shard slot"))
    with pytest.raises(AnalysisException):
        write_shards(docs, str(tmp_path / "out"))


def test_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    def get_shuffled_ids(name: str, partitions: int, seed: int) -> list[int]:
        docs = spark.range(0, 4000, 1, partitions).selectExpr(
            "id AS doc_id", "'a' AS text"
        )
        stored = write_shards(docs, str(tmp_path / name), 1, seed, bucket_bytes=100_000)
        return [
            doc_id for _, doc_id in collect_tuples(with_slots(stored), "slot doc_id")
        ]

    baseline = get_shuffled_ids("first", 2, 0)
    assert get_shuffled_ids("again", 7, 0) == baseline
    for other in (get_shuffled_ids("other", 2, 1), range(4000), np.roll(baseline, 1)):
        assert abs(np.corrcoef(baseline, other)[0, 1]) < 0.06


def test_every_permutation_is_equally_likely():
    counts = Counter()
    for seed in range(6000):
        items = [0, 1, 2]
        _fisher_yates(items, [seed])
        counts[tuple(items)] += 1
    assert len(counts) == 6 and all(880 < count < 1120 for count in counts.values())


@pytest.mark.parametrize("shards", [1, 24, 300])
def test_adding_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(spark, shards):
    shard_columns = shard_of("id", shards), shard_of("id", shards + 1)
    before, after = np.array(spark.range(30_000).select(*shard_columns).collect()).T
    assert set(after[before != after]) == {shards}
    expected_size = 30_000 / (shards + 1)
    assert np.abs(np.bincount(after) - expected_size).max() < 5 * expected_size**0.5


def test_hot_key_is_spread_across_buckets(spark, tmp_path):
    docs = spark.range(0, 12_000, 1, 24).selectExpr(
        "CAST(NULL AS bigint) AS doc_id", "'a' AS text"
    )
    stored = write_shards(docs, str(tmp_path / "out"), shards=2, bucket_bytes=200_000)
    sizes = [
        row["count"] for row in stored.groupBy("shard", "bucket").count().collect()
    ]
    assert sum(sizes) == 12_000 and max(sizes) <= 4000


def test_job_lists_every_document(spark, sample_data):
    source = sample_data / "sf0.01"
    result = shuffled_shards(spark, str(source))
    texts = [
        (row["doc_id"], row["text"].encode()) for row in read_rows(source, "documents")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert collect_tuples(result, "doc_id size text_crc32 law") == expected
    assert_gapless(collect_tuples(result, "shard slot"))
    assert {
        new for old, new in collect_tuples(result, "shard grown_shard") if new != old
    } == {24}

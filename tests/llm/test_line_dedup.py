import hashlib
import random

import numpy as np
import pytest

from cratehouse.llm.cuckoo import CuckooFilter, FilterFullError
from cratehouse.llm.line_dedup import LineIndex, deduplicated_lines, restore_lines
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_prose
from tests.support import sort_rows, read_rows, collect_tuples


def key_of(line: str) -> str:
    return line.encode().strip().lower().decode()


def first_doc_per_duplicate_line(rows) -> dict[str, int]:
    doc_ids_by_key = {}
    for doc_id, text in rows:
        for key in map(key_of, (text or "").split("\n")):
            if doc_id is not None and len(key) >= 10:
                doc_ids_by_key.setdefault(key, set()).add(doc_id)
    return {key: min(ids) for key, ids in doc_ids_by_key.items() if len(ids) > 1}


def brute_force(rows) -> list[tuple]:
    first_doc_by_key = first_doc_per_duplicate_line(rows)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, first_doc_by_key.get(key_of(line), doc_id))
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return sort_rows(results)


def summary(deduplicated) -> list[tuple]:
    return collect_tuples(
        deduplicated.selectExpr("doc_id", "n_lines", "size(dropped) AS lost", "text")
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    line_pool = [generate_prose(rng, 4) for _ in range(500)] + [
        "",
        "ééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
    ] * 9
    formatters = [str, str, str.upper, " {}\r".format, " {}".format]
    texts = (
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randint(1, 12))
        )
        for _ in range(200)
    )
    repeated_line_rows = [(-1, "twice in its owner\n" * 2), (300, "twice in its owner")]
    return [*enumerate(texts), *repeated_line_rows, *edge_case_rows()]


def test_dropped_lines_match_brute_force_and_can_be_restored(spark, scattered, rows):
    docs = make_documents_df(spark, rows, "key", "loss", "n_lines")
    deduplicated = LineIndex.empty(spark, shards=7).insert(docs).deduplicate(docs)
    assert summary(deduplicated) == brute_force(rows)
    originals = sort_rows((doc_id, text or "", "key", "loss") for doc_id, text in rows)
    assert collect_tuples(restore_lines(deduplicated)) == originals


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, rows, tmp_path):
    def assert_index_matches(index: LineIndex, current_rows) -> None:
        assert summary(
            index.deduplicate(make_documents_df(spark, current_rows))
        ) == brute_force(current_rows)
        num_entries = sum(
            len(CuckooFilter(row["filter"])) for row in index.filters.collect()
        )
        assert (
            num_entries
            == index.counts.count()
            == len(first_doc_per_duplicate_line(current_rows))
        )

    first_batch = rows[180:200]
    second_batch = rows[:180]
    initial_index = LineIndex.empty(spark, shards=3).insert(
        make_documents_df(spark, first_batch)
    )
    initial_index.save(str(tmp_path / "index"))
    after_insert = LineIndex.load(spark, str(tmp_path / "index")).insert(
        make_documents_df(spark, second_batch)
    )
    assert_index_matches(after_insert, first_batch + second_batch)

    after_delete = after_insert.delete(
        make_documents_df(spark, [*second_batch[:120], (12345, None)])
    )
    assert_index_matches(after_delete, first_batch + second_batch[120:])
    updated_rows = [
        (doc_id, text) for (doc_id, _), (_, text) in zip(first_batch, second_batch)
    ]
    assert_index_matches(
        after_delete.insert(
            make_documents_df(spark, updated_rows + second_batch[150:])
        ),
        updated_rows + second_batch[120:],
    )
    assert_index_matches(initial_index, first_batch)


def test_incremental_deduplication_matches_single_batch(spark, rows):
    first_batch = [row for row in rows if row[0] is not None and row[0] < 100]
    second_batch = [row for row in rows if row not in first_batch]
    index, first_result = LineIndex.empty(spark, shards=3).admit(
        make_documents_df(spark, first_batch, "variant")
    )
    _, second_result = index.admit(make_documents_df(spark, second_batch, "variant"))
    assert summary(first_result.unionByName(second_result)) == brute_force(rows)


def test_cuckoo_filter_removes_only_deleted_keys():
    keys = np.arange(20_000)
    other_keys = np.arange(20_000, 220_000)
    cuckoo = CuckooFilter(bytes(CuckooFilter.holding(keys)))
    assert cuckoo.may_hold(keys).all() and cuckoo.may_hold(other_keys).mean() < 3e-4
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.may_hold(keys[1::2]).all() and cuckoo.may_hold(keys[::2]).mean() < 1e-3
    )
    cuckoo.insert(other_keys[:20_000])
    assert cuckoo.may_hold(np.append(keys[1::2], other_keys[:20_000])).all()
    with pytest.raises(FilterFullError):
        cuckoo.insert(other_keys[20_000:22_760])


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert LineIndex.empty(spark).insert(docs).deduplicate(docs).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    source = sample_data / "sf0.01"
    unhashed_rows = brute_force(
        [(row["doc_id"], row["text"]) for row in read_rows(source, "documents")]
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in unhashed_rows
    ]
    assert collect_tuples(deduplicated_lines(spark, str(source))) == expected

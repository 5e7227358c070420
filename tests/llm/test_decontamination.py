import hashlib
import random
import re

import pytest

from cratehouse.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_benchmark_text,
)
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_prose
from tests.support import sort_rows, read_rows, collect_tuples


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items, window=10):
    ngram_index = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            ngram_index.setdefault(tuple(tokens[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tuple(tokens[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(tokens), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(4)
    items = [
        (item_id, generate_prose(rng, size))
        for item_id, size in enumerate([3, 9, 10, 11, *[40] * 9])
    ]
    items += [
        (20, items[5][1]),
        (5, items[5][1]),
        (None, generate_prose(rng, 15)),
        (21, None),
        (22, "..."),
    ]
    items += [(23, "ตลาด"), (24, "KA lo")]
    rows = [
        (
            i,
            f"{generate_prose(rng, 70)} {(text or '')[offset:].replace(' ', ', ')} {generate_prose(rng, i)}",
        )
        for i, (offset, (_, text)) in enumerate(
            (offset, item) for offset in (0, 9) for item in items
        )
    ]
    first_half = " ".join(tokenize(items[2][1])[:5])
    second_half = " ".join(tokenize(items[2][1])[5:])
    return [*rows, (100, first_half), (101, second_half), *edge_case_rows()], items


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 1500])
def test_search_matches_brute_force(spark, planted, bytes_per_pass):
    rows, items = planted
    docs = make_documents_df(spark, rows, "n_words", "more", "address")
    result = find_benchmark_text(
        docs, make_benchmark_df(spark, items), bytes_per_pass=bytes_per_pass
    )
    assert collect_tuples(result, "doc_id n_words hit_words item_ids") == sort_rows(
        brute_force(rows, items)
    )
    assert result.columns == [*docs.columns, "hit_words", "item_ids"]


@pytest.mark.parametrize("window", [1, 2, 3, 7])
def test_search_shifts_miss_no_matches_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows, items = (
        [
            (i, " ".join(rng.choices("abcde", k=rng.randint(0, max_words))))
            for i in range(count)
        ]
        for count, max_words in ((60, 900), (5, 10))
    )
    result = find_benchmark_text(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window
    )
    expected = sort_rows(brute_force(rows, items, window))
    assert collect_tuples(result, "doc_id n_words hit_words item_ids") == expected


def test_drops_only_contaminated_documents(spark, planted):
    rows, items = planted
    result = drop_contaminated(
        make_documents_df(spark, rows, "doc", "hit_words"),
        make_benchmark_df(spark, items),
    )
    clean_rows = [
        row for row, (_, _, hits, _) in zip(rows, brute_force(rows, items)) if not hits
    ]
    assert collect_tuples(result) == sort_rows(
        (*row, "doc", "hit_words") for row in clean_rows
    )


def test_handles_empty_inputs(spark, planted):
    rows, items = planted
    assert drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).count() == len(rows)
    assert (
        find_benchmark_text(
            make_documents_df(spark, []), make_benchmark_df(spark, items)
        ).collect()
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    source = sample_data / "sf0.01"
    rows = [(row["doc_id"], row["text"]) for row in read_rows(source, "documents")]
    items = [(row["item_id"], row["text"]) for row in read_rows(source, "benchmark")]
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, num_words, hits, ids in brute_force(rows, items)
    ]
    assert collect_tuples(benchmark_contamination(spark, str(source))) == expected
    assert any(row[-1] for row in expected)

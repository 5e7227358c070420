import hashlib
import os
import random
import re

import numpy as np
import pytest

from cratehouse.llm import packed_shuffle
from cratehouse.llm.fragments import (
    SHARED_ANCHOR_DTYPE,
    ANCHOR_OCCURRENCE_DTYPE,
    condense_sightings,
    distinct,
)
from cratehouse.llm.previous_factors import longest_previous_factors
from cratehouse.llm.substring_dedup import (
    ShuffleConfig,
    deduplicated_passages,
    remove_repeated_passages,
)
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_prose
from tests.support import sort_rows, read_rows, collect_tuples


def brute_force(rows, length=50) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"\1" * length
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                deduped,
            )
        )
    return sort_rows(results)


@pytest.fixture(scope="module")
def rows():
    """Rows with shared substrings near the window size, a hot phrase, periodic text and edge cases."""
    rng = random.Random(13)
    texts = [generate_prose(rng, 200)]
    for _ in range(150):
        pieces = [
            generate_prose(rng, 8),
            rng.choice(["", "all rights reserved by the owner"]),
        ]
        for _ in range(rng.randint(0, 4)):
            source_text = rng.choice(texts)
            start = rng.randrange(len(source_text))
            pieces.append(
                source_text[start : start + rng.choice([30, 45, 48, 49, 50, 51, 120])]
            )
        texts.append("".join(rng.sample(pieces, len(pieces))))
    texts += [
        "=" * 49,
        "=" * 50,
        "=" * 70_000,
        "ab" * 500,
        "ba" * 40,
        "\0" * 60,
        "\0" * 55,
    ]
    texts.append(generate_prose(rng, 30) * 3)
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "layout",
    [
        ShuffleConfig(),
        ShuffleConfig(crowded_from=3),
        ShuffleConfig(bytes_per_bucket=30_000, fan_out=4),
    ],
    ids=["plain", "crowded", "relayed"],
)
def test_dedup_matches_brute_force(spark, scattered, rows, layout):
    docs = make_documents_df(spark, rows, "variant", "answers", "kept")
    assert collect_tuples(remove_repeated_passages(docs, layout=layout)) == brute_force(
        rows
    )


@pytest.mark.parametrize("length", [1, 7, 17])
def test_custom_window_lengths_match_brute_force_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 400))))
        for doc_id in range(80, 0, -1)
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, rows), length, ShuffleConfig(crowded_from=150)
    )
    assert collect_tuples(result) == brute_force(rows, length)


@pytest.mark.parametrize("depth", [3, 8, 20])
def test_longest_previous_factors_match_brute_force(depth):
    rng = np.random.default_rng(depth)
    suffixes = (rng.random((400, depth)) < 0.12).astype(np.uint8) * 200
    positions = rng.integers(0, 150, len(suffixes))
    suffix_lists = [row.tolist() for row in suffixes]
    expected = []
    for suffix, position in zip(suffix_lists, positions):
        earlier = (suffix_lists[i] for i in np.flatnonzero(positions < position))
        expected.append(
            max(
                (len(os.path.commonprefix([suffix, row])) for row in earlier), default=0
            )
        )
    assert longest_previous_factors(suffixes, positions).tolist() == expected


def test_bucket_buffer_stays_bounded_for_hot_key(monkeypatch):
    monkeypatch.setattr(
        packed_shuffle, "HELD_BYTES", 50 * ANCHOR_OCCURRENCE_DTYPE.itemsize
    )
    exchange = packed_shuffle.Exchange(
        ANCHOR_OCCURRENCE_DTYPE,
        SHARED_ANCHOR_DTYPE,
        condense_sightings,
        distinct,
        1,
        32,
    )
    occurrences = (
        np.array([(doc, 0, 7, 1)], ANCHOR_OCCURRENCE_DTYPE) for doc in range(500)
    )
    batches = (
        batch for occurrence in occurrences for batch in exchange.send(occurrence)
    )
    buffered = []

    def capture_requests(requests):
        buffered.extend(requests)
        return []

    (responses,) = exchange.deliver(exchange.receive(batches, capture_requests))
    response_doc_ids = responses["doc_id"].to_pylist()
    assert len(buffered) <= 51 and sum(request["count"] for request in buffered) == 500
    assert sorted(response_doc_ids + [request["doc"] for request in buffered]) == list(
        range(500)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_and_reuses_exchange(
    spark, scattered, sample_data
):
    source = sample_data / "sf0.001"
    reference = brute_force(
        [(row["doc_id"], row["text"]) for row in read_rows(source, "documents")]
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference
    ]
    result = deduplicated_passages(spark, str(source))
    assert sort_rows(map(tuple, result.collect())) == expected
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cratehouse.llm.fingerprints import (
    FINGERPRINT_CELLS,
    compare_snapshots,
    fingerprint,
    fingerprint_difference,
    paragraph_digests,
    version_difference,
)
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_prose
from tests.support import collect_tuples


def count_paragraphs(text: str | None) -> Counter:
    return Counter(
        filter(None, (line.strip() for line in (text or "").encode().split(b"\n")))
    )


def compute_digests(text: str | None) -> set[int]:
    unsigned = np.array(paragraph_digests((text or "").encode()), np.uint64)
    return set(unsigned.view(np.int64).tolist())


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    lines = text.split("\n")
    for i in rng.sample(range(len(lines)), num_edits):
        lines[i] = generate_prose(rng, 9)
    return "\n".join(lines)


def test_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(2)
    base = generate_prose(rng, 6000)
    edge_cases = [text for _, text in edge_case_rows()]
    pairs = [
        (base, mutate_text(rng, base, num_edits))
        for num_edits in (0, 1, 2, 5, 20, 100, 500)
    ]
    pairs += [
        *zip(edge_cases, edge_cases[1:]),
        ("a\nb\na", "a\nb"),
        ("a\nb", " b \n\na"),
        (None, None),
    ]
    df = spark.createDataFrame(pairs, "old string, new string")
    results = df.select("*", version_difference("old", "new")).collect()
    assert len(results) == len(pairs)
    for old, new, diff in results:
        assert diff.removed == sorted(compute_digests(old) - compute_digests(new))
        assert diff.added == sorted(compute_digests(new) - compute_digests(old))
        intersection = count_paragraphs(old) & count_paragraphs(new)
        union = count_paragraphs(old) | count_paragraphs(new)
        assert diff.likeness == (intersection.total() / union.total() if union else 1)


def test_cell_count_scales_with_diff_size_not_text_size(spark):
    rng = random.Random(3)
    base = generate_prose(rng, 50_000)
    pairs = [(base, mutate_text(rng, base, num_edits)) for num_edits in (2, 300)]
    df = spark.createDataFrame(pairs, "old string, new string")
    fixed_size_diff = fingerprint_difference(fingerprint("old"), fingerprint("new"))
    few_edits, many_edits = df.select(
        version_difference("old", "new"), fixed_size_diff
    ).collect()
    assert few_edits[0].cells == FINGERPRINT_CELLS and few_edits[1] == few_edits[0]
    assert 600 < many_edits[0].cells <= 3072 and many_edits[1] is None


def test_diff_is_null_for_null_or_different_sized_fingerprints(spark):
    small = fingerprint("text")
    large = fingerprint("text", 48)
    pairs = [(small, large), (small, lit(None).cast("string")), (large, large)]
    result = make_documents_df(spark, [(1, "a")]).select(
        *(fingerprint_difference(*pair) for pair in pairs)
    )
    assert [diff and diff.likeness for diff in result.first()] == [None, None, 1]


def test_fingerprints_match_iff_paragraphs_match(spark):
    rows = (
        make_documents_df(spark, edge_case_rows(), "cells")
        .select("text", fingerprint("text"))
        .collect()
    )
    by_content = {(frozenset(count_paragraphs(text).items()), fp) for text, fp in rows}
    assert len(by_content) == len(dict(by_content)) == len({fp for _, fp in rows})


def test_compares_snapshots_by_id_for_any_diff_size(spark):
    rng = random.Random(4)
    old = {doc_id: generate_prose(rng, 2400) for doc_id in range(5)}
    new = {
        doc_id: mutate_text(rng, old[doc_id], doc_id**4) for doc_id in range(4)
    } | {5: "fresh"}
    snapshots = (
        make_documents_df(spark, [*texts.items(), *edge_case_rows()], "old", "found")
        for texts in (old, new)
    )
    expected = []
    for doc_id in {*range(6), *dict(edge_case_rows())} - {None}:
        before = compute_digests(old.get(doc_id))
        after = compute_digests(new.get(doc_id))
        expected.append((doc_id, sorted(before - after), sorted(after - before)))
    assert collect_tuples(
        compare_snapshots(*snapshots), "doc_id removed added"
    ) == sorted(expected)


def test_handles_empty_input_and_rejects_invalid_size(spark):
    assert (
        make_documents_df(spark, [])
        .select(version_difference("text", "text"))
        .collect()
        == []
    )
    with pytest.raises(ValueError):
        fingerprint("text", 10)

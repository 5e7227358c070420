import random
import re
from itertools import combinations

import pytest

from cratehouse.llm.chosen_path import PathSearch
from cratehouse.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_classes,
)
from tests.llm.corpora import make_documents_df, generate_words, edge_case_rows
from tests.support import sort_rows, read_rows, collect_tuples


def shingles(text: str | None) -> set:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    fallback = {tuple(words) or text or ""}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or fallback


def brute_force(rows, threshold=0.8) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap / (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
            >= threshold
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            if j not in components[i]:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    class_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(zip((doc_id for doc_id, _ in rows), class_ids, degrees))


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}".replace(".", "")
    return words


@pytest.fixture(scope="module")
def rows():
    """Return exact duplicates, a dense cluster, an edit chain, shared prefixes and edge cases."""
    rng = random.Random(10)
    cluster_base, chain_words, shared_prefix = (
        generate_words(rng, 150) for _ in range(3)
    )
    texts = [mutate_words(rng, cluster_base, rng.randint(0, 3)) for _ in range(200)]
    texts += [chain_words := mutate_words(rng, chain_words, 2) for _ in range(40)]
    texts += [
        shared_prefix + generate_words(rng, rng.randint(25, 60)) for _ in range(120)
    ]
    texts += [["Two", "words"], ["two,", "WORDS!"], ["words", "two"], ["?!"]]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *edge_case_rows()]


def test_classes_and_links_match_brute_force(spark, rows):
    docs = make_documents_df(spark, rows, "class_id", "node", "set", "text_key")
    assert collect_tuples(jaccard_join(docs)) == brute_force(rows)


def test_counts_each_link_once_with_large_buckets_and_many_blocks(
    spark, scattered, rows
):
    joined = jaccard_join(
        make_documents_df(spark, rows), PathSearch(small_bucket=4), block_nodes=16
    )
    assert collect_tuples(joined) == brute_force(rows)


@pytest.mark.parametrize(("threshold", "shared"), [(0.8, 80), (0.5, 50)])
def test_meets_target_recall_for_pairs_at_threshold(spark, threshold, shared):
    rng, pairs = random.Random(11), []
    for pair_id in range(600):
        words = [f"{word}{i}" for i, word in enumerate(generate_words(rng, 104))]
        # The last 100 pairs are one shingle below the threshold.
        prefix_length = shared + 4 - (pair_id >= 500)
        pairs += [
            (pair_id, " ".join(words)),
            (pair_id + 1000, " ".join(words[:prefix_length])),
        ]
    joined = jaccard_join(make_documents_df(spark, pairs), PathSearch(threshold))
    matched_ids = [
        doc_id
        for doc_id, _, degree in collect_tuples(joined)
        if degree == 1 and doc_id < 1000
    ]
    assert len(matched_ids) >= 495 and max(matched_ids) < 500


def test_higher_recall_requires_more_runs():
    assert (
        1
        == PathSearch(1.0).runs
        < PathSearch(recall=0.9).runs
        < PathSearch(recall=0.999).runs
    )


def test_keeps_exactly_one_row_per_class(spark, rows):
    docs = make_documents_df(spark, rows, "doc", "text_key")
    deduplicated = collect_tuples(
        drop_near_duplicates(docs, PathSearch(small_bucket=8), block_nodes=16)
    )
    classes = sort_rows({(class_id,) for _, class_id, _ in brute_force(rows)})
    assert [row[:1] for row in deduplicated if row[0] != 9004] == [
        row for row in classes if row != (9004,)
    ]
    # doc_id 9004 has two unrelated texts, one of which is duplicated.
    assert (
        len({row for row in deduplicated if row[0] == 9004})
        == len(deduplicated) - len(classes) + 1
        == 2
    )
    assert set(deduplicated) <= {(*row, "doc", "text_key") for row in rows}


def test_handles_empty_input(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    source = sample_data / "sf0.001"
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in read_rows(source, "documents")]
    )
    assert collect_tuples(near_duplicate_classes(spark, str(source))) == expected

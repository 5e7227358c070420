import random
from collections import Counter
from dataclasses import replace

import pytest

from cratehouse.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    filter_to_mixture,
    source_mixture,
)
from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support import sort_rows, collect_tuples

SCHEMA = (
    "doc_id bigint, text string, source string, lang string, topic int, n_tokens bigint"
)
TARGETS = {
    "topic": {0: 0.25, 1: 0.75},
    "lang": {"en": 0.5, "de": 0.3, None: 0.2},
    "source": {"web": 0.4, "books": 0.4, "code": 0.2},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code", "spam"], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de", None], [8 if source == "web" else 2, 2, 1])[0]
        rows.append((doc_id, "", source, lang, rng.randrange(2), rng.randint(1, 200)))
    return spark.createDataFrame(rows, SCHEMA)


def compute_token_shares(rows, column: str, weight_column: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row.n_tokens * row[weight_column]
    return {
        value: count / token_counts.total()
        for value, count in token_counts.items()
        if count
    }


def test_sample_matches_all_target_marginals(corpus):
    rows = sample_mixture(corpus, MixtureConfig(TARGETS, token_share=0.3)).collect()
    total = sum(row.n_tokens for row in rows)
    assert sum(row.n_tokens * row.probability for row in rows) == pytest.approx(
        0.3 * total, 1e-4
    )
    assert max(row.probability for row in rows) <= 1
    for column, target in TARGETS.items():
        assert compute_token_shares(rows, column, "probability") == pytest.approx(
            target, abs=1e-4
        )
        assert compute_token_shares(rows, column, "sampled") == pytest.approx(
            target, abs=0.02
        )


def test_distributed_fit_on_repartitioned_input_matches_local_fit(corpus):
    config = MixtureConfig(TARGETS, token_share=0.4, max_sweeps=2)
    local = collect_tuples(sample_mixture(corpus, config), "doc_id sampled probability")
    distributed = sample_mixture(
        corpus.repartition(5), replace(config, max_local_cells=0)
    )
    distributed = collect_tuples(distributed, "doc_id sampled probability")
    assert [row[:2] for row in distributed] == [row[:2] for row in local]
    assert [row[2] for row in distributed] == pytest.approx([row[2] for row in local])


def test_group_smaller_than_target_is_fully_sampled(corpus):
    result = sample_mixture(
        corpus, MixtureConfig({"source": {"web": 1, "code": 1, "absent": 5}})
    )
    probabilities = dict(result.select("source", "probability").distinct().collect())
    assert probabilities == pytest.approx(
        {"code": 1, "web": 0.25 / 0.6, "books": 0, "spam": 0}, abs=0.01
    )


def test_treats_null_and_negative_token_counts_as_zero(spark):
    rows = [(1, None, None, None, None, None), (None, "", "a", "en", 0, -4)]
    assert (
        collect_tuples(
            sample_mixture(spark.createDataFrame(rows, SCHEMA)), "probability"
        )
        == [(0.5,)] * 2
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_full_sample_returns_rows_unchanged(spark, rows):
    extra_columns = "source", "lang", "topic", "probability", "cell", "doc"
    result = filter_to_mixture(
        make_documents_df(spark, rows, *extra_columns),
        MixtureConfig(token_share=1, smoothing=1),
    )
    assert collect_tuples(result) == sort_rows((*row, *extra_columns) for row in rows)


def test_job_smooths_token_shares_on_sample_data(spark, sample_data):
    rows = (
        source_mixture(spark, str(sample_data / "sf0.1"))
        .selectExpr("*", "1 AS one")
        .collect()
    )
    for column in TARGETS:
        weights = {
            value: share**0.5
            for value, share in compute_token_shares(rows, column, "one").items()
        }
        target = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_token_shares(rows, column, "probability") == pytest.approx(
            target, abs=1e-4
        )

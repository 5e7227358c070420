import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cratehouse.llm.quality import (
    QualityModel,
    TrainingConfig,
    drop_low_quality,
    is_held_out,
    quality_scores,
    score_quality,
    train_classifier,
)
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    edge_case_rows,
    generate_prose,
)
from tests.support import read_rows, collect_tuples


def generate_labelled_docs(count: int, seed: int) -> list[tuple[int, str, int]]:
    """Generate prose and low-quality text: repetition, all caps, and spam marked by word order."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_words(rng, 30)
        repetitive = " ".join(words[:1] * 30)
        all_caps = "!! ".join(words).upper()
        low_quality = rng.choice([repetitive, all_caps, " buy now ".join(words)])
        high_quality = rng.choice([generate_prose(rng, 60), " now buy ".join(words)])
        rows.append(
            (doc_id, high_quality, 1) if doc_id % 2 else (doc_id, low_quality, 0)
        )
    return rows


def tables(spark, rows):
    labels = spark.createDataFrame(
        [(row[0], row[2]) for row in rows], "doc_id bigint, quality int"
    )
    return (
        make_documents_df(
            spark, [row[:2] for row in rows], "score", "label", "quality"
        ),
        labels,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(*tables(spark, generate_labelled_docs(900, 6)))


def test_classifies_unseen_documents_with_sparse_weights(spark, model):
    unseen = generate_labelled_docs(300, 7)
    result = drop_low_quality(tables(spark, unseen)[0], model)
    expected = [
        (doc_id, text, "score", "label", "quality")
        for doc_id, text, label in unseen
        if label
    ]
    assert len(set(collect_tuples(result)) ^ set(expected)) <= 3
    assert 0 < np.count_nonzero(model.weights) < len(model.weights) / 20


def test_model_is_independent_of_partitioning_and_duplicates(spark, model):
    docs, labels = tables(spark, generate_labelled_docs(900, 6) * 2)
    retrained = train_classifier(docs.repartition(7), labels.repartition(2))
    assert np.array_equal(retrained.weights, model.weights)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = QualityModel.load(spark, str(tmp_path))
    assert loaded.training == model.training and np.array_equal(
        loaded.weights, model.weights
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(*row, [1, 0, None, 7][i % 4]) for i, row in enumerate(edge_case_rows())]
    docs, labels = tables(spark, rows)
    model = train_classifier(docs, labels, TrainingConfig(max_examples=5, epochs=1))
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    bias_only_score = 1 / (1 + np.exp(-model.weights[-1]))
    assert [row.score for row in scored if not row.text] == pytest.approx(
        [bias_only_score] * 3
    )


def test_empty_training_set_rejects_no_documents(spark):
    docs, labels = tables(spark, [])
    model = train_classifier(docs, labels, TrainingConfig(epochs=1))
    assert score_quality(docs, model).collect() == []
    scored = score_quality(make_documents_df(spark, [(1, "a")]), model)
    assert collect_tuples(scored, "score predicted") == [(0.5, 1)]


def test_job_is_accurate_on_holdout_without_label_leakage(spark, sample_data, tmp_path):
    source = sample_data / "sf0.01"
    scores = collect_tuples(quality_scores(spark, str(source)))
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 3 == 1) for row in scores)
    true_labels = {row["doc_id"]: row["quality"] for row in read_rows(source, "labels")}
    correct = [
        true_labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in true_labels
    ]
    assert np.mean(correct) >= 0.98

    (tmp_path / "documents.parquet").symlink_to(source / "documents.parquet")
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = spark.read.parquet(str(source / "labels.parquet")).withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_tuples(quality_scores(spark, str(tmp_path))) == scores

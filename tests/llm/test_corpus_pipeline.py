from collections import Counter

import pytest

import corpus_pipeline
from cratehouse.llm.runtime import read_table, scratch_table
from tests.llm import test_decontamination, test_jaccard_join
from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support import read_rows, collect_tuples


def test_each_stage_processes_previous_stage_output(spark, sample_data):
    source = str(sample_data / "sf0.001")
    docs = read_table(spark, source, "documents")
    input_dtypes = docs.dtypes
    snapshots = [collect_tuples(docs, "doc_id text")]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch_table(stage(spark, docs, source), name)
        snapshots.append(collect_tuples(docs, "doc_id text"))
    _, high_quality, deduplicated, decontaminated, mixed, sharded = snapshots

    labels = read_rows(source, "labels")
    label_matches = [
        (row["doc_id"] in dict(high_quality)) == row["quality"] for row in labels
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)
    assert set(dict(deduplicated)) == {
        row[1] for row in test_jaccard_join.brute_force(high_quality)
    }
    items = [(row["item_id"], row["text"]) for row in read_rows(source, "benchmark")]
    contamination = test_decontamination.brute_force(deduplicated, items)
    assert set(dict(decontaminated)) == {
        doc_id for doc_id, _, hits, _ in contamination if not hits
    }
    assert (
        set(snapshots[0])
        > set(high_quality)
        > set(deduplicated)
        > set(decontaminated)
        > set(mixed)
        > set()
    )
    assert sharded == mixed


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_end_to_end_run_writes_shard_files(spark, tmp_path, rows):
    extra_columns = "lang", "source", "score", "doc"
    tables = {
        "documents": make_documents_df(spark, rows, *extra_columns),
        "labels": spark.createDataFrame(
            [(9004, 1), (None, None)], "doc_id bigint, quality int"
        ),
        "benchmark": spark.createDataFrame(
            [(None, None)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "shards"))
    written = Counter(collect_tuples(result, " ".join(["doc_id text", *extra_columns])))
    assert written <= Counter({(*row, *extra_columns) for row in rows})
    assert bool(written) == bool(rows) == any((tmp_path / "shards").glob("shard=*"))


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample_data, tmp_path, monkeypatch
):
    source = str(sample_data / "sf0.001")
    work_dir = str(tmp_path)
    stages = corpus_pipeline.STAGES

    def inject_failures(*failing_stages: str) -> None:
        def fail(spark, docs, source):
            return docs.filter("raise_error('the machine is gone') IS NULL")

        patched = [
            (name, fail if name in failing_stages else stage) for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched)

    expected = collect_tuples(corpus_pipeline.run(spark, source))
    inject_failures("decontamination")
    with pytest.raises(Exception, match="the machine is gone"):
        corpus_pipeline.run(spark, source, work=work_dir)
    inject_failures("quality_classifier", "near_duplicates")
    assert collect_tuples(corpus_pipeline.run(spark, source, work=work_dir)) == expected

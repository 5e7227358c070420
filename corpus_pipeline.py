"""Pipeline from raw documents to shuffled training shards: ``python corpus_pipeline.py run FOLDER``.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema. Edge
cases are handled as documented by each operator, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cratehouse import cli
from cratehouse.llm.decontamination import drop_contaminated
from cratehouse.llm.jaccard_join import drop_near_duplicates
from cratehouse.llm.mixing import filter_to_mixture
from cratehouse.llm.quality import drop_low_quality, is_held_out, train_classifier
from cratehouse.llm.runtime import corpus_job, read_table, load_or_compute_table
from cratehouse.llm.sharding import with_slots, write_shards
from cratehouse.session import scratch_location


@corpus_job
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the non-holdout labels and drop the documents it rejects."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(docs, train_classifier(docs, train_labels))


@corpus_job
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


@corpus_job
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@corpus_job
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across source, language and topic."""
    return filter_to_mixture(docs)


@corpus_job
def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write shuffled shards and return the documents with their ``shard`` and ``slot``."""
    sharded_docs = write_shards(docs, output or scratch_location(spark, "shards"))
    return with_slots(sharded_docs).drop("bucket", "place")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing shards to ``output`` or the shared scratch directory.

    Each filter stage is checkpointed under ``work``. To resume an interrupted run after its last
    completed stage, pass the same ``work`` and a new ``output``. Use a new ``work`` directory
    whenever the input changes.
    """
    work = work or scratch_location(spark, "stages")
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    for name, stage in filter_stages:
        docs = load_or_compute_table(
            spark, f"{work}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return write_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    cli.main(jobs={"run": run})

"""Streaming file source and exactly-once micro-batch writer."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cratehouse.session import changed_settings
from cratehouse.sources.schemas import TABLES
from cratehouse.sources.store import Draft, Snapshot, TableStore

# By default Spark ignores files a week older than the newest one, which could skip restored files.
UNLIMITED_FILE_AGE = "36500d"
APPENDS_PER_COMPACTION = 16


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    ``files_per_batch`` caps the micro-batch size, so a failure does not redo an entire backlog.
    If ``poll_seconds`` is set, the job runs until stopped; otherwise it exits once caught up.
    """

    files_per_batch: int = 10_000
    poll_seconds: float | None = None


AVAILABLE_NOW = TriggerConfig()


def read_inbox_stream(
    spark: SparkSession, inbox: str, name: str, pacing: TriggerConfig
) -> DataFrame:
    """Read a table's Parquet files in ``inbox`` as a stream, using its declared schema."""
    reader = spark.readStream.schema(TABLES[name].ddl)
    reader = reader.options(
        maxFilesPerTrigger=pacing.files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    # Use a glob so the path can be a directory, a single file or not exist yet.
    return reader.parquet(f"{inbox}/{{{name}.parquet}}")


def _compact_appends(before: Snapshot, draft: Draft, batches: int) -> None:
    """Apply tiered compaction to tables that gain a folder with each micro-batch.

    Every 16 appends are merged into one folder, every 16 of those are merged again, and so on. Both
    the folder count and the number of times each row is rewritten grow logarithmically.
    """
    appended_tables = [
        name
        for name, old_folders in before.folders.items()
        if len(draft.folders[name]) > len(old_folders)
    ]
    while batches % APPENDS_PER_COMPACTION == 0:
        for name in appended_tables:
            draft.compact(name, newest=APPENDS_PER_COMPACTION)
        batches //= APPENDS_PER_COMPACTION


def run_stream(
    stream: DataFrame,
    store: TableStore,
    job: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    pacing: TriggerConfig,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Apply each micro-batch to a draft of ``store`` and commit it exactly once.

    The batch id is committed together with its rows. If the job stops between that commit and
    Spark's checkpoint commit, Spark replays the batch, which is detected by its id and skipped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress.get(job, -1):
            # Stateful operators save their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.update() as draft:
            apply_batch(draft, batch)
            _compact_appends(store, draft, batches=batch_id + 1)
            draft.progress[job] = batch_id

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{job}")
        .foreachBatch(write_batch)
    )
    if pacing.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pacing.poll_seconds} seconds")
    # A streaming query captures the session settings when it starts.
    with changed_settings(stream.sparkSession, settings or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

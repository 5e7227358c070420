"""What the corpus operators need from Spark: settings, input, scratch tables and Python workers."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from importlib import resources
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, sha2, unhex

from cratehouse.llm.texts import TextBlock, iter_text_blocks
from cratehouse.session import job, scratch_location
from cratehouse.sources.filesystem import FileSystem

Batches = Iterator[pa.RecordBatch]

# Documents differ in length by orders of magnitude, so only a limit in bytes bounds a worker.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_SUCCESS_MARKER = "finished.txt"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def corpus_job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark an entry point: it fills in the settings that the session's owner has left open."""

    @job
    @wraps(function)
    def run(spark: SparkSession, *arguments, **options) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
            spark.conf.set(ARROW_BATCH_BYTES, "4m")
        return function(spark, *arguments, **options)

    return run


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    Like a checkpoint this outlives any executor, but Spark also knows its size and can prune it.
    """
    location = scratch_location(rows.sparkSession, label)
    rows.write.parquet(location, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def load_or_compute_table(
    spark: SparkSession, location: str, make: Callable[[], DataFrame]
) -> DataFrame:
    """The table that an earlier run finished under ``location``, or else the one ``make`` gives.

    Every attempt writes a folder of its own, so what a failed one left is never read.
    """
    files = FileSystem(spark, location)
    if not files.last_match(_SUCCESS_MARKER):
        attempt = f"attempt-{uuid.uuid4().hex}"
        make().write.parquet(f"{files.root}/{attempt}", compression="zstd")
        files.create(_SUCCESS_MARKER, attempt.encode())
    finished = files.read_text(f"{files.root}/{_SUCCESS_MARKER}")
    return spark.read.parquet(f"{files.root}/{finished}")


def unique_column_name(rows: DataFrame, wanted: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {name.lower() for name in rows.columns}
    while wanted in taken:
        wanted += "_"
    return wanted


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    return text_or_empty(text).cast("binary")


def content_hash(text: Column | str = "text") -> Column:
    """The SHA-256 of a text, as 32 bytes."""
    return unhex(sha2(text_or_empty(text), 256))


def make_arrow_udf(
    kernel: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that runs ``kernel`` on one Arrow array per argument."""
    ship_library(SparkSession.active())

    def run(*columns: pa.Array) -> pa.Array:
        return kernel(*columns)

    run.__name__ = kernel.__name__
    return arrow_udf(run, returns)


def apply_text_kernel(
    kernel: Callable[[TextBlock], pa.Array], returns: str, text: Column | str = "text"
) -> Column:
    """A column that ``kernel`` computes from the texts, one cache-sized block at a time."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(block) for block in iter_text_blocks(texts.to_pylist())]
        )

    run.__name__ = kernel.__name__
    return make_arrow_udf(run, returns)(text_bytes(text))


def map_batches(
    rows: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """``mapInArrow`` for a kernel that lives in this library."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(kernel, schema)


def ship_library(spark: SparkSession) -> None:
    """Send this library's modules to the Python workers, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as modules:
        folders = [("cratehouse", resources.files("cratehouse"))]
        for path, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    modules.writestr(f"{path}/{entry.name}", entry.read_bytes())
    folder, _, name = f"{scratch_location(spark, 'library')}.zip".rpartition("/")
    FileSystem(spark, folder).create(name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")
    _shipped_contexts.add(spark.sparkContext)

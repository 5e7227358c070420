"""Session settings, shared scratch space and concurrent submission of Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, wraps
from typing import Generic, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
T = TypeVar("T")

# By default, AQE skips skew join optimization if it would add a shuffle. When a best-selling
# product accounts for a third of all order lines, the extra shuffle costs less than the skew.
FORCE_OPTIMIZE_SKEWED_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_SETTINGS = {
    FORCE_OPTIMIZE_SKEWED_JOIN: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # A refresh plans dozens of queries; these three settings reduce per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("cratehouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization unless the setting is already explicitly configured."""
    if spark.conf.get(FORCE_OPTIMIZE_SKEWED_JOIN, None) is None:
        spark.conf.set(FORCE_OPTIMIZE_SKEWED_JOIN, "true")


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job entry point to enable skew join optimization before it runs.

    Only entry points modify session settings; operators and readers do not.
    """

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        enable_skew_join_optimization(spark)
        return function(spark, *args, **kwargs)

    return wrapper


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        if not active_dir or urlparse(configured_dir).path not in active_dir:
            sc.setCheckpointDir(configured_dir)
    elif not active_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cratehouse-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for use when no output path is given."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_in_parallel(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


class BackgroundSteps(Generic[K, T]):
    """Context manager that runs named steps concurrently in a thread pool.

    Indexing by name blocks until that step's result is ready. A step may wait on steps listed
    before it. On exit, waits for all steps to finish and then raises the first failure, if any.
    """

    def __init__(self, spark: SparkSession, steps: Mapping[K, Callable[[], T]]):
        self._steps = {
            name: inheritable_thread_target(spark)(step) for name, step in steps.items()
        }
        self._pool = ThreadPoolExecutor(max_workers=len(steps) or 1)
        self._futures: dict[K, Future[T]] = {}

    def __enter__(self) -> "Background[K, T]":
        for name, step in self._steps.items():
            self._futures[name] = self._pool.submit(step)
        return self

    def __getitem__(self, name: K) -> T:
        return self._futures[name].result()

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown()
        if exc_value is None:
            for future in self._futures.values():
                future.result()


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so short Spark jobs use cores left idle by long ones."""
    indexed_steps = dict(enumerate(steps))
    with BackgroundSteps(spark, indexed_steps) as results:
        return [results[index] for index in indexed_steps]

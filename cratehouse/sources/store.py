"""Versioned Parquet storage with atomic multi-table commits.

A location is either a plain export with one ``<table>.parquet`` per table, or a store written by
this library. Every write to a store goes to a new directory, and a small JSON manifest lists the
directories that make up each table::

    warehouse/_versions/0000000002.json
    warehouse/dw_dim_shop/load=0000000002-5f1c09aa/part-...parquet

Readers use the latest manifest, so they never see partial writes, and a failed job leaves the
previous version intact. Files are never overwritten or deleted.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cratehouse.session import run_in_parallel, scratch_location
from cratehouse.sources.filesystem import FileSystem
from cratehouse.sources.schemas import INPUT_TABLES, MONTH_PARTITION, TABLES, TIME


class Tables(Protocol):
    """Protocol for looking up DataFrames by table name, satisfied by a store, draft or dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class SchemaMismatchError(ValueError):
    """Raised when an input table or column is missing, or a column has the wrong type."""


class Snapshot:
    """Read-only access to a set of tables using their declared schemas.

    Output tables read as empty until first written; a missing input table raises an error.
    """

    def __init__(self, spark: SparkSession, folders: dict[str, list[str]]):
        self.spark = spark
        self.folders = folders

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    def __getitem__(self, name: str) -> DataFrame:
        if name in self:
            return self._scan(name, self.folders[name])
        if name in INPUT_TABLES:
            raise SchemaMismatchError(f"table {name} is missing")
        return TABLES[name].empty(self.spark)

    def verified(self, name: str) -> DataFrame:
        """Read an input table and validate its schema.

        An unvalidated read silently fills missing columns with nulls.
        """
        df = self[name]
        actual_types = dict(self.spark.read.parquet(*self.folders[name]).dtypes)
        for column, expected in TABLES[name].columns.items():
            actual = actual_types.get(column, "missing")
            if actual != expected and (actual, expected) != ("timestamp", TIME):
                raise SchemaMismatchError(
                    f"{name}.{column} should be {expected} but is {actual}"
                )
        return df

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        table = TABLES[name]
        reader = self.spark.read.schema(table.ddl)
        if not table.is_monthly:
            return reader.parquet(*paths)
        reader = reader.option("basePath", posixpath.dirname(paths[0]))
        return reader.parquet(*paths).drop("load")


class Draft(Snapshot):
    """The uncommitted next version of a store. Its writes are visible only through this draft.

    Different tables may be written from different threads.
    """

    def __init__(self, store: "TableStore"):
        super().__init__(store.spark, dict(store.folders))
        self.root = store.root
        self.version = store.version + 1
        self.progress = dict(store.progress)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself.

        The data is not repartitioned: for a table partitioned by month, each task writes one file
        per month in its input.
        """
        self.folders[name] = [self._write(name, df)]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing files, and return the newly stored rows."""
        path = self._write(name, _repartition_by_month(name, df))
        self.folders[name] = [*self.folders.get(name, []), path]
        return self._scan(name, [path])

    def compact(self, name: str, newest: int | None = None) -> None:
        """Compact the last ``newest`` appends, or the whole table, into a single directory."""
        start = -newest if newest else 0
        retained_paths = self.folders[name][:start]
        paths_to_compact = self.folders[name][start:]
        df = _repartition_by_month(name, self._scan(name, paths_to_compact))
        self.folders[name] = [*retained_paths, self._write(name, df)]

    def replace_all(self, **tables: DataFrame) -> None:
        run_in_parallel(
            self.spark, (partial(self.replace, *table) for table in tables.items())
        )

    def append_all(self, **tables: DataFrame) -> None:
        run_in_parallel(
            self.spark, (partial(self.append, *table) for table in tables.items())
        )

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/load={self.version:010d}-{uuid.uuid4().hex[:8]}"

    def _write(self, name: str, df: DataFrame) -> str:
        table, path = TABLES[name], self.new_folder(name)
        df = table.conform(df)
        if table.is_monthly:
            # Sorting enables Parquet page skipping by date and clusters each order's lines.
            sorted_df = df.sortWithinPartitions(
                MONTH_PARTITION, "order_date_key", "ord_id"
            )
            writer = sorted_df.write.partitionBy(MONTH_PARTITION)
        else:
            writer = df.write
        writer.parquet(path, compression="zstd")
        return path


def _repartition_by_month(name: str, df: DataFrame) -> DataFrame:
    """Rebalance a table partitioned by month to produce fewer, evenly sized files.

    Large months are split across several files.
    """
    table = TABLES[name]
    return (
        table.conform(df).hint("rebalance", MONTH_PARTITION) if table.is_monthly else df
    )


class TableStore(Snapshot):
    """The latest version of the tables at a location. Supports one writer at a time.

    ``initial`` maps table names to the directories to use if no version has been committed yet.
    ``progress`` tracks the last batch written by each stream and is committed with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        initial: dict[str, list[str]] | None = None,
    ):
        self._files = FileSystem(spark, location)
        self.root = self._files.root
        manifest = {"version": 0, "tables": initial or {}, "progress": {}}
        if manifest_path := self._files.last_match("_versions/*.json"):
            manifest = json.loads(self._files.read_text(manifest_path))
        super().__init__(spark, manifest["tables"])
        self.version: int = manifest["version"]
        self.progress: dict[str, int] = manifest["progress"]

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft and commit it if the block exits without an exception.

        Raises ``FileExistsError`` if a concurrent writer has committed first.
        """
        draft = Draft(self)
        yield draft
        manifest = {
            "version": draft.version,
            "tables": draft.folders,
            "progress": draft.progress,
        }
        content = json.dumps(manifest, indent=1).encode()
        self._files.create(f"_versions/{draft.version:010d}.json", content)
        self.version, self.folders, self.progress = (
            draft.version,
            draft.folders,
            draft.progress,
        )

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest version, for retention cleanup.

        Call this only when no job is writing, as the result includes uncommitted directories.
        """
        referenced_paths = {path for paths in self.folders.values() for path in paths}
        return [
            path
            for path in self._files.matches("*/load=*")
            if path not in referenced_paths
        ]


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Open a plain export or a store for reading."""
    root = FileSystem(spark, location).root
    export_paths = {name: [f"{root}/{name}.parquet"] for name in INPUT_TABLES}
    return TableStore(spark, location, initial=export_paths)


def open_store(spark: SparkSession, location: str | None) -> TableStore:
    """Open the store at ``location``, or a scratch store if none is given. New stores are empty."""
    return TableStore(spark, location or scratch_location(spark, "store"))


def open_working_copy(
    spark: SparkSession, source: str, location: str | None
) -> TableStore:
    """Open a writable shallow clone of ``source``, leaving the source files unmodified.

    A new working copy references the source files without copying them, and only appended or
    rewritten data is stored at ``location``. An existing copy resumes from its latest version.
    """
    source_paths = open_tables(spark, source).folders
    initial = {
        name: paths
        for name, paths in source_paths.items()
        if not TABLES[name].is_monthly
    }
    return TableStore(spark, location or scratch_location(spark, "tables"), initial)

"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

import cratehouse
from cratehouse.cli import JOBS
from cratehouse.plans import half_year_close
from cratehouse.sources.schemas import INPUT_TABLES, TABLES

SQL_FILES = {
    path.stem: path for path in sorted(Path(cratehouse.__file__).parent.rglob("*.sql"))
}
# Every job as a (spark, source) callable, bound to the dates that its reference SQL assumes.
CLOSING_JOBS = {name: getattr(half_year_close, name, job) for name, job in JOBS.items()}

# Disable partition coalescing and broadcast joins so that tiny tables shuffle like large ones.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_TIMES = {
    "created_at": "2026-01-15T10:30:00",
    "updated_at": "2026-01-15T10:30:00",
    "received_at": "2026-07-01T09:00:00.750",
}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows, using the named table's schema.

    Timestamps and decimals may be strings. Omitted columns are null unless they have a
    default in ``_DEFAULT_TIMES``.
    """
    columns = {}
    for column, sql_type in TABLES[table_name].columns.items():
        values = [row.get(column, _DEFAULT_TIMES.get(column)) for row in rows]
        if sql_type.startswith("decimal"):
            arrow_type = pa.decimal128(
                *map(int, sql_type[len("decimal(") : -1].split(","))
            )
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        else:
            arrow_type = _ARROW_TYPES[sql_type]
        if sql_type == "timestamp_ntz":
            values = [value and datetime.fromisoformat(str(value)) for value in values]
        columns[column] = pa.array(values, arrow_type)
    return pa.table(columns)


def write_export(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet files; tables not provided are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def as_tuples(table_name: str, rows: list[dict]) -> list[tuple]:
    """Convert row dicts to the tuples that ``collect_tuples`` returns for the stored table."""
    return sort_rows(
        tuple(row.values()) for row in arrow_table(table_name, rows).to_pylist()
    )


def read_rows(export: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{export}/{table_name}.parquet").to_pylist()


def connect_duckdb(
    export: str | Path, **results: DataFrame
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the export's tables and any results registered by name."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{export}/{name}.parquet").create_view(name)
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def collect_tuples(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated columns (default: all) as tuples, sorted with nulls first."""
    return sort_rows(tuple(row) for row in df.select(*columns.split()).collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert len(actual) == len(expected)
    for got, want in zip(sort_rows(actual), sort_rows(expected)):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"


def assert_matches_sql(result: DataFrame, job: str, export: str | Path) -> None:
    """Assert that a job's result matches its reference SQL, run in DuckDB on the same export."""
    expected = connect_duckdb(export).sql(SQL_FILES[job].read_text(encoding="utf-8"))
    assert result.columns == expected.columns
    assert_same_rows(collect_tuples(result), expected.fetchall())

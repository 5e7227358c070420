"""Unions, row counts and duplicate key checks."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    shiftright,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each input's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def aggregate_into_rows(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Compute all structs of aggregates in a single scan and return one row per struct."""
    return df.agg(array(*structs).alias("results")).select(inline("results"))


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys as pipe-delimited ``key_text``, with row counts in ``copies``."""
    counts = df.groupBy(*key_cols).agg(count("*").alias("copies"))
    return counts.filter("copies > 1").select(
        concat_ws("|", *key_cols).alias("key_text"), "copies"
    )


def has_duplicate_key(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Check whether any key is duplicated. The last key column must be an integer.

    Each bucket of 64 consecutive values is shuffled as one bitmask, so an order's lines take a
    single row. A bucket contains a duplicate if and only if it has more rows than set bits.
    """
    *prefix_cols, last_col = key_cols
    mask = bit_or(expr(f"shiftleft(1L, int({last_col} & 63))"))
    # Nulls in the last column form their own bucket, which counts as one distinct key.
    duplicate_count = count("*") - coalesce(bit_count(mask), lit(1))
    buckets = df.groupBy(*prefix_cols, shiftright(last_col, 6)).agg(
        duplicate_count.alias("surplus")
    )
    return buckets.filter("surplus > 0").count() > 0

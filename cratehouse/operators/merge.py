"""Upserts into SCD Type 1 dimensions, which keep no history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from cratehouse.operators.ranking import number_rows


def max_surrogate_key(dimension: DataFrame, surrogate_key: str) -> int:
    return dimension.agg(F.max(surrogate_key)).first()[0] or 0


def merge_dimension(
    dimension: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    surrogate_key: str,
    version_col: str | None = None,
    max_key: int | None = None,
) -> DataFrame:
    """Return the dimension after upserting ``incoming``, which must be unique by natural key.

    Matched rows keep their surrogate key and take all incoming values, including nulls. New rows
    get keys after the current maximum, in natural key order, so a rerun assigns the same keys. Rows
    are never deleted.

    If ``version_col`` is given, it must increase with every change, and stale updates are ignored.
    If ``dimension`` is a subset of the table, pass the full table's highest key as ``max_key``.
    """
    if max_key is None:
        max_key = max_surrogate_key(dimension, surrogate_key)
    attributes = [
        name for name in dimension.columns if name not in (natural_key, surrogate_key)
    ]
    new_rows = incoming.select(natural_key, *attributes).join(
        dimension, natural_key, "left_anti"
    )
    inserts = number_rows(new_rows, surrogate_key, [natural_key], after=max_key)

    updates = incoming.select(natural_key, struct(*attributes).alias("_offered"))
    should_update = isnotnull("_offered")
    if version_col:
        should_update &= isnull(version_col) | (
            col(f"_offered.{version_col}") > col(version_col)
        )
    values = when(should_update, col("_offered")).otherwise(struct(*attributes))
    existing_rows = dimension.join(updates, natural_key, "left").withColumn(
        "_values", values
    )
    existing_rows = existing_rows.select(surrogate_key, natural_key, "_values.*")
    return existing_rows.unionByName(inserts)

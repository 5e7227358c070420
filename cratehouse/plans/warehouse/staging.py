"""Stage unmodified copies of the source tables as stable input for a warehouse refresh."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cratehouse.operators.sets import aggregate_into_rows, union_with_label
from cratehouse.session import run_in_parallel, job
from cratehouse.sources.schemas import STAGING_TABLE_NAMES
from cratehouse.sources.store import Draft, Snapshot, open_store, open_tables


def staging_steps(draft: Draft, source: Snapshot) -> dict[str, Callable[[], DataFrame]]:
    """Map each mutable source table to a step that stages it in the draft and returns the copy."""

    def stage_table(name: str) -> DataFrame:
        draft.replace(STAGING_TABLE_NAMES[name], source.verified(name))
        return draft[STAGING_TABLE_NAMES[name]]

    return {name: partial(stage_table, name) for name in STAGING_TABLE_NAMES}


def null_profile(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` for every column in a single scan."""
    profile_exprs = (
        f"struct('{name}' AS column_name, count(*) AS row_count,"
        f" count_if({name} IS NULL) AS null_count)"
        for name in df.columns
    )
    return aggregate_into_rows(df, map(expr, profile_exprs))


@job
def stage_snapshot(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the six staging tables and profile their contents.

    No table is replaced if a source column is missing or has the wrong type. Returns row and null
    counts for every staged column, computed from the stored copy, so that an all-null column can
    be detected before it reaches a report.
    """
    store = open_store(spark, warehouse)
    with store.update() as draft:
        run_in_parallel(
            spark, staging_steps(draft, open_tables(spark, source)).values()
        )
    profiles = {
        name: null_profile(store[name]) for name in STAGING_TABLE_NAMES.values()
    }
    return union_with_label("table_name", profiles)

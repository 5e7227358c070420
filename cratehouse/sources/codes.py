"""Helpers for the six code lists stored in the ``lookup_code`` table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratehouse.operators.sets import union_with_label
from cratehouse.session import job
from cratehouse.sources.schemas import CODE_TABLES, SOURCE_TABLES
from cratehouse.sources.store import Snapshot, open_working_copy

# Code kind -> foreign key column that references it in other tables.
CODE_COLUMNS = {kind: table.key[0] for kind, table in CODE_TABLES.items()}

SELLER_TYPE_ID = 3
CANCELLED_PAY_STAT_ID = 3


def get_codes(lookup_df: DataFrame, kind: str) -> DataFrame:
    """Return the codes of one kind, with ``code_id`` copied to that kind's foreign key column."""
    codes_df = lookup_df.filter(col("kind") == kind)
    return codes_df.withColumn(CODE_COLUMNS[kind], col("code_id"))


def get_code_names(lookup_df: DataFrame, kind: str, name_col: str) -> DataFrame:
    """Return the IDs and names for one code kind, with ``name`` aliased to ``name_col``."""
    return get_codes(lookup_df, kind).select(
        CODE_COLUMNS[kind], col("name").alias(name_col)
    )


def merge_code_tables(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Load the six code tables with ``read_table`` and union them into ``lookup_code``."""
    code_dfs = {
        kind: read_table(kind).withColumnRenamed(key, "code_id")
        for kind, key in CODE_COLUMNS.items()
    }
    return SOURCE_TABLES["lookup_code"].conform(union_with_label("kind", code_dfs))


@job
def extract_codes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Combine an export's six code tables into the ``lookup_code`` table used by other jobs.

    Values are copied unchanged. A missing table or column fails the job before anything is written.
    Existing codes at ``output`` are replaced; a new ``output`` also exposes the other tables of
    ``source``, so it is ready for a refresh. Returns the stored codes.
    """
    code_tables = Snapshot(
        spark, {kind: [f"{source}/{kind}.parquet"] for kind in CODE_TABLES}
    )
    store = open_working_copy(spark, source, output)
    with store.update() as draft:
        draft.replace("lookup_code", merge_code_tables(code_tables.verified))
    return store["lookup_code"]

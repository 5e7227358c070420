"""Export DataFrames as JSON Lines for dashboard tools."""

from pyspark.sql import DataFrame

from cratehouse.session import materialize, scratch_location


def export_json(df: DataFrame, output: str | None) -> DataFrame:
    """Write ``df`` as JSON Lines to a new directory and return the materialized DataFrame.

    Keys are uppercased, null fields are included and dates are formatted as ``yyyy-MM-dd``. Sort
    order is preserved when the files are read in filename order.
    """
    materialized_df = materialize(df)
    materialized_df.toDF(*(name.upper() for name in df.columns)).write.json(
        output or scratch_location(df.sparkSession, "export"),
        mode="errorifexists",
        ignoreNullFields=False,
        dateFormat="yyyy-MM-dd",
    )
    return materialized_df

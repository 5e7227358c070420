from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cratehouse.sources.codes import extract_codes
from cratehouse.sources.schemas import CODE_TABLES
from cratehouse.sources.store import SchemaMismatchError, open_tables
from tests.markets import make_clean_market
from tests.support import arrow_table, as_tuples, records, collect_tuples


def write_codes(
    directory: str | Path, kinds=tuple(CODE_TABLES), **tables: list[dict]
) -> str:
    for kind in kinds:
        pq.write_table(
            arrow_table(kind, tables.get(kind, [])), f"{directory}/{kind}.parquet"
        )
    return str(directory)


def test_extract_unions_codes_unchanged_and_overwrites_previous_codes(
    spark, export, tmp_path
):
    output = str(tmp_path)
    start_date = "2026-01-01T00:00:00.000001"
    previous_source = write_codes(
        export(**make_clean_market()), usr_type=[{"usr_type_id": 9}]
    )
    extract_codes(spark, previous_source, output)
    source = write_codes(
        export(),
        category=records("cat_id name", (1, " greens "), (2, "")),
        prd_type=records("prd_type_id name cat_id", (1, None, 2)),
        period=records("period_id name start_date", (1, "Winter", start_date)),
    )
    expected = records(
        "kind code_id name cat_id start_date",
        ("category", 1, " greens ", None, None),
        ("category", 2, "", None, None),
        ("prd_type", 1, None, 2, None),
        ("period", 1, "Winter", None, start_date),
    )
    assert collect_tuples(extract_codes(spark, source, output)) == as_tuples(
        "lookup_code", expected
    )
    output_tables = open_tables(spark, output)
    assert (
        output_tables.verified("lookup_code").count() == 4
        and output_tables.verified("shop").count() == 1
    )


def test_extract_fails_on_missing_table_or_column(spark, tmp_path):
    source = write_codes(tmp_path, CODE_TABLES.keys() - {"period"})
    with pytest.raises(AnalysisException, match="period.parquet"):
        extract_codes(spark, source)
    pq.write_table(
        arrow_table("period", []).drop_columns("end_date"), tmp_path / "period.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="period.end_date"):
        extract_codes(spark, source)

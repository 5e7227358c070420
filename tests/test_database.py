"""Tests for the JDBC extract, using Spark's embedded Derby database, which opens no port."""

import json

import pytest

from cratehouse.cli import main
from cratehouse.sources.schemas import SOURCE_TABLES
from cratehouse.sources.store import open_tables
from tests.support import collect_tuples

URL = "jdbc:derby:memory:orders;create=true"
RELATIONS = {"ord_hdr": "orders"}


@pytest.fixture(scope="module")
def originals(spark, messy):
    tables = open_tables(spark, messy)
    for name in SOURCE_TABLES:
        df = tables[name]
        df.toDF(*map(str.upper, df.columns)).write.jdbc(URL, RELATIONS.get(name, name))
    return tables


def test_cli_reads_connection_config_from_file(spark, originals, tmp_path):
    config_path = tmp_path / "database.json"
    output = str(tmp_path / "tables")
    config_path.write_text(json.dumps({"url": URL, "relations": RELATIONS}))
    main(["extract_tables", str(config_path), "--output", output])
    assert collect_tuples(open_tables(spark, output)["ord_hdr"]) == collect_tuples(
        originals["ord_hdr"]
    )

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import cratehouse
from cratehouse.cli import build_parser
from cratehouse.llm.__main__ import JOBS


def test_parses_options_into_job_arguments():
    parsed = build_parser(JOBS).parse_args(
        ["shuffled_shards", "corpus", "--shards", "3"]
    )
    assert vars(parsed) == {"job": "shuffled_shards", "source": "corpus", "shards": 3}


def test_job_runs_without_library_installed_on_workers(sample_data, tmp_path):
    root = Path(cratehouse.__file__).parents[1]
    source = sample_data / "sf0.001"
    bootstrap = (
        f"import runpy, sys; sys.path.insert(0, {str(root)!r});"
        "runpy.run_module('cratehouse.llm', run_name='__main__')"
    )
    command = [
        sys.executable,
        "-c",
        bootstrap,
        "changed_paragraphs",
        source,
        source,
        "--save",
        "saved",
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
    assert pq.read_table(tmp_path / "saved")["likeness"].to_pylist() == [1] * 200

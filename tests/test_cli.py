from datetime import date

import pytest

from cratehouse.cli import JOBS, build_parser, main
from cratehouse.plans.upkeep.ids import IdRange
from cratehouse.streaming.runner import TriggerConfig
from tests.markets import make_clean_market
from tests.support import collect_tuples


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("receipts", {}),
        ("purge_orders --cutoff none", {"cutoff": None}),
        (
            "sales_daily --as-of 2026-02-01 --days all",
            {"as_of": date(2026, 2, 1), "days": "all"},
        ),
        ("provision_shops --names A,B", {"names": ["A", "B"]}),
        (
            "orders_by_key --selections a=7,b=1..9,c=3..",
            {"selections": {"a": IdRange(7, 7), "b": IdRange(1, 9), "c": IdRange(3)}},
        ),
        (
            "sales_daily_stream --poll-seconds 5 --files-per-batch 2",
            {"pacing": TriggerConfig(2, 5)},
        ),
    ],
)
def test_options_are_parsed_into_job_arguments(command, options):
    job, *flags = command.split()
    parsed = vars(build_parser().parse_args([job, "tables", *flags]))
    assert parsed == {"job": job, "source": "tables", **options}


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for job in JOBS:
        assert job in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([job, "--help"])
        assert JOBS[job].__doc__.splitlines()[0] in capsys.readouterr().out


def test_save_option_writes_result_as_parquet(spark, export, tmp_path):
    save_path = str(tmp_path / "saved")
    main(
        [
            "first_sellers",
            export(**make_clean_market()),
            "--count",
            "1",
            "--save",
            save_path,
        ]
    )
    assert collect_tuples(spark.read.parquet(save_path)) == [(1, 3, "user3")]


@pytest.mark.parametrize(
    ("job", "flag"), [("purge_orders", "cutoff"), ("guarded_deletes", "deletes")]
)
def test_delete_jobs_require_explicit_criteria(capsys, job, flag):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "tables"])
    assert f"required: --{flag}" in capsys.readouterr().err

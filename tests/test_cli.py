"""Test the command-line interface."""

import inspect
from datetime import UTC, date, datetime
from glob import glob

import pytest

from coursekeep import cli
from coursekeep.jobs import discover_jobs
from tests.comparing import values
from tests.inputs import feed, make_lock, run, write_tables


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master, _options: spark)
    return lambda *argv: cli.main(argv)


def test_job_parameters_become_typed_options():
    argv = "daily_ingestion in --lake out --vendors a b --dates 2026-03-12".split()
    args = cli.build_parser().parse_args(argv)
    assert (args.vendors, args.dates) == (["a", "b"], [date(2026, 3, 12)])
    assert cli.build_parser().parse_args(argv[:4]).dates is None


def test_now_option_defaults_to_current_time():
    before = datetime.now(UTC)
    assert (
        cli.build_parser().parse_args(["vendor_api_fetch", "in", "--lake", "out"]).now
        >= before
    )


def test_parameter_without_default_is_required():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["enrollment_completion_model", "in", "--lake", "out"]
        )


def test_no_job_has_a_default_for_now():
    now_params = [
        inspect.signature(job).parameters.get("now") for job in discover_jobs().values()
    ]
    assert {param.default for param in now_params if param} == {inspect.Parameter.empty}


def test_job_writes_output_and_updates_lake(
    spark, main, input_dir, lake_dir, tmp_path, capsys
):
    locks = [make_lock("lms", "r", "2026-03-01T00:00:00Z")]
    write_tables(
        input_dir,
        feeds=[feed("lms")],
        runs=[run("r", status="running")],
        vendor_locks=locks,
    )
    sweep_args = ("stale_lock_sweep", input_dir, "--lake", lake_dir)

    main(
        *sweep_args,
        "--now",
        "2026-03-01T07:30+07:00",
        "--out",
        str(tmp_path / "result"),
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "stale") == [False]

    main(*sweep_args)
    capsys.readouterr()
    main("show", lake_dir, "runs")
    assert "Stale vendor lock was reclaimed" in capsys.readouterr().out
    main("folders", lake_dir)
    main("unused", lake_dir)
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(
        glob(f"{lake_dir}/*/batch=*")
    )

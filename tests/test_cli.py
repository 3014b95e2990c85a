"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from quarterhouse import cli
from tests.inputs import full_year_observations, series
from tests.support import rows_of


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test's Spark session and returns its stdout."""

    def fake_create_session(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
        return spark

    def run(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "create_session", fake_create_session)
    return run


def test_list_shows_every_job_with_description(command):
    assert re.findall(r"^  (\w+) +\w", command("list"), re.MULTILINE) == list(
        cli.get_all_jobs()
    )


def test_readme_mentions_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.get_all_jobs() if f"`{name}`" not in readme] == []


def test_describe_shows_job_parameters(command):
    assert "--param years=[2021,2022]" in command("describe", "year_backfill")


def test_run_accepts_parameters_and_writes_output(command, spark, inputs, tmp_path):
    inputs.add(
        raw_observations=full_year_observations("A", 2000, [1, 1, 2, 4]),
        raw_series=[series("A", duration_code="3")],
    )
    command(
        "run",
        "index_rebase",
        inputs.path,
        "--param",
        "base_year=2000",
        "--output",
        f"{tmp_path}/result",
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/result"), "rebased") == [
        (50.0,),
        (50.0,),
        (100.0,),
        (200.0,),
    ]


def test_superseded_lists_overwritten_table_directories(command, inputs, tmp_path):
    conf_args = "--conf", f"spark.quarterhouse.warehouseRoot={tmp_path}/tables"
    for _ in range(2):
        command("run", "silver_series", inputs.path, *conf_args)
    (superseded_dir,) = command("superseded", *conf_args).splitlines()
    assert re.fullmatch(
        rf"{tmp_path}/tables/\w+/silver_series/00000001-.*", superseded_dir
    )


def test_superseded_lists_overwritten_state_directories(command, inputs, tmp_path):
    for year in (2000, 2001):
        command(
            "run",
            "stream_rule_failure_windows",
            inputs.add(raw_observations=full_year_observations("A", year, [1])),
        )
    (superseded_dir,) = command("superseded").splitlines()
    assert superseded_dir.startswith(
        f"{tmp_path}/state/stream_rule_failure_windows/audit_failure_windows/00000001-"
    )


def test_run_rejects_unknown_jobs_and_parameters(command):
    with pytest.raises(SystemExit):
        command("run", "no_such_job", "anywhere")
    with pytest.raises(SystemExit, match="no parameter base"):
        command("run", "index_rebase", "anywhere", "--param", "base=first")

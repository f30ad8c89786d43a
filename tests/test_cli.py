"""Tests for the CLI and its config files."""

import json
from pathlib import Path

import pytest

from gaugeline import cli

EXAMPLE_CONFIG_PATHS = sorted((Path(__file__).parent.parent / "config").glob("*.json"))
INGEST_CONFIG = {"source": {"path": "in"}, "table": "out", "checkpoint": "progress"}


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(settings):
        (tmp_path / "job.json").write_text(json.dumps(settings))
        return str(tmp_path / "job.json")

    return write_settings


@pytest.mark.parametrize("example", EXAMPLE_CONFIG_PATHS, ids=lambda path: path.name)
def test_example_config_is_valid_for_its_job(example):
    _, settings_class = cli.JOBS[example.name.split(".")[0]]
    assert isinstance(settings_class.from_file(example), settings_class)


def test_missing_config_is_reported_without_starting_spark(
    tmp_path, monkeypatch, capsys
):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(["rollup", str(tmp_path / "absent.json")])
    assert "absent.json" in capsys.readouterr().err


def test_jobs_run_from_the_command_line(
    spark, small_dir, tmp_path, settings_file, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name, conf: spark)
    rollups_source = {"path": f"{small_dir}/stored_rollups.parquet"}
    cli.main(
        [
            "fetch",
            settings_file({"rollups": rollups_source, "exports": str(tmp_path)}),
            "Year",
        ]
    )
    (export_file,) = tmp_path.glob("request-Year/*/*.txt")
    assert {
        json.loads(line)["BATCH"].lower()
        for line in export_file.read_text().splitlines()
    } == {"year"}

    query_settings = {
        "query": "series.daily_trend",
        "dataset": small_dir,
        "table": f"{tmp_path}/trend",
    }
    cli.main(["query", settings_file(query_settings | {"verbose": True})])
    assert "week_mean" in capsys.readouterr().out

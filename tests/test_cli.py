"""Tests for the CLI, using the shared test Spark session."""

import json
from pathlib import Path

import pandas as pd
import pytest

from lapledger import cli
from lapledger.catalog import JOBS, get_job_summary


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return cli.main


def test_help_includes_every_job_summary():
    text = cli.build_parser().format_help()
    assert all(
        name in text
        and get_job_summary(job) in text
        and get_job_summary(job).endswith(".")
        for name, job in JOBS.items()
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_results_are_printed_or_saved(main, small_dir, tmp_path, capsys):
    main(["retirement_reasons", small_dir])
    assert "result_count" in capsys.readouterr().out
    main(
        [
            "latest_champions",
            small_dir,
            "--count",
            "2",
            "--result-dir",
            str(tmp_path / "latest"),
        ]
    )
    assert set(pd.read_parquet(tmp_path / "latest").recency) == {1, 2}


def test_invalid_input_exits_with_error_message_instead_of_traceback(
    main, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="1"):
        main(["driver_tables_run", str(tmp_path)])
    assert "table results is missing" in capsys.readouterr().err

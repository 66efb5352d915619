"""Tests for the corpus jobs' command-line interface."""

from pathlib import Path

import pytest

from lapledger import cli, llm
from lapledger.llm.__main__ import JOBS_BY_AREA


def test_readme_lists_every_job():
    readme = Path(llm.__file__).with_name("README.md").read_text()
    assert [
        name
        for jobs in JOBS_BY_AREA.values()
        for name in jobs
        if f"`{name}`" not in readme
    ] == []


def test_job_applies_options_and_writes_result(spark, small_dir, tmp_path):
    options = [
        "--recipe",
        '{"weights": {"src1": 1}}',
        "--result-dir",
        str(tmp_path / "plan"),
    ]
    cli.main(["source_mix", small_dir, *options], JOBS_BY_AREA)
    assert {
        row.source
        for row in spark.read.parquet(str(tmp_path / "plan"))
        .filter("taken > 0")
        .collect()
    } == {"src1"}


def test_missing_table_error_includes_table_name(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["page_main_texts", str(tmp_path)], JOBS_BY_AREA)
    assert "table pages is missing" in capsys.readouterr().err

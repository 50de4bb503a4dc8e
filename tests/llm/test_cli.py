"""Tests for the corpus operators' CLI."""

import pytest

from reelstrata.llm import cli
from reelstrata.llm.corpus import read_table


def test_command_writes_complete_result(spark, sample, tmp_path):
    output_path = str(tmp_path / "windows")
    cli.main(["chat_windows", "--tables", sample, "--output", output_path])
    (n_turns,) = spark.read.parquet(output_path).groupBy().sum("n_new").first()
    assert n_turns == read_table(spark, sample, "conversations").count()


def test_help_includes_command_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "document_licenses The licenses that each document states." in help_text

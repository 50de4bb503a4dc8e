"""Test CLI commands that need no existing warehouse. The rest are covered in `test_refresh`."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from reelstrata.cli import all_queries, main
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    at,
    run_duckdb,
    update,
    write_lines,
)


def test_list_prints_each_query_with_one_line_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
    assert all(
        description.endswith((".", "?")) for description in descriptions.values()
    )


def test_query_writes_result_but_does_not_overwrite_existing_output(
    spark, awkward, tmp_path
):
    output = str(tmp_path / "result")
    command = ["query", "rating_by_decade", "--tables", awkward, "--output", output]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert_same_rows(
        spark.read.parquet(output), run_duckdb(awkward, "rating_by_decade")
    )


def test_deliveries_reports_missing_files_and_columns(spark, tmp_path, capsys):
    write_lines(
        tmp_path / "delivery_id=4" / "title.crew.tsv.gz", ["tconst\twriters", "t1\tn1"]
    )
    main(["deliveries", "--landing", str(tmp_path)])
    stdout = capsys.readouterr().out
    assert stdout.count("|missing|") == 3
    assert "|directors" in stdout
    main(
        [
            "deliveries",
            "--landing",
            str(tmp_path),
            "--output",
            str(tmp_path / "checked"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "checked" / "manifest")).count() == 4


def test_follow_processes_available_feed_files(spark, tmp_path, capsys):
    inbox = tmp_path / "inbox" / "rating_updates"
    inbox.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("rating_updates", [update("a", 11, 1, at(0))]),
        inbox / "1.parquet",
    )
    main(
        [
            "follow",
            "ratings-ingest",
            "--inbox",
            str(inbox.parent),
            "--warehouse",
            str(tmp_path),
        ]
    )
    assert "bad_rating" in capsys.readouterr().out

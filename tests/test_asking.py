"""Test ad hoc queries against a persisted warehouse."""

from dataclasses import replace

import pytest

from reelstrata import DEFAULTS
from reelstrata.analysis import asking
from reelstrata.cli import main
from reelstrata.plans.queries import create_full_warehouse
from tests.helpers import (
    assert_same_rows,
    run_duckdb,
    collect_rows,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def built(spark, sample):
    return create_full_warehouse(spark, sample)


def test_compares_results_across_settings_and_preserves_query_order(built, sample):
    custom_settings = replace(DEFAULTS, prolific_films=2, listed_directors=25)
    rows = collect_sorted_rows(
        asking.compare_answers(built, {"usual": DEFAULTS, "longer": custom_settings})
    )

    def get_actual(settings_name, query_name):
        matching_rows = (
            row[2:] for row in rows if row[:2] == (settings_name, query_name)
        )
        return sorted(matching_rows, key=lambda row: row[1] or 0)

    def get_expected(query_name):
        return enumerate(collect_rows(run_duckdb(sample, query_name)), start=1)

    assert len({row[:2] for row in rows}) == 16
    assert len(get_actual("longer", "top_directors")) == 25
    assert get_actual("usual", "top_directors") == [
        (key, position, name, mean, stddev, n)
        for position, (key, name, n, mean, stddev) in get_expected("top_directors")
    ]
    for name in ("rating_by_genre", "rating_by_runtime_band", "rating_by_decade"):
        expected = [
            (str(key), position, None, mean, None, n)
            for position, (key, mean, n) in get_expected(name)
        ]
        assert get_actual("usual", name) == expected
    ((_, (correlation, n)),) = get_expected("votes_rating_corr")
    assert get_actual("usual", "votes_rating_corr") == [
        ("all", None, None, correlation, None, n)
    ]


def test_cli_writes_top_directors_with_names(spark, built, sample, tmp_path):
    warehouse_args = ["--warehouse", str(built.root), "--prefix", "asked_"]
    main(["query", "top_directors", *warehouse_args, "--output", str(tmp_path / "top")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "top")), run_duckdb(sample, "top_directors")
    )
    with pytest.raises(SystemExit, match="apply only to"):
        main(["query", "dq_completeness", *warehouse_args])

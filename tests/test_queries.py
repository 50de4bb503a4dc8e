"""Test queries against their reference SQL and on empty tables."""

import pytest

from reelstrata.cli import all_queries
from reelstrata.session import configured
from tests.helpers import (
    LARGE_SCALE_CONFIG,
    STATEMENTS,
    assert_same_rows,
    run_duckdb,
    collect_rows,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]

# Expected row counts for reports that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "silver_build": 5,
    "gold_build": 5,
    "quality_audit": 1,
    "dq_completeness": 5,
    "dq_iqr_outliers": 1,
    "dq_gold_checks": 8,
    "bronze_column_profile": 21,
    "rating_factors_report": 6,
    "warehouse_question": 8,
    "runtime_rating_corr": 1,
    "rating_by_known_runtime": 1,
    "director_cohorts": 2,
    "votes_rating_corr": 1,
    "film_quantiles_exact": 15,
    "votes_rating_rank_corr": 2,
    "factor_variance_explained": 5,
    "model_scorecard": 4,
    "cleaning_funnel": 6,
    "refresh_drift": 8,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample, name):
    assert_same_rows(QUERIES[name](spark, sample), run_duckdb(sample, name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_many_partitions_and_non_utc_time_zone(
    spark, awkward, name
):
    expected = run_duckdb(awkward, name)
    assert expected.num_rows > 0
    with configured(
        spark, LARGE_SCALE_CONFIG | {"spark.sql.session.timeZone": "America/St_Johns"}
    ):
        assert_same_rows(QUERIES[name](spark, awkward), expected)


@pytest.mark.parametrize(
    "name",
    [
        "rating_by_genre",
        "rating_by_genre_sql",
        "rating_by_runtime_band",
        "rating_by_decade",
        "top_directors",
    ],
)
def test_rankings_match_sql_row_order(spark, sample, name):
    assert collect_rows(QUERIES[name](spark, sample)) == collect_rows(
        run_duckdb(sample, name)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty, name):
    assert len(QUERIES[name](spark, empty).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )

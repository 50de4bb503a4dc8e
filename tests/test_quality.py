"""Test data quality checks with no exact SQL equivalent, and the handling of invalid data."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from reelstrata import DEFAULTS
from reelstrata.plans import silver
from reelstrata.quality import bronze_checks, queries
from reelstrata.quality.audit import audit
from reelstrata.quality.gold_checks import check_star_schema, find_duplicate_films
from reelstrata.quality.quarantine import ReconciliationError, quarantine
from reelstrata.sources.dumps import DUMPS
from reelstrata.sources.tables import TableFolder
from tests.helpers import run_duckdb, make_df, collect_rows, collect_sorted_rows, title


def test_iqr_fences_use_approximate_quartiles_and_outlier_count_is_exact(spark, folder):
    votes = run_duckdb(folder, "typed_ratings")["num_votes"].drop_null().to_numpy()
    n_values, q1, q3, lower, upper, n_outliers = queries.dq_iqr_outliers(
        spark, folder
    ).first()
    p24, p26, p74, p76 = np.percentile(votes, [24, 26, 74, 76], method="inverted_cdf")
    assert p24 <= q1 <= p26 and p74 <= q3 <= p76
    assert q1 in votes and q3 in votes
    assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert (n_values, n_outliers) == (
        len(votes),
        ((votes < lower) | (votes > upper)).sum(),
    )


def test_audit_counts_raw_rows(spark, folder):
    films, ratings = (
        run_duckdb(folder, name).to_pandas()
        for name in ("typed_titles", "typed_ratings")
    )
    missing = {
        row[0]: row[-1] for row in collect_rows(run_duckdb(folder, "dq_completeness"))
    }
    result = queries.quality_audit(spark, folder).first()
    iqr_margin = 1.5 * (result.votes_q3 - result.votes_q1)

    def count_out_of_range(values, low, high):
        return ((values < low) | (values > high)).sum()

    assert tuple(result) == (
        len(films),
        missing["startYear"],
        missing["runtimeMinutes"],
        missing["genres"],
        (films.copy_no == 2).sum(),
        count_out_of_range(films.year, 1874, 2027),
        count_out_of_range(films.runtime, 1, 800),
        (ratings.copy_no == 2).sum(),
        count_out_of_range(ratings.average_rating, 0, 10),
        pytest.approx(ratings.num_votes.quantile(0.25), rel=0.05),
        pytest.approx(ratings.num_votes.quantile(0.75), rel=0.05),
        count_out_of_range(
            ratings.num_votes,
            result.votes_q1 - iqr_margin,
            result.votes_q3 + iqr_margin,
        ),
        0,
        0,
        0,
    )


def test_every_check_reports_violations_in_invalid_star_schema(spark, empty):
    invalid_tables = {
        "dim_movie": (
            "tconst string, start_year int",
            [("a", 1800)] * 3 + [("b", None)],
        ),
        "dim_director": ("nconst string", [("n",), ("n",), ("m",), ("m",)]),
        "fact_movie_ratings": (
            "tconst string, average_rating double",
            [("a", 11), ("x", 5)],
        ),
        "bridge_movie_genre": ("tconst string", [("a",), ("x",), ("x",)]),
        "bridge_movie_director": (
            "tconst string, nconst string",
            [("a", "y"), ("x", "n")],
        ),
    }
    gold = {
        name: make_df(spark, schema, rows)
        for name, (schema, rows) in invalid_tables.items()
    }
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(check_star_schema(gold))
    } == {
        "year_range": (4, 3),
        "movie_key": (4, 1),
        "director_key": (4, 2),
        "rating_range": (2, 1),
        "fact_movie": (2, 1),
        "genre_bridge_movie": (3, 2),
        "director_bridge_movie": (2, 1),
        "director_bridge_director": (2, 1),
    }
    assert audit(TableFolder(spark, empty), gold).first()[-3:] == (3, 1, 1)


def test_strict_mode_raises_on_malformed_numbers(spark, awkward):
    strict_settings = replace(DEFAULTS, strict_numbers=True)
    with pytest.raises(SparkRuntimeException, match="cannot read"):
        bronze_checks.find_invalid_numbers(
            TableFolder(spark, awkward), strict_settings
        ).collect()


def test_preview_returns_five_source_rows_per_dump(spark, folder):
    preview = collect_sorted_rows(queries.table_preview(spark, folder))
    for dump in DUMPS:
        rows = collect_rows(run_duckdb(folder, f"FROM {dump.table}"))
        source_counts = Counter("\t".join(value or "" for value in row) for row in rows)
        assert [
            row_number for table, row_number, _ in preview if table == dump.table
        ] == [1, 2, 3, 4, 5]
        assert (
            Counter(text for table, _, text in preview if table == dump.table)
            <= source_counts
        )


def test_duplicate_detection_ignores_case_and_extra_spaces_but_not_accents_or_years(
    spark,
):
    titles = [
        ("ÉTÉ  Noir", 2000),
        (" été noir ", 2000),
        ("ete noir", 2000),
        ("été noir", 2001),
    ]
    titles += [("été noir", 2000), ("  ", 2000), (" ", 2000)]
    rows = [(f"t{number}", *film) for number, film in enumerate(titles)]
    duplicates = find_duplicate_films(
        make_df(spark, "tconst string, primary_title string, start_year int", rows)
    )
    assert collect_sorted_rows(duplicates) == [
        (key, "été noir", 2000, "t0", 2) for key in ("t0", "t1")
    ]


def test_quarantine_preserves_raw_values_and_reconciles_row_counts(spark, warehouse):
    titles = [title("a", year=" 1700")] * 3 + [
        title("a"),
        title("b"),
        title("c", kind="short"),
    ]
    bronze = {
        "title_basics": make_df(spark, "title_basics", titles),
        "title_ratings": make_df(
            spark, "title_ratings", [("a", "7,5", "-1"), ("b", "7", "2k")]
        ),
    }
    cleaned = {
        "movies": silver.movies(bronze["title_basics"]),
        "ratings": silver.ratings(bronze["title_ratings"]),
    }
    quarantine(warehouse, bronze, cleaned)
    rejected_df = warehouse.table("quarantine", "rejected_rows")
    assert collect_sorted_rows(
        rejected_df.select("reason", "tconst", "startYear", "numVotes", "n_rows")
    ) == [
        ("bad_rating", "a", None, "-1", 1),
        ("bad_votes", "b", None, "2k", 1),
        ("bad_year", "a", " 1700", None, 1),
        ("duplicate", "a", " 1700", None, 2),
        ("duplicate", "a", "2000", None, 1),
    ]
    with pytest.raises(ReconciliationError, match="title_basics"):
        quarantine(warehouse, bronze, cleaned | {"movies": cleaned["movies"].limit(0)})

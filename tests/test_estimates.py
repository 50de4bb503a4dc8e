"""Test that sketch and bootstrap estimates stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from reelstrata.analysis import queries
from reelstrata.analysis.sketches import approx_busiest_titles
from reelstrata.session import configured
from tests.helpers import LARGE_SCALE_CONFIG, run_duckdb, collect_sorted_rows


def join_tables(folder, *names):
    joined_df, *other_dfs = (run_duckdb(folder, name).to_pandas() for name in names)
    for other_df in other_dfs:
        joined_df = joined_df.merge(other_df, on="tconst")
    return joined_df


def test_vote_quantiles_are_observed_values_within_one_percentile(spark, folder):
    films = join_tables(folder, "gold_fact_ratings", "silver_genre_bridge")
    result = collect_sorted_rows(queries.approx_vote_quantiles(spark, folder))
    assert len(result) == 4 * films.genre.nunique()
    for genre, pct, n_movies, estimate in result:
        votes = films.num_votes[films.genre == genre].to_numpy()
        low, high = np.percentile(votes, [pct - 1, pct + 1], method="inverted_cdf")
        assert n_movies == len(votes)
        assert estimate in votes and low <= estimate <= high


def test_approx_distinct_directors_are_within_tolerance_at_every_grain(spark, folder):
    films = join_tables(
        folder, "gold_dim_movie", "silver_genre_bridge", "silver_director_bridge"
    )
    memberships = {
        (group, film.nconst)
        for film in films.dropna(subset="decade").itertuples()
        for group in [
            ("genre_decade", film.genre, film.decade),
            ("genre", film.genre, None),
            ("decade", None, film.decade),
            ("all", None, None),
        ]
    }
    exact = Counter(group for group, _ in memberships)
    result = collect_sorted_rows(queries.approx_distinct_directors(spark, folder))
    estimates = {row[:3]: row[3] for row in result}
    assert estimates == pytest.approx(dict(exact), rel=0.03, abs=1)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # Title n (n < 500) has 2n + 1 rows, one hot key has a third of all rows, and the rest have one each.
    n_total, row_id = 1_200_000, col("id")
    title_id = (
        when(row_id < 250_000, floor(sqrt(row_id)))
        .when(row_id < 650_000, -1)
        .otherwise(row_id)
    )
    feed = (
        spark.range(n_total)
        .repartition(3)
        .select(title_id.cast("string").alias("tconst"))
    )
    exact = {str(n): 2 * n + 1 for n in range(500)} | {"-1": 400_000}
    with configured(spark, LARGE_SCALE_CONFIG):
        result = collect_sorted_rows(approx_busiest_titles(feed))
    assert {key for key, n in exact.items() if n >= 0.0002 * n_total} <= {
        row[0] for row in result
    }
    for key, estimate, total in result:
        assert total == n_total
        assert exact[key] >= 0.00015 * n_total
        assert abs(estimate - exact[key]) <= 0.000025 * n_total


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, folder
):
    films = join_tables(folder, "relevant_films", "silver_genre_bridge")
    result = collect_sorted_rows(queries.genre_rating_bootstrap(spark, folder))
    assert [(row[0], row[2], row[1]) for row in result] == collect_sorted_rows(
        run_duckdb(folder, "rating_by_genre")
    )
    for genre, _, _, low, high in result:
        ratings = films.average_rating[films.genre == genre]
        mean, std_error = ratings.mean(), ratings.sem()
        normal_interval = (mean - 1.96 * std_error, mean + 1.96 * std_error)
        assert (low, high) == pytest.approx(normal_interval, abs=std_error / 2)
    with configured(spark, LARGE_SCALE_CONFIG):
        assert (
            collect_sorted_rows(queries.genre_rating_bootstrap(spark, folder)) == result
        )

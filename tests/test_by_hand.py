"""Test queries against hand-computed results on small synthetic tables."""

from dataclasses import replace
from datetime import date

import pytest
from pytest import approx

from reelstrata import DEFAULTS
from reelstrata.analysis import (
    careers,
    distributions,
    genres,
    profiles,
    questions,
    rankings,
)
from reelstrata.incremental import history
from reelstrata.plans import queries as layers
from reelstrata.plans.catalogue import BronzeCatalogue
from reelstrata.quality import queries as quality
from reelstrata.sources.tables import TableFolder
from reelstrata.streaming.edits import GenreRanking
from tests.helpers import (
    NA,
    at,
    change,
    crew,
    collect_rows,
    person,
    collect_sorted_rows,
    title,
    update,
    write_tables,
)

SETTINGS = replace(DEFAULTS, min_genre_films=2, prolific_films=2, listed_directors=2)

# Films a to d meet the vote threshold, e is one vote short and f is unrated. The rest are not valid films.
TABLES = {
    "title_basics": [
        title("a", "A", "1994", "90", "Drama,Comedy"),
        title("b", "B", "1999", "120", "Drama"),
        title("c", "C", "2000", NA, "Comedy,Drama"),
        title("d", "D", NA, "90", NA),
        *[title("e", "E", "2000", "59", "Comedy,Noir")] * 2,
        title("f", "F", "2003", "100", "Drama"),
        title("g", "G", "1700", "1h", "Noir,Noir, Drama"),
        title("s", "S", "19xx", NA, "Short", kind="short"),
    ],
    "title_ratings": [
        ("a", "8.0", "1000"),
        ("b", "6.05", "10000"),
        ("c", "8.0", "100000"),
        ("d", "3.95", "9999"),
        ("e", "2.0", "999"),
        ("s", "11", "5"),
        ("s", NA, "-1"),
        ("z", "5.0", "5"),
    ],
    "title_crew": [
        crew("a", "n1", "n3", "n4"),
        crew("b", "n2", "n3"),
        crew("c", "n2", "n4"),
        crew("d", "n1"),
        crew("e", "n5"),
        crew("f", NA),
        crew("y", "n4", "n4"),
    ],
    "name_basics": [
        person("n1", "Al"),
        person("n2", "Bo"),
        person("n3", "Bo"),
        person("n5", NA),
    ],
    "rating_updates": [
        update("e", 3.0, 1500, at(1), at(1, seconds=60)),
        update("a", 9.0, 1200, at(1, hours=2), at(1, hours=2, seconds=61)),
        update("a", 7.0, 1100, at(1, hours=1), at(9)),
        update("e", 3.0, 900, at(40)),
        update("f", 5.0, 2000, at(40), at(39)),
        update("f", 1.0, 5, None, at(41)),
    ],
    "title_changes": [
        change(1, title("b"), at(5), at(12), is_deleted=True),
        change(2, title("d", genres="Comedy"), at(30)),
    ],
    "allowed_genres": [("Drama",), ("Comedy",)],
}

EXPECTED_ORDERED = {
    # n2 and n3 tie for the last rank at (8 + 6.05) / 2 = 7.025. The lower key breaks the tie.
    questions.top_directors: [("n4", None, 2, 8.0, 0.0), ("n2", "Bo", 2, 7.03, 1.38)],
    questions.rating_by_decade: [(1990, 7.03, 2), (2000, 8.0, 1)],
    questions.rating_by_genre: [("Comedy", 8.0, 2), ("Drama", 7.35, 3)],
}

EXPECTED_UNORDERED = {
    questions.rating_by_votes_band: [
        ("100k+", 8.0, 1),
        ("10k–100k", 6.05, 1),
        ("1k–10k", 5.98, 2),
        ("< 1k", 2.0, 1),
    ],
    rankings.top_films_per_genre: [
        ("Comedy", 1, "c", "C", 8.0, 100_000),
        ("Comedy", 2, "a", "A", 8.0, 1000),
        ("Drama", 1, "c", "C", 8.0, 100_000),
        ("Drama", 2, "a", "A", 8.0, 1000),
        ("Drama", 3, "b", "B", 6.05, 10_000),
    ],
    # Bayesian average: the prior is the mean of the five ratings (5.6), weighted as 1000 votes.
    rankings.top_films_damped: [
        (1, "c", "C", 8.0, 100_000, approx(805_600 / 101_000)),
        (2, "a", "A", 8.0, 1000, approx(6.8)),
        (3, "b", "B", 6.05, 10_000, approx(66_100 / 11_000)),
        (4, "d", "D", 3.95, 9999, approx(45_096.05 / 10_999)),
        (5, "e", "E", 2.0, 999, approx(7598 / 1999)),
    ],
    rankings.film_standing_in_decade: [
        ("a", 1990, 8.0, 2, 0.5, 7.03),
        ("b", 1990, 6.05, 2, 0.0, 7.03),
        ("c", 2000, 8.0, 1, 0.0, 8.0),
    ],
    genres.genre_decade_cube: [
        ("all", None, None, 4, 120_999, 6.5),
        ("decade", None, None, 1, 9999, 3.95),
        ("decade", None, 1990, 2, 11_000, 7.03),
        ("decade", None, 2000, 1, 100_000, 8.0),
        ("genre", "Comedy", None, 2, 101_000, 8.0),
        ("genre", "Drama", None, 3, 111_000, 7.35),
        ("genre_decade", "Comedy", 1990, 1, 1000, 8.0),
        ("genre_decade", "Comedy", 2000, 1, 100_000, 8.0),
        ("genre_decade", "Drama", 1990, 2, 11_000, 7.03),
        ("genre_decade", "Drama", 2000, 1, 100_000, 8.0),
    ],
    genres.genre_rating_weighted: [
        ("Comedy", 2, 1.0, 8.0, 8.0, 8.0),
        ("Drama", 3, 2.0, approx(7.35), approx(7.025), approx(868_500 / 111_000)),
    ],
    genres.genre_pair_ratings: [("Comedy", "Drama", 2, 8.0, 1.0)],
    # Drama's years deviate from their mean by -11/3, 4/3 and 7/3; its ratings by 0.65, -1.3 and 0.65.
    genres.correlations_by_genre: [
        ("Comedy", "log_votes", 2, None),
        ("Comedy", "runtime", 1, None),
        ("Comedy", "year", 2, None),
        ("Drama", "log_votes", 3, 0.0),
        ("Drama", "runtime", 2, -1.0),
        ("Drama", "year", 3, -0.359),
    ],
    genres.vote_floor_sensitivity: [
        (0, "Comedy", 3, 6.0, 2),
        (0, "Drama", 3, 7.35, 1),
        (100, "Comedy", 3, 6.0, 2),
        (100, "Drama", 3, 7.35, 1),
        (1000, "Comedy", 2, 8.0, 1),
        (1000, "Drama", 3, 7.35, 2),
        (10_000, "Drama", 2, 7.03, 1),
    ],
    distributions.yearly_rating_trend: [
        (1994, 1, 1, 1, 8.0, 8.0),
        (1999, 1, 1, 1, 6.05, 6.05),
        (2000, 2, 2, 1, 8.0, 7.03),
        (2003, 1, 0, 0, None, 7.03),
    ],
    # The sum of squares is 11.205 in total, 1.90125 within group (a, b) and 8.20125 within (a, d).
    distributions.factor_variance_explained: [
        ("decade", 4, 3, 0.8303, 0.491),
        ("directors", 4, 4, 1.0, None),
        ("genres", 4, 3, 1.0, 1.0),
        ("runtime", 4, 3, 0.2681, -1.1958),
        ("votes", 4, 3, 0.2681, -1.1958),
    ],
    # The second film of n1 has no year, so it does not count as a follow-up to the debut.
    careers.director_debut_survival: [(6, 1, 1, 0, 1.0), (8, 3, 2, 0, approx(2 / 3))],
    # All four have a prolific director, and two of the four are rated highly.
    (lambda catalogue: profiles.high_rating_profiles(catalogue, min_films=3)): [
        ("director:prolific", 1, 4, 2, 6.5, 1.0),
        ("director:prolific,genre:Drama", 2, 3, 2, 7.35, approx(4 / 3)),
        ("genre:Drama", 1, 3, 2, 7.35, approx(4 / 3)),
    ],
}

EXPECTED_FEED_RESULTS = {
    history.genre_ratings_as_of: [
        (date(2026, 1, 1), "Comedy", 6.67, 3),
        (date(2026, 1, 1), "Drama", 7.68, 3),
        (date(2026, 2, 1), "Comedy", 8.5, 2),
        (date(2026, 2, 1), "Drama", 7.01, 4),
    ],
    history.daily_vote_gainers: [
        (date(2026, 1, 2), 1, "e", 1500, 501),
        (date(2026, 1, 2), 2, "a", 1200, 200),
        (date(2026, 2, 10), 1, "f", 2000, 2000),
    ],
}

EXPECTED_CHECK_RESULTS = {
    quality.dq_completeness: [
        ("averageRating", 8, 1, 12.5),
        ("directors", 7, 1, 14.29),
        ("genres", 8, 1, 12.5),
        ("runtimeMinutes", 8, 1, 12.5),
        ("startYear", 8, 1, 12.5),
    ],
    quality.dq_duplicate_keys: [
        ("title_basics", "e", 2, 1),
        ("title_ratings", "s", 2, 2),
    ],
    quality.dq_bad_numbers: [
        ("averageRating", "11", "too_high", 1),
        ("numVotes", "-1", "too_low", 1),
        ("runtimeMinutes", "1h", "unreadable", 1),
        ("startYear", "1700", "too_low", 1),
    ],
    quality.dq_allowed_genres: [(" Drama", 1), ("Noir", 3)],
    quality.dq_orphan_keys: [
        ("crew_director", "n4", 3),
        ("crew_title", "y", 1),
        ("rating_title", "z", 1),
    ],
    quality.cleaning_funnel: [
        (1, "title_rows", 9, 100.0),
        (2, "film_rows", 8, 88.89),
        (3, "distinct_films", 7, 77.78),
        (4, "plausible_films", 6, 66.67),
        (5, "rated_films", 5, 55.56),
        (6, "relevant_films", 4, 44.44),
    ],
    quality.missing_runtime_bias: [
        ("100k+", 1, 100.0, None, 8.0),
        ("10k–100k", 1, 0.0, 6.05, None),
        ("1k–10k", 2, 0.0, 5.98, None),
        ("< 1k", 1, 0.0, 2.0, None),
    ],
    quality.feed_lateness: [
        ("rating_updates", "early", 1, -24.0),
        ("rating_updates", "later", 1, 191.0),
        ("rating_updates", "no time", 1, None),
        ("rating_updates", "within a minute", 2, approx(1 / 60)),
        ("rating_updates", "within an hour", 1, approx(61 / 3600)),
        ("title_changes", "within a minute", 1, 0.0),
        ("title_changes", "within a week", 1, 168.0),
    ],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.fixture
def tables(spark, tiny):
    return TableFolder(spark, tiny)


@pytest.mark.parametrize("question", EXPECTED_ORDERED)
def test_ordered_query_results(tables, question):
    assert (
        collect_rows(question(BronzeCatalogue(tables, SETTINGS)))
        == EXPECTED_ORDERED[question]
    )


@pytest.mark.parametrize("question", EXPECTED_UNORDERED)
def test_unordered_query_results(tables, question):
    assert (
        collect_sorted_rows(question(BronzeCatalogue(tables, SETTINGS)))
        == EXPECTED_UNORDERED[question]
    )


@pytest.mark.parametrize("question", EXPECTED_FEED_RESULTS)
def test_feed_query_results(tables, question):
    result = question(BronzeCatalogue(tables, SETTINGS), tables["rating_updates"])
    assert collect_sorted_rows(result) == EXPECTED_FEED_RESULTS[question]


@pytest.mark.parametrize("check", EXPECTED_CHECK_RESULTS)
def test_quality_checks(spark, tiny, check):
    assert collect_sorted_rows(check(spark, tiny)) == EXPECTED_CHECK_RESULTS[check]


def test_bronze_column_profile(spark, tiny):
    assert {
        ("name_basics", "primaryName", 4, 1, 2, 2, "Bo", 2),
        ("name_basics", "birthYear", 4, 4, 0, None, None, None),
        ("title_basics", "runtimeMinutes", 9, 2, 5, 3, "59", 2),
        ("title_ratings", "numVotes", 8, 0, 7, 6, "5", 2),
    } <= set(collect_sorted_rows(quality.bronze_column_profile(spark, tiny)))


def test_rating_by_genre_sql(spark, tiny):
    questions.register_temp_views(layers.build_gold_tables(spark, tiny))
    ranking = questions.rating_by_genre_sql(spark, SETTINGS)
    assert collect_rows(ranking) == EXPECTED_ORDERED[questions.rating_by_genre]

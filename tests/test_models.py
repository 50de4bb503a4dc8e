"""Test models for agreement with exact solutions, held-out accuracy and target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from reelstrata.models import predictions, queries
from reelstrata.models.genre_suggestion import suggest_genres
from reelstrata.operators.neighbours import nearest_neighbours
from reelstrata.plans.catalogue import BronzeCatalogue
from reelstrata.session import configured
from reelstrata.sources.tables import TableFolder
from tests.awkward_tables import make_edge_case_rows
from tests.helpers import (
    LARGE_SCALE_CONFIG,
    NA,
    assert_same_rows,
    at,
    crew,
    run_duckdb,
    make_df,
    collect_sorted_rows,
    title,
    update,
    write_tables,
)


def load_film_features(folder):
    """Return relevant films with non-null year and runtime, and their multi-hot encoded genres."""
    films = (
        run_duckdb(folder, "relevant_films")
        .to_pandas()
        .set_index("tconst")
        .sort_index()
    )
    films = films.dropna(subset=["start_year", "runtime_minutes"])
    bridge = run_duckdb(folder, "silver_genre_bridge").to_pandas()
    bridge = bridge[bridge.tconst.isin(films.index)]
    genres = pd.crosstab(bridge.tconst, bridge.genre).reindex(films.index, fill_value=0)
    return films.assign(log_votes=np.log1p(films.num_votes.astype(float))), genres


def fit_ridge(design, target, penalties):
    design = design.to_numpy(float)
    return np.linalg.solve(
        design.T @ design + np.diag(penalties), design.T @ target.to_numpy()
    )


@pytest.fixture
def lookalikes(tmp_path):
    """Write films with a constant year, one shared genre and two perfectly collinear genres."""
    genres = ["Drama", "Drama,Comedy,Ghost"]
    return write_tables(
        tmp_path,
        title_basics=[
            title(f"t{n}", runtime=str(80 + n), genres=genres[n % 2]) for n in range(20)
        ],
        title_ratings=[(f"t{n}", str(n * n % 10), str(1000 + n**3)) for n in range(20)],
        allowed_genres=[("Drama",), ("Comedy",), ("Ghost",), ("Unused",)],
    )


@pytest.mark.parametrize("folder", ["sample", "awkward", "lookalikes"], indirect=True)
def test_regression_solves_normal_equations(spark, folder):
    films, genres = load_film_features(folder)
    allowed = genres.columns.intersection(
        run_duckdb(folder, "FROM allowed_genres")["genre"].to_pylist()
    )
    design = (
        genres[allowed]
        .add_prefix("genre:")
        .assign(
            intercept=1,
            runtime_hours=films.runtime_minutes / 60,
            decades_since_2000=(films.start_year - 2000) / 10,
            log_votes=films.log_votes,
        )
    )
    coefficients = fit_ridge(
        design, films.average_rating, design.columns != "intercept"
    )
    assert collect_sorted_rows(queries.rating_regression(spark, folder)) == [
        (term, pytest.approx(value, abs=1e-9), len(films))
        for term, value in sorted(zip(design.columns, coefficients))
    ]


def test_director_and_decade_effects_match_joint_ridge_solution(spark, folder):
    films = run_duckdb(folder, "relevant_films").to_pandas().dropna(subset="decade")
    credits = films.merge(run_duckdb(folder, "silver_director_bridge").to_pandas())
    factors = {
        "decade": credits.decade.astype(int).astype(str),
        "director": credits.nconst,
    }
    design = pd.concat(
        {factor: pd.get_dummies(labels) for factor, labels in factors.items()}, axis=1
    )
    mean = credits.average_rating.mean()
    effects = fit_ridge(design, credits.average_rating - mean, [5] * design.shape[1])
    assert collect_sorted_rows(queries.director_decade_effects(spark, folder)) == [
        (*key, n, pytest.approx(mean + effect, abs=1e-9))
        for key, n, effect in sorted(zip(design.columns, design.sum(), effects))
    ]


def test_rating_forecast_beats_historical_mean_baseline(spark, sample):
    model = predictions.rating_forecast(BronzeCatalogue.at(spark, sample))
    result = model.predictions.toPandas()
    films = run_duckdb(sample, "rated_films").to_pandas()
    test_df = films.query("start_year >= 2015")
    train_df = films.query("start_year < 2015")
    assert sorted(result.tconst) == sorted(test_df.query("num_votes >= 1000").tconst)
    rmse, baseline_rmse = (
        np.sqrt(((result.average_rating - estimate) ** 2).mean())
        for estimate in (result.predicted_rating, train_df.average_rating.mean())
    )
    assert rmse < 0.9 * baseline_rmse
    assert model.quality.first()[1:] == pytest.approx(
        (len(result), rmse, baseline_rmse)
    )


def test_classifier_meets_auc_threshold_and_is_calibrated(spark, sample):
    model = predictions.high_rating_classifier(BronzeCatalogue.at(spark, sample))
    result = model.predictions.toPandas()
    assert len(result) == run_duckdb(sample, "gold_dim_movie").num_rows
    assert result.probability.between(0, 1).all()
    pos, neg = (
        result.probability[result.is_high.eq(label)].to_numpy()
        for label in (True, False)
    )
    auc = (pos[:, None] > neg).mean()
    assert auc > 0.72
    assert np.mean([*pos, *neg]) == pytest.approx(
        len(pos) / (len(pos) + len(neg)), abs=0.02
    )
    assert model.quality.first().model_score == pytest.approx(auc, abs=1e-3)


def test_runtime_imputation_beats_median_baseline_and_fills_only_nulls(spark, sample):
    model = predictions.runtime_imputation(BronzeCatalogue.at(spark, sample))
    result = model.predictions.toPandas()
    observed = result.runtime_minutes
    assert result.estimated_minutes.between(1, 800).all()
    assert result.filled_minutes.eq(
        observed.fillna(np.floor(result.estimated_minutes + 0.5))
    ).all()
    estimates = result.estimated_minutes, observed.median()
    mae, baseline_mae = ((observed - estimate).abs().mean() for estimate in estimates)
    assert mae < 0.93 * baseline_mae
    assert model.quality.first()[1:] == pytest.approx(
        (observed.count(), mae, baseline_mae)
    )


def test_genre_suggestions_beat_most_frequent_genre_baseline(spark, sample):
    tables = TableFolder(spark, sample)
    model = suggest_genres(BronzeCatalogue(tables), tables["allowed_genres"])
    result = model.predictions.toPandas().set_index("tconst")
    allowed = tables["allowed_genres"].toPandas()
    labels = run_duckdb(sample, "silver_genre_bridge").to_pandas().merge(allowed)
    assert result.suggested_genre.isin(allowed.genre).all()
    assert (
        result.n_labels[result.n_labels > 0].to_dict()
        == labels.tconst.value_counts().to_dict()
    )
    n_labelled = labels.tconst.nunique()
    hit_rate = (
        labels.genre.eq(labels.tconst.map(result.suggested_genre)).sum() / n_labelled
    )
    baseline = labels.genre.value_counts().max() / n_labelled
    assert hit_rate > baseline + 0.08
    assert model.quality.first()[1:] == pytest.approx((n_labelled, hit_rate, baseline))


@pytest.mark.parametrize(
    "query, prediction, answer",
    [
        (queries.rating_forecast, "predicted_rating", {"rating": "9.9"}),
        (queries.high_rating_classifier, "probability", {"rating": "9.9"}),
        (queries.high_rating_classifier, "probability", {"votes": "3"}),
        (queries.runtime_imputation, "estimated_minutes", {"runtime": "700"}),
        (queries.genre_suggestion, "suggested_genre", {"genres": "Unused"}),
    ],
)
def test_film_target_does_not_leak_into_its_prediction(
    spark, tmp_path, query, prediction, answer
):
    def predict_probe(subdir, rating="1.0", votes="5000", runtime="60", genres="Ghost"):
        rows = make_edge_case_rows()
        rows["title_basics"].append(
            title("probe", "Found Nowhere Else", "2020", runtime, genres)
        )
        rows["title_ratings"].append(("probe", rating, votes))
        rows["title_crew"].append(crew("probe", "nm2", "newcomer"))
        result = query(spark, write_tables(tmp_path / subdir, **rows))
        assert result.where(col(prediction).isNull()).count() == 0
        return result.where("tconst = 'probe'").select(prediction)

    before = predict_probe("before")
    assert before.count() == 1
    assert_same_rows(predict_probe("after", **answer), before)


def test_single_labelled_film_is_training_data_only_for_other_films(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        title_basics=[
            title("a", runtime="90"),
            title("b", year="2020", runtime=NA, genres=NA),
        ],
        title_ratings=[("a", "8.0", "1000")],
        allowed_genres=[("Comedy",), ("Drama",)],
    )
    assert collect_sorted_rows(queries.runtime_imputation(spark, folder)) == [
        ("a", 90, None, 90),
        ("b", None, pytest.approx(90), 90),
    ]
    probabilities = collect_sorted_rows(queries.high_rating_classifier(spark, folder))
    assert probabilities == [("a", True, None), ("b", None, 1)]
    assert collect_sorted_rows(queries.genre_suggestion(spark, folder)) == [
        ("a", 1, None),
        ("b", 0, "Drama"),
    ]
    assert collect_sorted_rows(queries.film_segments(spark, folder)) == [("a", 0, 0)]
    assert collect_sorted_rows(queries.similar_films(spark, folder)) == []
    assert ("intercept", 8, 1) in collect_sorted_rows(
        queries.rating_regression(spark, folder)
    )


def test_small_dataset_separable_by_genre_is_ranked_correctly(spark, tmp_path):
    films = {f"t{n}": [("Ghost", "3.0"), ("Drama", "9.0")][n % 2] for n in range(28)}
    folder = write_tables(
        tmp_path,
        title_basics=[title(key, genres=genre) for key, (genre, _) in films.items()],
        title_ratings=[(key, rating, "5000") for key, (_, rating) in films.items()],
        allowed_genres=[("Ghost",), ("Drama",)],
    )
    scores = {
        row[0]: row[2:]
        for row in collect_sorted_rows(queries.model_scorecard(spark, folder))
    }
    assert scores == {
        "high_rating_classifier": (28, 1, 0.5),
        # The features are uninformative, and for each film 14 of the other 27 have the opposite genre.
        "genre_suggestion": (28, 0, 0.5),
        "runtime_imputation": (28, pytest.approx(0, abs=1e-9), 0),
        "rating_forecast": (0, None, None),
    }


def test_clusters_are_compact_and_report_distance_to_centroid(spark, folder):
    films, _ = load_film_features(folder)
    points = films[["average_rating", "log_votes", "runtime_minutes", "start_year"]]
    points = (points - points.mean()) / points.std(ddof=0)
    result = (
        queries.film_segments(spark, folder).toPandas().set_index("tconst").sort_index()
    )
    centroids = points.groupby(result.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    assigned_distances = distances[range(len(points)), result.segment]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.97
    assert (result.distance**2).mean() < 1.8


def test_similar_films_have_high_recall_against_exact_knn(spark, folder):
    films, genres = load_film_features(folder)
    points = np.c_[
        films.start_year / 10, films.runtime_minutes / 30, films.log_votes, genres
    ]
    exact_distances = np.array(
        [np.linalg.norm(points - point, axis=1) for point in points]
    )
    np.fill_diagonal(exact_distances, np.inf)
    with configured(spark, LARGE_SCALE_CONFIG):
        result = (
            queries.similar_films(spark, folder)
            .toPandas()
            .sort_values(["tconst", "place"])
        )

    film_idx, neighbour_idx = (
        films.index.get_indexer(result[name]) for name in ("tconst", "similar_tconst")
    )
    distances = result.distance.to_numpy()
    assert result.place.tolist() == [1, 2, 3, 4, 5] * len(films)
    assert not result.duplicated(["tconst", "similar_tconst"]).any()
    assert distances == pytest.approx(exact_distances[film_idx, neighbour_idx])
    assert (np.diff(distances.reshape(-1, 5)) >= 0).all()
    assert (distances <= np.sort(exact_distances)[film_idx, 4] + 1e-9).mean() > 0.96


@pytest.mark.parametrize("n_points", [2, 4, 7, 3000])
def test_nearest_neighbours_handles_small_inputs_and_duplicate_points(spark, n_points):
    rows = [(n, 1.0, 2.0, ["same"]) for n in range(n_points - 1)] + [
        (-1, 4.0, 6.0, ["same"])
    ]
    points = make_df(spark, "id int, x double, y double, tags array<string>", rows)
    with configured(spark, LARGE_SCALE_CONFIG):
        result = nearest_neighbours(points, ["x", "y"], 5).toPandas()
    assert (
        result.groupby("id").neighbour.nunique().tolist()
        == [min(5, n_points - 1)] * n_points
    )
    assert result.distance.eq(5 * (result.id.eq(-1) | result.neighbour.eq(-1))).all()


def test_nearest_neighbours_is_independent_of_partitioning_and_batch_size(spark):
    coordinates = np.random.default_rng(0).normal(size=(400, 2)).tolist()
    rows = [
        (n, *point, [f"tag{n % 7}", f"kind{n % 3}"])
        for n, point in enumerate(coordinates)
    ]
    points = make_df(spark, "id int, x double, y double, tags array<string>", rows)
    expected = collect_sorted_rows(nearest_neighbours(points, ["x", "y"], 5, reach=6))
    overrides = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with configured(spark, LARGE_SCALE_CONFIG | overrides):
        assert (
            collect_sorted_rows(
                nearest_neighbours(points, ["x", "y"], 5, reach=6, block_rows=17)
            )
            == expected
        )


def test_rating_is_compared_to_similar_films(spark, tmp_path):
    cohorts = {"old": ("1930", "Ghost", 5), "new": ("2020", "Drama", 8)}
    films = {f"{cohort}{n}": cohorts[cohort] for cohort in cohorts for n in range(6)}
    films["old0"] = ("1931", "Ghost", 7.5)
    folder = write_tables(
        tmp_path,
        title_basics=[
            title(key, year=film[0], genres=film[1]) for key, film in films.items()
        ],
        title_ratings=[(key, str(film[2]), "5000") for key, film in films.items()],
    )
    comparisons = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.rating_against_peers(spark, folder))
    }
    assert comparisons["old0"] == (7.5, 5, 5, 2.5)
    assert comparisons["old1"] == (5, 5, 5.5, -0.5)
    assert comparisons["new1"] == (8, 5, 8, 0)


def test_flags_injected_anomalies_but_not_stable_films(spark, tmp_path):
    def make_rating_and_votes(key, day):
        rating = 7.0 + day % 2 / 10
        votes = 2000 + 15 * day
        if key == "bombed" and day >= 6:
            return 4.0, votes * 3
        if key in ("praised", "inflated") and day >= 2:
            return rating, votes + (300 if key == "praised" else 90_000)
        return rating, 12 if key == "truncated" and day == 4 else votes

    keys = [
        "bombed",
        "truncated",
        "praised",
        "inflated",
        *(f"steady{n}" for n in range(60)),
    ]
    feed = [
        update(key, *make_rating_and_votes(key, day), at(day))
        for key in keys
        for day in range(10)
    ]
    folder = write_tables(
        tmp_path,
        title_basics=[title(key) for key in keys],
        title_ratings=[(key, "7.0", "2000") for key in keys],
        rating_updates=[
            *feed,
            update("no film", 9, 9000, at(0)),
            update("no film", 1, 9, at(1)),
        ],
    )
    anomalies = queries.rating_anomaly_detection(spark, folder)
    assert collect_sorted_rows(
        anomalies.select("tconst", "signal", "suspected_cause", "updated_at")
    ) == [
        ("bombed", "rating_jump", "organised_voting", at(6)),
        ("bombed", "vote_surge", "organised_voting", at(6)),
        ("inflated", "vote_surge", "unexplained", at(2)),
        ("truncated", "vote_drop", "load_error", at(4)),
        ("truncated", "vote_surge", "load_error", at(5)),
    ]


def detect_signals_with_baseline_films(spark, folder, snapshot, feed):
    """Detect anomalies in a synthetic feed after adding 40 baseline films with steady vote growth."""
    baseline = {f"steady{n}": ("7.0", "5000") for n in range(40)}
    film_days = [(key, day) for key in baseline for day in range(8)]
    feed = [
        *feed,
        *(
            update(key, 7 + day % 2 / 10, 5020 + 30 * day, at(day))
            for key, day in film_days
        ),
    ]
    write_tables(
        folder,
        title_basics=[title(key) for key in baseline | snapshot],
        title_ratings=[
            (key, *metrics) for key, metrics in (baseline | snapshot).items()
        ],
        rating_updates=feed,
    )
    anomalies = queries.rating_anomaly_detection(spark, str(folder))
    return collect_sorted_rows(anomalies.select("tconst", "signal", "suspected_cause"))


@pytest.mark.parametrize("n_moves", [1, 20, 99, 100])
def test_flags_high_vote_film_rating_drop_regardless_of_peer_group_size(
    spark, tmp_path, n_moves
):
    # Low-vote films have volatile ratings and contribute more changes than any other group.
    low_vote_films = {f"obscure{n}": ("5.0", "6") for n in range(50)}
    feed = [
        update(key, 5 + day % 2 * 1.5, 6, at(day))
        for key in low_vote_films
        for day in range(10)
    ]
    feed += [update("famous", 8.0, 2_000_000 + day, at(day)) for day in range(n_moves)]
    feed.append(update("famous", 5.0, 2_000_500, at(n_moves)))
    snapshot = low_vote_films | {"famous": ("8.0", "2000000")}
    anomalies = detect_signals_with_baseline_films(spark, tmp_path, snapshot, feed)
    assert anomalies == [("famous", "rating_jump", "organised_voting")]


def test_flags_first_update_surges_and_organised_voting_but_not_routine_vote_drops(
    spark, tmp_path
):
    noisy_films = {f"jittery{n}": ("6.0", "50") for n in range(60)}
    feed = [
        update(key, 6.0, 50 - day % 2 * 5, at(day))
        for key in noisy_films
        for day in range(10)
    ]
    feed.append(update("sudden", 7.0, 5_000_000, at(0)))
    feed += [
        update("pushed", 5 + 0.3 * n, 2000 + 667 * n, at(minutes=10 * n))
        for n in range(13)
    ]
    snapshot = noisy_films | {"sudden": ("7.0", "5000"), "pushed": ("5.0", "2000")}
    assert detect_signals_with_baseline_films(spark, tmp_path, snapshot, feed) == [
        ("pushed", "rating_drift", "organised_voting"),
        ("pushed", "vote_surge", "organised_voting"),
        ("sudden", "vote_surge", "unexplained"),
    ]

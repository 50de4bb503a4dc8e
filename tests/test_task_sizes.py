"""Tests that jobs on wide rows scale their task count with input size without changing results."""

import re
from contextlib import ExitStack
from pathlib import PurePosixPath

import pytest
from pyspark.sql.functions import spark_partition_id

from reelstrata import session
from reelstrata.incremental.queries import ratings_history
from reelstrata.models import cross_fitting, queries
from reelstrata.models.features import explode_film_traits
from reelstrata.operators import joins
from reelstrata.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    at,
    crew,
    run_duckdb,
    get_executed_plan,
    make_df,
    walk_plan,
    collect_sorted_rows,
    title,
    update,
    write_tables,
)

GENRES = ["Drama", "Ghost", "Heist"]
N_FILMS = 240


@pytest.fixture(autouse=True)
def one_partition(spark):
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session.configured(spark, settings):
        yield


@pytest.fixture
def films(tmp_path):
    keys = list(enumerate(f"tt{n}" for n in range(N_FILMS)))
    return write_tables(
        tmp_path,
        title_basics=[
            title(
                key,
                f"Part {n % 7}",
                str(1950 + n % 60),
                str(70 + n % 45),
                GENRES[n % 3],
            )
            for n, key in keys
        ],
        title_ratings=[(key, str(3 + n % 3 + n % 5), "2000") for n, key in keys],
        title_crew=[crew(key, f"nm{n % 12}") for n, key in keys],
        rating_updates=[
            update(key, 3 + n % 3 + n % 5, 100 if day == 29 else 2000 + day, at(day))
            for n, key in keys[:40]
            for day in range(30)
        ],
        allowed_genres=[(genre,) for genre in GENRES],
    )


@pytest.fixture
def assert_cut_by_rows(spark, films, monkeypatch):
    def check(query, rows_per_task=N_FILMS):
        single_task_df = query(spark, films)
        monkeypatch.setattr(session, "_SMALL_TASK_ROWS", rows_per_task)
        multi_task_df = query(spark, films)
        assert (
            count_write_tasks(single_task_df) == 1
            and count_write_tasks(multi_task_df) >= 4
        )
        assert_same_rows(multi_task_df, single_task_df)

    return check


def count_write_tasks(df):
    return len({PurePosixPath(path).name.split("-")[1] for path in df.inputFiles()})


def test_rating_target_encoding_tasks_scale_with_row_count(assert_cut_by_rows):
    assert_cut_by_rows(queries.high_rating_classifier)


def test_runtime_target_encoding_tasks_scale_with_row_count(assert_cut_by_rows):
    assert_cut_by_rows(queries.runtime_imputation)


def get_shuffle_bytes_per_task(df, key):
    """Execute `df` and return the bytes per partition of its largest shuffle on `key`."""
    df.collect()
    stage_sizes = [
        list(node.mapStats().get().bytesByPartitionId())
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "ShuffleQueryStage"
        and f"{key}#" in str(node.outputPartitioning())
    ]
    return max(stage_sizes, key=sum)


def test_target_encoding_join_spreads_skewed_feature_across_tasks(
    spark, tmp_path, monkeypatch
):
    titles = [title(f"tt{n}", "", runtime=str(70 + n % 45)) for n in range(4000)]
    shuffle_bytes = []

    def materialize_spy(df):
        shuffle_bytes.extend(get_shuffle_bytes_per_task(df, "trait"))
        return materialize(df)

    monkeypatch.setattr(session, "_SMALL_TASK_ROWS", 250)
    monkeypatch.setattr(cross_fitting, "materialize", materialize_spy)
    estimates_df = queries.runtime_imputation(
        spark, write_tables(tmp_path, title_basics=titles)
    )
    assert estimates_df.dropna().count() == len(titles)
    assert max(shuffle_bytes) < sum(shuffle_bytes) / 8


def test_films_to_credits_join_is_not_broadcast(spark):
    films_df = materialize(
        make_df(spark, "tconst string, genre array<string>", [("tt1", ["Drama"])])
    )
    credits_df = make_df(
        spark, "tconst string, nconst string", [(f"tt{n}", "nm1") for n in range(2000)]
    )
    with session.configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "64m"}):
        traits_df = explode_film_traits(films_df, credits_df, ["genre"])
        assert "Broadcast" not in get_executed_plan(traits_df)
    assert collect_sorted_rows(traits_df) == [
        ("tt1", "director", "nm1"),
        ("tt1", "genre", "Drama"),
    ]


def test_balanced_lookup_matches_inner_join_without_partition_skew(spark):
    keys = (
        ["hot"] * 3000 + [f"k{n % 500}" for n in range(1000)] + ["unknown", None] * 100
    )
    skewed_df = make_df(
        spark, "id int, key string", [*enumerate(keys), (0, "hot"), (None, "hot")]
    )
    lookup_keys = ["hot", "k0", "unused", None, *(f"k{n}" for n in range(500))]
    lookup_df = make_df(spark, "value int, key string", list(enumerate(lookup_keys)))
    joined_df = joins.balanced_lookup(skewed_df, lookup_df, ["key"], "id", n_tasks=8)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
    )


def test_genre_suggestion_tasks_scale_with_row_count(assert_cut_by_rows):
    assert_cut_by_rows(queries.genre_suggestion)


def test_small_tasks_restores_config_only_after_last_context_exits(spark):
    original_conf = spark.conf.getAll
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session.small_tasks(spark, 10**9))
        small_tasks_conf = spark.conf.getAll
        second.enter_context(session.small_tasks(spark))
        assert spark.conf.getAll == small_tasks_conf != original_conf
        first.close()
        assert spark.conf.getAll == small_tasks_conf
    assert spark.conf.getAll == original_conf


def test_rating_anomaly_detection_tasks_scale_with_row_count(assert_cut_by_rows):
    assert_cut_by_rows(queries.rating_anomaly_detection, rows_per_task=600)


def test_ratings_history_tasks_scale_with_row_count_without_aggregation(
    spark, films, monkeypatch
):
    monkeypatch.setattr(session, "_SMALL_TASK_ROWS", 60)
    n_tasks = str(max(1200 // 60, spark.sparkContext.defaultParallelism))
    history_df = ratings_history(spark, films)
    plan = get_executed_plan(history_df)
    assert "Aggregate" not in plan
    assert (
        re.findall(r"hashpartitioning\(tconst#\d+, block#\d+L, (\d+)\)", plan)
        == [n_tasks] * 2
    )
    assert_same_rows(history_df, run_duckdb(films, "ratings_history"))

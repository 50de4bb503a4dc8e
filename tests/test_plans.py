"""Test the physical plan properties that determine whether jobs scale on a cluster."""

import re

import pytest
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from reelstrata.analysis import questions
from reelstrata.cli import all_queries
from reelstrata.incremental.events import filter_usable_updates
from reelstrata.models.anomalies import compute_rating_changes
from reelstrata.operators.keys import deduplicate
from reelstrata.plans.catalogue import BronzeCatalogue, GoldCatalogue
from reelstrata.plans.queries import build_gold_tables
from reelstrata.session import configured
from reelstrata.sources.merged import MergedTable
from reelstrata.sources.tables import TableFolder
from tests.helpers import LARGE_SCALE_CONFIG, get_executed_plan, walk_plan, get_shuffles

QUERIES = all_queries()

# Lower the AQE skew thresholds for test data: a third of the rows is only 5x the mean partition size.
SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


@pytest.fixture(autouse=True)
def as_at_scale(spark):
    with configured(
        spark, LARGE_SCALE_CONFIG | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


def test_cleaning_prunes_scan_and_partially_deduplicates_before_shuffle(spark, sample):
    plan = get_executed_plan(QUERIES["silver_movies"](spark, sample))
    assert "EqualNullSafe(titleType,movie)" in plan
    assert "originalTitle" not in plan
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name, n_tables",
    [
        ("rating_by_genre", 2),
        ("rating_by_genre_sql", 2),
        ("director_stats", 4),
        ("top_films_damped", 2),
        ("film_quantiles_exact", 2),
        ("daily_vote_gainers", 3),
        ("vote_concentration", 2),
        ("vote_floor_sensitivity", 2),
        ("factor_variance_explained", 3),
        ("genre_ratings_as_of", 3),
        ("ratings_history", 1),
        ("movie_snapshot_diff", 2),
        ("dq_twin_films", 1),
        ("dump_file_validation", 1),
    ],
)
def test_each_table_is_scanned_once_without_forced_broadcasts(
    spark, sample, name, n_tables
):
    result = QUERIES[name](spark, sample)
    assert not re.search("Broadcast|Cartesian|Python", get_executed_plan(result))
    assert get_file_scans(result) == n_tables


def test_lag_across_blocks_does_not_rescan_input(spark, sample):
    tables = TableFolder(spark, sample)
    rating_changes = compute_rating_changes(
        BronzeCatalogue(tables), tables["rating_updates"]
    )
    rating_changes.collect()
    assert get_file_scans(rating_changes) == 3


def test_feed_numbers_are_parsed_once_per_row(spark, sample):
    plan = get_executed_plan(
        filter_usable_updates(TableFolder(spark, sample)["rating_updates"])
    )
    assert plan.count("RLIKE") == 2


def test_stored_star_schema_joins_without_shuffling_films(spark, sample):
    catalogue = GoldCatalogue(build_gold_tables(spark, sample))
    for query in (questions.rating_by_genre, questions.rating_by_runtime_band):
        assert "hashpartitioning(tconst" not in get_executed_plan(query(catalogue))
    assert "bridge_movie_genre" not in get_executed_plan(
        questions.rating_by_decade(catalogue)
    )


def test_director_join_splits_skewed_partitions(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("tconst")
    credits = spark.range(150_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("nconst")
    )
    films = deduplicate(spark.range(150_000).select(join_key, "id"), "tconst")
    with configured(spark, SKEW_LIMITS):
        assert "skew=true" not in get_executed_plan(credits.join(films, "tconst"))
        catalogue = GoldCatalogue({"bridge_movie_director": credits})
        assert "skew=true" in get_executed_plan(catalogue.per_director(films))


def test_batch_merge_does_not_shuffle_stored_table(spark, warehouse):
    initial_df = spark.range(20_000).selectExpr("id", "id % 2 AS side", "0 AS age")
    table = MergedTable(
        warehouse, "live", "ages", ["id", "side"], [desc("age")], initial_df
    )
    for batch_id in (1, 2):
        table.merge(
            batch_id, initial_df.filter("id < 10").withColumn("age", lit(batch_id))
        )
    for df in (table.last_transition(), table.read()):
        assert "Bucketed: true" in get_executed_plan(df)
        assert (
            max(n for _, n in get_shuffles(df._jdf.queryExecution().executedPlan()))
            <= 30
        )


def test_top_directors_pushes_down_id_filter_to_name_lookup(spark, sample):
    assert "PushedFilters: [In(nconst" in get_executed_plan(
        QUERIES["top_directors"](spark, sample)
    )


def test_top_n_queries_avoid_global_sort(spark, sample):
    for name in ("top_directors", "top_films_damped"):
        assert "TakeOrderedAndProject" in get_executed_plan(
            QUERIES[name](spark, sample)
        )


def get_file_scans(df):
    """Count the distinct Parquet scans in the executed plan, including subqueries."""
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return len(
        {node.id() for node in nodes if node.nodeName().startswith("Scan parquet")}
    )

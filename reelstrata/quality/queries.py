"""Entry points for data quality checks, using an input folder as the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.incremental.history import apply_feeds
from reelstrata.plans import queries as layers
from reelstrata.plans.catalogue import BronzeCatalogue
from reelstrata.quality import bronze_checks, coverage
from reelstrata.quality.audit import audit
from reelstrata.quality.drift import drift
from reelstrata.quality.gold_checks import check_star_schema, find_duplicate_films
from reelstrata.quality.quarantine import quarantine
from reelstrata.sources.tables import TableFolder
from reelstrata.sources.warehouse import Warehouse


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit completeness, uniqueness, ranges and outliers, then validate the cleaned tables."""
    gold = {
        "dim_movie": layers.gold_dim_movie(spark, folder),
        "fact_movie_ratings": layers.gold_fact_ratings(spark, folder),
    }
    return audit(TableFolder(spark, folder), gold)


def dq_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing values for each column required by the analysis."""
    return bronze_checks.completeness(TableFolder(spark, folder))


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from conflicting rows."""
    return bronze_checks.duplicate_keys(TableFolder(spark, folder))


def dq_bad_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw years, runtimes, ratings and vote counts that are unparseable or out of range."""
    return bronze_checks.find_invalid_numbers(TableFolder(spark, folder))


def dq_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Report vote count skew using Tukey fences computed from approximate quartiles."""
    return bronze_checks.count_vote_outliers(TableFolder(spark, folder))


def dq_gold_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Verify the ranges, primary keys and foreign keys of the stored star schema."""
    return check_star_schema(layers.build_gold_tables(spark, folder))


def dq_allowed_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Find genre values that are not in the `allowed_genres` table."""
    tables = TableFolder(spark, folder)
    return bronze_checks.find_unknown_genres(tables, tables["allowed_genres"])


def dq_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that have no match in the parent dump."""
    return bronze_checks.orphan_keys(TableFolder(spark, folder))


def dq_twin_films(spark: SparkSession, folder: str) -> DataFrame:
    """Find possible duplicate films recorded under different keys."""
    return find_duplicate_films(layers.gold_dim_movie(spark, folder))


def rejected_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each row rejected during cleaning with its reason, and reconcile row counts."""
    silver_tables = layers.build_cleaned_tables(spark, folder)
    return quarantine(
        Warehouse.scratch(spark), TableFolder(spark, folder), silver_tables
    )


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the four dumps."""
    return bronze_checks.column_profile(TableFolder(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return five arbitrary rows from each dump as a sanity check on the load."""
    return bronze_checks.preview(TableFolder(spark, folder))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows remaining after each step from raw titles to relevant films."""
    tables = TableFolder(spark, folder)
    return coverage.cleaning_funnel(tables["title_basics"], BronzeCatalogue(tables))


def missing_runtime_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ratings of films with and without a runtime."""
    return coverage.missing_runtime_bias(BronzeCatalogue.at(spark, folder))


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the arrival delay distribution of both feeds."""
    return coverage.feed_lateness(TableFolder(spark, folder))


def refresh_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in the catalogue's summary metrics after applying both feeds to the dumps."""
    baseline = layers.build_cleaned_tables(spark, folder)
    return drift(baseline, apply_feeds(baseline, TableFolder(spark, folder)))

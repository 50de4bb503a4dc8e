"""Quarantine rows rejected during cleaning so that bronze and silver can be reconciled."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, stack, struct

from reelstrata.functions.statistics import total
from reelstrata.operators.joins import lookup
from reelstrata.operators.keys import first_per_key
from reelstrata.operators.reports import union_with_label, union_all
from reelstrata.plans import silver
from reelstrata.quality.bronze_checks import filter_raw_films
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.scratch import materialize
from reelstrata.sources.tables import Tables
from reelstrata.sources.warehouse import Warehouse


class ReconciliationError(RuntimeError):
    """Raised when the retained and rejected row counts do not sum to the input row count."""


def rejected_rows(bronze: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the film and rating rows rejected during cleaning, with raw values and a `reason`.

    Exact duplicates with the same reason are collapsed into one row, with their count in `n_rows`.
    """
    rejected_films = _find_rejected_rows(
        filter_raw_films(bronze, settings),
        silver.parse_film_columns(settings),
        silver.film_reject_reason(settings),
    )
    rejected_ratings = _find_rejected_rows(
        bronze["title_ratings"],
        silver.parse_rating_columns(settings),
        silver.rating_reject_reason(settings),
    )
    return union_with_label(
        "table_name",
        {"title_basics": rejected_films, "title_ratings": rejected_ratings},
    )


def reconcile_row_counts(
    bronze: Tables,
    silver_tables: Tables,
    rejects: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count input rows, rows retained in `silver_tables` and rejected rows per source table."""

    def count_rows(
        count_column: str, films: DataFrame, ratings: DataFrame
    ) -> DataFrame:
        tables = {"title_basics": films, "title_ratings": ratings}
        row_counts = {
            table: df.agg(count("*").alias(count_column))
            for table, df in tables.items()
        }
        return union_with_label("table_name", row_counts)

    counts = union_all(
        [
            count_rows(
                "n_considered",
                filter_raw_films(bronze, settings),
                bronze["title_ratings"],
            ),
            count_rows("n_kept", silver_tables["movies"], silver_tables["ratings"]),
            rejects.select("table_name", col("n_rows").alias("n_discarded")),
        ]
    )
    totals = [
        total(name).alias(name) for name in ("n_considered", "n_kept", "n_discarded")
    ]
    return counts.groupBy("table_name").agg(*totals)


def quarantine(
    warehouse: Warehouse,
    bronze: Tables,
    silver_tables: Tables,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write rejected rows to `quarantine.rejected_rows` and count them by title and reason.

    Raises:
        ReconciliationError: If the rejected and `silver_tables` row counts do not sum to bronze.
    """
    quarantined = warehouse.replace(
        "quarantine", "rejected_rows", rejected_rows(bronze, settings)
    )
    for counts in reconcile_row_counts(
        bronze, silver_tables, quarantined, settings
    ).collect():
        if counts.n_kept + counts.n_discarded != counts.n_considered:
            raise ReconciliationError(f"rows do not add up: {counts.asDict()}")
    return quarantined.groupBy("table_name", "tconst", "reason").agg(
        F.sum("n_rows").alias("n_rows")
    )


def _find_rejected_rows(
    df: DataFrame, parsed_columns: Mapping[str, Column], reject_reason: Column
) -> DataFrame:
    # Count exact duplicates and pick each key's surviving row before any shuffle by key. A
    # row_number window would be shorter, but would send all rows of a hot key to a single task.
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("n_copies"))
    keys_with_rejects = (
        row_counts.withColumns(parsed_columns)
        .groupBy("tconst")
        .agg(((F.sum("n_copies") > 1) | (count(reject_reason) > 0)).alias("loses_rows"))
        .filter("loses_rows")
    )
    # Most keys have a single valid row, so only compare the few with duplicate or invalid rows.
    candidates = materialize(
        lookup(row_counts, keys_with_rejects, "tconst").drop("loses_rows")
    )
    row_struct = struct(*candidates.columns)
    typed = candidates.withColumn("survivor", row_struct).withColumns(parsed_columns)
    survivors = first_per_key(
        typed, ["tconst"], [*map(asc_nulls_last, parsed_columns), "survivor"]
    )
    is_survivor = row_struct == col("survivor")
    n_duplicates = col("n_copies") - is_survivor.cast("int")
    n_invalid = (is_survivor & col("fault").isNotNull()).cast("bigint")
    reason_counts = stack(lit(2), lit("duplicate"), n_duplicates, "fault", n_invalid)
    return (
        lookup(
            candidates,
            survivors.select("tconst", "survivor", reject_reason.alias("fault")),
            "tconst",
        )
        .select(*df.columns, reason_counts.alias("reason", "n_rows"))
        .filter(col("n_rows") > 0)
    )

"""Parsing, validation and deduplication rules for the rating update and title change feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, when

from reelstrata.operators.columns import with_columns_once
from reelstrata.operators.keys import first_per_key
from reelstrata.plans import silver
from reelstrata.settings import DEFAULTS, Settings

UPDATE_COLUMNS = ("tconst", "average_rating", "num_votes", "updated_at")


def update_rejection_reason(settings: Settings = DEFAULTS) -> Column:
    """Return the rejection reason for a parsed rating update, or null if it is valid."""
    return when(col("updated_at").isNull(), "no_time").otherwise(
        silver.rating_reject_reason(settings)
    )


def filter_usable_updates(
    rating_updates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse updates and keep those with a timestamp and in-range values, without deduplicating."""
    parsed = with_columns_once(rating_updates, silver.parse_rating_columns(settings))
    return parsed.filter(update_rejection_reason(settings).isNull()).select(
        *UPDATE_COLUMNS, "received_at"
    )


def update_tiebreak_order() -> list[Column]:
    """Return the tiebreak order for equal title and timestamp: most votes, then highest rating."""
    return [desc("num_votes"), desc("average_rating")]


def latest_update_first() -> list[Column]:
    """Return the latest-first order for ratings. Dump rows have no timestamp and sort last."""
    return [desc_nulls_last("updated_at"), *update_tiebreak_order()]


def deduplicate_valid_updates(
    rating_updates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one valid update per title and timestamp."""
    valid_updates = filter_usable_updates(rating_updates, settings).select(
        *UPDATE_COLUMNS
    )
    return first_per_key(
        valid_updates, ["tconst", "updated_at"], update_tiebreak_order()
    )


def latest_updates_per_period(
    rating_updates: DataFrame, period: Column, settings: Settings
) -> DataFrame:
    """Return the latest valid update per title and period, with an added `period` column."""
    valid_updates = filter_usable_updates(rating_updates, settings)
    updates_with_period = valid_updates.select(*UPDATE_COLUMNS, period.alias("period"))
    return first_per_key(
        updates_with_period, ["tconst", "period"], latest_update_first()
    )


def latest_edit_first() -> list[Column]:
    """Return the latest-first order for title edits. Dump rows have no timestamp and sort last."""
    return [desc_nulls_last("changed_at"), desc("change_id")]


def parse_film_edits(
    title_changes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse catalogue edits into the silver film schema.

    `is_film` indicates whether the title is a valid film after the edit.
    """
    is_valid = (
        silver.is_film_type(settings) & silver.film_reject_reason(settings).isNull()
    )
    is_film = ~col("is_deleted") & is_valid
    return title_changes.withColumns(silver.parse_film_columns(settings)).select(
        *silver.FILM_COLUMNS, is_film.alias("is_film"), "changed_at", "change_id"
    )

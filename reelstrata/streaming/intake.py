"""Ratings feed ingestion: raw rows into bronze, and typed, deduplicated rows into silver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from reelstrata.functions.times import utc_day
from reelstrata.incremental.events import update_rejection_reason, filter_usable_updates
from reelstrata.operators.columns import with_columns_once
from reelstrata.plans.silver import parse_rating_columns
from reelstrata.sources.dumps import with_provenance
from reelstrata.sources.tables import SCHEMAS
from reelstrata.streaming.job import StreamJob
from reelstrata.streaming.timely import UPDATE_SCHEMA, is_timely, timely_updates

_LANDED_SCHEMA = (
    f"{SCHEMAS['rating_updates']}, _source_file string, _ingested_at timestamp"
)


class RatingsIngest(StreamJob):
    """Write raw rows exactly once: valid rows to bronze, however late, the rest to quarantine."""

    def accepted(self) -> DataFrame:
        """Read the feed's bronze table, including provenance columns."""
        return self._appended("bronze", "rating_updates", _LANDED_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Read the rejected rows, with provenance columns and the rejection reason in `outcome`."""
        return self._appended(
            "quarantine", "rating_updates", f"{_LANDED_SCHEMA}, outcome string"
        )

    def read(self) -> DataFrame:
        """Count the ingested rows by arrival day and outcome."""
        stored = (
            self.accepted()
            .withColumn("outcome", lit("accepted"))
            .union(self.quarantined())
        )
        received_day = utc_day(col("received_at")).alias("received_day")
        return stored.groupBy(received_day, "outcome").agg(count("*").alias("n_rows"))

    def _sinks(self, rating_updates: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_cols = parse_rating_columns(self.settings)
        raw = with_provenance(rating_updates, col("_metadata.file_name"))
        typed = with_columns_once(raw, parsed_cols)
        validated = typed.withColumn(
            "outcome", update_rejection_reason(self.settings)
        ).drop(*parsed_cols)
        accepted = validated.filter(col("outcome").isNull()).drop("outcome")
        rejected = validated.filter(col("outcome").isNotNull())
        return {
            "accepted_updates": self._append_to("bronze", "rating_updates", accepted),
            "rejected_updates": self._append_to(
                "quarantine", "rating_updates", rejected
            ),
        }


class DistinctUpdates(StreamJob):
    """Append deduplicated timely updates; quarantine valid rows that arrive too early or late."""

    def read(self) -> DataFrame:
        """Read the typed, deduplicated updates."""
        return self._appended("silver", "timely_updates", UPDATE_SCHEMA)

    def untimely(self) -> DataFrame:
        """Read the quarantined early and late rows, with their arrival times."""
        schema = f"{UPDATE_SCHEMA}, received_at timestamp"
        return self._appended("quarantine", "untimely_updates", schema)

    def _sinks(self, rating_updates: DataFrame) -> dict[str, DataStreamWriter]:
        timely = timely_updates(rating_updates, self.settings)
        valid_updates = filter_usable_updates(rating_updates, self.settings)
        untimely = valid_updates.filter(~is_timely("updated_at", self.settings))
        return {
            "timely_updates": self._append_to("silver", "timely_updates", timely),
            "untimely_updates": self._append_to(
                "quarantine", "untimely_updates", untimely
            ),
        }

"""Streaming activity jobs: daily genre metrics, update bursts and updates after catalogue changes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    session_window,
)
from pyspark.sql.streaming import DataStreamWriter

from reelstrata.functions.statistics import (
    to_exact_decimal,
    sum_exact_partials,
    rounded_ratio,
)
from reelstrata.functions.times import (
    interval,
    microseconds,
    microseconds_between,
    time_slot,
    utc_day,
)
from reelstrata.incremental.live_tables import LAYER
from reelstrata.plans.catalogue import Catalogue, explode_genres
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.merged import RunningSummary
from reelstrata.sources.tables import create_literal_df
from reelstrata.sources.warehouse import Warehouse
from reelstrata.streaming.job import StreamJob, for_each_batch
from reelstrata.streaming.timely import UPDATE_SCHEMA, timely_changes, timely_updates

_MATCH_SCHEMA = (
    "change_id bigint, tconst string, is_deleted boolean, changed_at timestamp,"
    " updated_at timestamp, average_rating double, num_votes int"
)
_SLOTS_PER_WINDOW = 2
_DEFAULT_SALT_BUCKETS = 2
# Tracking the state row count for progress metrics adds a lookup to every write and delete.
_NO_STATE_ROW_COUNT_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
_BURST_METRICS_SCHEMA = "first_at timestamp, last_at timestamp, n_updates bigint, min_rating double, max_rating double"


class DailyGenreActivity(StreamJob):
    """Count on-time updates per UTC day and genre, without waiting for each day to close.

    The stream deduplicates redelivered events. Each micro-batch is pre-aggregated by title and day
    so that hot titles cannot skew the genre join, then merged into the stored summary.
    """

    def __init__(self, warehouse: Warehouse, catalogue: Catalogue):
        super().__init__(warehouse, catalogue.settings)
        genres_df = catalogue.films.select("tconst", "genres")
        self._genres = self._lookup_table("film_genres", genres_df)
        n_updates = F.sum("n_updates")
        rating_sum = sum_exact_partials(col("total"))
        self._days = RunningSummary(
            warehouse,
            LAYER,
            "daily_genre_activity",
            keys=["update_day", "genre"],
            aggregates=[
                n_updates.alias("n_updates"),
                F.max("max_votes").alias("max_votes"),
                rounded_ratio(rating_sum, n_updates).alias("avg_rating"),
                rating_sum.alias("total"),
            ],
            starting_rows=self._title_days(
                create_literal_df(warehouse.spark, UPDATE_SCHEMA)
            ),
        )

    def read(self) -> DataFrame:
        """Return the daily metrics, including days that may still receive updates."""
        return self._days.stored().drop("total")

    def _sinks(self, rating_updates: DataFrame) -> dict[str, DataStreamWriter]:
        updates_df = timely_updates(rating_updates, self.settings)
        return {"daily_genre_activity": for_each_batch(updates_df, self._apply)}

    def _apply(self, batch_id: int, updates_df: DataFrame) -> None:
        if self._days.awaits(batch_id):
            self._days.add(batch_id, self._title_days(updates_df))
        else:
            # The batch was already applied, but it must still run for Spark to commit its state.
            updates_df.write.format("noop").mode("append").save()

    def _title_days(self, updates_df: DataFrame) -> DataFrame:
        daily_df = updates_df.groupBy(
            "tconst", utc_day(col("updated_at")).alias("update_day")
        ).agg(
            count("*").alias("n_updates"),
            F.max("num_votes").alias("max_votes"),
            F.sum(to_exact_decimal(col("average_rating"))).alias("total"),
        )
        return explode_genres(daily_df.join(self._genres, "tconst"))


class UpdateBursts(StreamJob):
    """Detect per-title sessions of at least `min_updates` on-time updates, at most `gap` apart.

    Updates are first repartitioned by title and time slot of length `gap`. Each slot merges locally
    into one session, so even a hot title sends only one row per slot to the final session merge.
    """

    spark_settings = {
        **_NO_STATE_ROW_COUNT_CONFIG,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # This job needs no-data micro-batches to emit the bursts closed by the watermark.
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    }

    def __init__(
        self,
        warehouse: Warehouse,
        settings: Settings = DEFAULTS,
        gap: timedelta = timedelta(minutes=30),
        min_updates: int = 3,
    ):
        super().__init__(warehouse, settings)
        self._gap = gap
        self._min_updates = min_updates

    def closed(self) -> DataFrame:
        """Return the finalized bursts, which on-time updates can no longer extend."""
        return self._appended(
            LAYER, "update_bursts", f"tconst string, {_BURST_METRICS_SCHEMA}"
        )

    def read(self) -> DataFrame:
        """Return closed bursts plus open bursts from the state store. Stop the job first."""
        checkpoint = self._checkpoint("update_bursts")
        if not (checkpoint / "commits").children():
            return self.closed()
        state_df = self.warehouse.spark.read.format("statestore").load(str(checkpoint))
        # State fields are unnamed and positional: the grouping columns, then the aggregates.
        session_field = "session struct<start timestamp, end timestamp>"
        state_schema = (
            f"struct<{session_field}, tconst string, {_BURST_METRICS_SCHEMA}>"
        )
        open_sessions_df = (
            state_df.select(col("value").cast(state_schema))
            .select("value.*")
            .drop("session")
        )
        return self.closed().unionByName(
            open_sessions_df.filter(col("n_updates") >= self._min_updates)
        )

    def _rules(self) -> tuple:
        return self.settings, self._gap, self._min_updates

    def _sinks(self, rating_updates: DataFrame) -> dict[str, DataStreamWriter]:
        bursts_df = (
            timely_updates(rating_updates, self.settings)
            .repartition("tconst", time_slot(col("updated_at"), self._gap))
            .groupBy(session_window("updated_at", interval(self._gap)), "tconst")
            .agg(
                F.min("updated_at").alias("first_at"),
                F.max("updated_at").alias("last_at"),
                count("*").alias("n_updates"),
                F.min("average_rating").alias("min_rating"),
                F.max("average_rating").alias("max_rating"),
            )
            .filter(col("n_updates") >= self._min_updates)
            .drop("session_window")
        )
        return {"update_bursts": self._append_to(LAYER, "update_bursts", bursts_df)}


class UpdatesAfterChanges(StreamJob):
    """Join each on-time catalogue change to its title's on-time updates less than `join_window` later.

    Stream-stream joins cannot be adaptively re-planned for skew, so each title's updates are split
    by time slot and then across `n_lanes` salt buckets. The much rarer changes are replicated to
    every salt bucket of each slot that their join window overlaps. The bucket count is fixed on the
    first run. Each replica adds a state row, so the default does not scale with feed volume or
    partition count.
    """

    feeds = ("rating_updates", "title_changes")
    spark_settings = {**StreamJob.spark_settings, **_NO_STATE_ROW_COUNT_CONFIG}

    def __init__(
        self,
        warehouse: Warehouse,
        settings: Settings = DEFAULTS,
        join_window: timedelta = timedelta(hours=24),
        n_lanes: int | None = None,
    ):
        super().__init__(warehouse, settings)
        self._within = join_window
        self._n_lanes = n_lanes

    def read(self) -> DataFrame:
        """Return one row per matching pair of catalogue change and rating update."""
        return self._appended(LAYER, "updates_after_changes", _MATCH_SCHEMA)

    def _rules(self) -> tuple:
        return self.settings, self._within, self._lanes()

    def _lanes(self) -> int:
        salt_count_file = self._checkpoint("updates_after_changes.lanes")
        if not salt_count_file.exists():
            salt_count_file.create_text(str(self._n_lanes or _DEFAULT_SALT_BUCKETS))
        return self._n_lanes or int(salt_count_file.read_text())

    def _sinks(
        self, rating_updates: DataFrame, title_changes: DataFrame
    ) -> dict[str, DataStreamWriter]:
        changed_at = col("changed_at")
        updated_at = col("updated_at")
        n_salt_buckets = self._lanes()
        slot_duration = self._within / _SLOTS_PER_WINDOW
        salt_columns = {
            "slot": time_slot(updated_at, slot_duration),
            "lane": pmod(
                F.hash(updated_at, "average_rating", "num_votes"), n_salt_buckets
            ),
        }
        updates_df = timely_updates(rating_updates, self.settings).withColumns(
            salt_columns
        )
        first_slot = time_slot(changed_at, slot_duration)
        changes_df = (
            timely_changes(title_changes, self.settings)
            .withColumn(
                "slot", explode(sequence(first_slot, first_slot + _SLOTS_PER_WINDOW))
            )
            .withColumn("lane", explode(lit(list(range(n_salt_buckets)))))
        )
        # Spark evicts state using the interval bound, which follows the session time zone. Pad it by
        # an hour for daylight saving time and use elapsed time for the exact cutoff.
        upper_bound = changed_at + lit(self._within + timedelta(hours=1))
        in_window = updated_at.between(changed_at, upper_bound) & (
            microseconds_between(changed_at, updated_at) < microseconds(self._within)
        )
        keys_match = [
            changes_df[name] == updates_df[name] for name in ("tconst", *salt_columns)
        ]
        joined_df = (
            changes_df.join(updates_df, [*keys_match, in_window])
            .drop(updates_df["tconst"])
            .drop(*salt_columns)
        )
        return {
            "updates_after_changes": self._append_to(
                LAYER, "updates_after_changes", joined_df
            )
        }

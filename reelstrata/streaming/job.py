"""Shared infrastructure for streaming jobs: checkpoints, sinks, triggers and feed replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelstrata.session import configured, partitions_for
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.feeds import arrival_batches, land_in_order, read_inbox
from reelstrata.sources.filesystem import Location
from reelstrata.sources.scratch import create_scratch_folder
from reelstrata.sources.tables import Tables
from reelstrata.sources.warehouse import Warehouse

# Use RocksDB to keep state on executor disks instead of the JVM heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Changelog checkpointing makes the small batches of a long-running job cheap to commit. An
# `availableNow` job checkpoints RocksDB snapshots instead: otherwise every start would replay the
# changelogs row by row, and the state of all partitions would stay in memory until flushed.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


class LateRowsError(RuntimeError):
    """Raised when a file arrives so far out of order that the watermark drops its rows."""


class StreamJob(ABC):
    """Base class for jobs that consume feeds and store their tables and checkpoints in a warehouse.

    A job can be stopped at any time. Restarted on the same warehouse, it resumes from its
    checkpoint without losing or duplicating rows.
    """

    feeds: tuple[str, ...] = ("rating_updates",)
    # An empty micro-batch would only evict old state, which the next non-empty one does anyway.
    spark_settings: Mapping[str, str] = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false"
    }

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        self.warehouse = warehouse
        self.settings = settings

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from storage."""

    @abstractmethod
    def _sinks(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's writers keyed by checkpoint name, given one stream per feed."""

    def start(
        self, streams: Tables, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every `interval`, or with `availableNow` if it is unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        sinks = self._sinks(*[streams[feed] for feed in self.feeds])
        for name in sinks:
            self._insist_on_same_rules(name)
        state_config = {
            **_STATE_STORE_CONFIG,
            _CHANGELOG_CHECKPOINTING_KEY: "true" if interval else "false",
        }
        # A streaming query copies the session config when it starts.
        with configured(self.warehouse.spark, {**state_config, **self.spark_settings}):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=str(self._checkpoint(name))
                )
                for name, sink in sinks.items()
            ]

    def follow(
        self,
        inboxes: Mapping[str, str],
        interval: str | None = None,
        batch_bytes: int | None = None,
    ) -> None:
        """Start the job on the files in each feed's inbox folder and block until it terminates.

        `batch_bytes` limits how much one batch reads from each inbox. If a watermark drops rows,
        the job stops with a `LateRowsError`; on restart, it continues without those rows.
        """
        spark = self.warehouse.spark
        streams = {
            feed: read_inbox(spark, feed, inboxes[feed], batch_bytes)
            for feed in self.feeds
        }
        queries = self.start(streams, interval)
        all_terminated = False
        last_checked = dict.fromkeys(query.id for query in queries)
        try:
            while not all_terminated:
                # Poll with a short timeout so waiting on one query does not mask another's failure.
                all_terminated = all([query.awaitTermination(1) for query in queries])
                for query in queries:
                    last_checked[query.id] = _check_no_late_rows(
                        query, last_checked[query.id]
                    )
        finally:
            for query in queries:
                query.stop()

    def replay(
        self, tables: Tables, n_batches: int = 3, batch_bytes: int | None = None
    ) -> DataFrame:
        """Replay stored feeds through a new job in arrival order and return its result.

        Rows are written to the inboxes in `n_batches` chunks, and the job is restarted between
        chunks. A chunk larger than `batch_bytes` is processed in several micro-batches.
        """
        spark = self.warehouse.spark
        scratch = create_scratch_folder(spark, "inbox")
        inboxes = {feed: scratch.new_folder(feed) for feed in self.feeds}
        feed_dfs = [tables[feed] for feed in self.feeds]
        shuffle_config = {
            "spark.sql.shuffle.partitions": str(max(map(partitions_for, feed_dfs)))
        }
        for batch_dfs in arrival_batches(*feed_dfs, n_batches=n_batches):
            for feed, df in zip(self.feeds, batch_dfs):
                land_in_order(df, inboxes[feed])
            with configured(spark, shuffle_config):
                self.follow(
                    {feed: str(inboxes[feed]) for feed in inboxes}, None, batch_bytes
                )
        return self.read()

    def _rules(self) -> tuple:
        """Return all configuration that the job's persisted state depends on."""
        return (self.settings,)

    def _insist_on_same_rules(self, name: str) -> None:
        rules_file = self._checkpoint(f"{name}.rules")
        rules = repr(self._rules())
        if not rules_file.exists():
            rules_file.create_text(rules)
        elif rules_file.read_text() != rules:
            raise ValueError(
                f"this job was first started under other rules; see {rules_file}"
            )

    def _checkpoint(self, name: str) -> Location:
        return self.warehouse.root / "checkpoints" / name

    def _append_to(self, layer: str, table: str, df: DataFrame) -> DataStreamWriter:
        """Return a Parquet file sink, whose per-batch file log guarantees exactly-once appends."""
        return df.writeStream.format("parquet").option(
            "path", self._folder(layer, table)
        )

    def _appended(self, layer: str, table: str, schema: str) -> DataFrame:
        return self.warehouse.spark.read.schema(schema).parquet(
            self._folder(layer, table)
        )

    def _folder(self, layer: str, table: str) -> str:
        return str(self.warehouse.root / layer / table)

    def _lookup_table(self, table: str, df: DataFrame) -> DataFrame:
        """Get or create a lookup table bucketed by title, avoiding per-batch cleaning and shuffles.

        The table is a snapshot from the job's first start, so a retried batch sees the same rows.
        """
        if self.warehouse.versions("lookup", table):
            return self.warehouse.table("lookup", table)
        return self.warehouse.replace("lookup", table, df, bucket_by=["tconst"])


def for_each_batch(
    df: DataFrame, handler: Callable[[int, DataFrame], None]
) -> DataStreamWriter:
    """Return a writer calling `handler` per micro-batch, numbered from 1 for merged tables."""
    return df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_id + 1, batch_df)
    )


def _check_no_late_rows(query: StreamingQuery, last_checked: str | None) -> str | None:
    """Raise if new progress shows watermark drops; otherwise return its latest timestamp."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.timestamp == last_checked:
        return last_checked
    for progress in query.recentProgress:
        if n_dropped := sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        ):
            raise LateRowsError(
                f"batch {progress.batchId} discarded {n_dropped} timely rows, because their file landed"
                " after files with much later ones; rebuild the job to take them in"
            )
    return last_progress.timestamp

"""Tables updated incrementally from sequential batches, each applied exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, lit, row_number

from reelstrata.operators.joins import filter_by_keys
from reelstrata.operators.keys import Order, first_per_key
from reelstrata.operators.reports import union_all
from reelstrata.sources.filesystem import Location
from reelstrata.sources.warehouse import Version, Warehouse

# Maximum number of uncompacted batches, which limits how many folders a read has to list.
_MAX_PENDING_BATCHES = 32
_BATCHES_SUFFIX = "_batches"


class MergedTable:
    """A merge-on-read table that keeps the first row per key, ordered by `precedence`.

    Parquet cannot be updated in place, and rewriting a large table for a small batch is expensive.
    Each batch is therefore deduplicated by key and stored as a delta, which reads merge with the
    latest snapshot. Once the deltas exceed the snapshot's size, they are compacted into a new one,
    keeping bytes written proportional to bytes ingested. The snapshot is bucketed by key, so joins
    move only the batch's keys, and the snapshot is neither shuffled nor sorted between compactions.

    `starting_rows` is written as batch 0 unless the table already exists. A top-ranked row that
    matches `delete_condition` is a tombstone: it deletes its key and is purged at the next
    compaction. This is only safe for tables where later batches always take precedence.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        keys: Sequence[str],
        precedence: Order,
        starting_rows: DataFrame,
        delete_condition: Column | None = None,
    ):
        self._warehouse = warehouse
        self._copies = (layer, name)
        self._batches = (layer, name + _BATCHES_SUFFIX)
        self._keys = list(keys)
        self._precedence = precedence
        self._deletes = delete_condition
        self._columns = starting_rows.columns
        if not warehouse.versions(*self._copies):
            warehouse.write(*self._copies, starting_rows, 0, bucket_by=self._keys)

    def awaits(self, batch_id: int) -> bool:
        """Return whether the batch still needs to be merged."""
        return _is_next_batch(batch_id, self._parts()[-1].number)

    def merge(
        self, batch_id: int, batch_df: DataFrame, only: DataFrame | None = None
    ) -> None:
        """Upsert a batch, skipping it if it has already been merged.

        `only` is an optional allowlist of keys and must contain no duplicates. It is joined after
        the batch is deduplicated, so a hot key cannot skew the join.
        """
        if not self.awaits(batch_id):
            return
        deduped_df = first_per_key(
            batch_df.select(*self._columns), self._keys, self._precedence
        )
        if only is not None:
            deduped_df = deduped_df.join(only.select(*self._keys), self._keys).select(
                *self._columns
            )
        self._warehouse.write(*self._batches, deduped_df, batch_id)
        snapshot, *deltas = self._parts()
        exceeds_snapshot_size = (
            sum(delta.folder.size() for delta in deltas) > snapshot.folder.size()
        )
        if exceeds_snapshot_size or len(deltas) >= _MAX_PENDING_BATCHES:
            self.compact()

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with its deltas."""
        snapshot, *deltas = self._parts()
        df = self._warehouse.read(snapshot)
        if deltas:
            delta_df = self._warehouse.scan(*deltas)
            candidates_df = union_all(
                [
                    delta_df,
                    filter_by_keys(df, delta_df.select(*self._keys), "left_semi"),
                ]
            )
            unchanged_df = filter_by_keys(df, delta_df.select(*self._keys), "left_anti")
            df = union_all(
                [
                    first_per_key(candidates_df, self._keys, self._precedence),
                    unchanged_df,
                ]
            )
        return df if self._deletes is None else df.filter(~self._deletes)

    def last_touched(self) -> DataFrame:
        """Return the keys in the latest batch."""
        return self._warehouse.scan(self._last_batch()).select(*self._keys)

    def last_transition(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest batch's before and after images, flagged `was_current` and `is_current`.

        Unchanged rows have both flags set. Pass `keys` to cover a superset of the batch's keys.
        """
        last_batch = self._last_batch()
        keys_df = self.last_touched() if keys is None else keys
        snapshot, *deltas = self._parts(last_batch.number - 1)
        previous_dfs = [
            filter_by_keys(self._warehouse.read(snapshot), keys_df, "left_semi")
        ]
        if deltas:
            previous_dfs.append(
                self._warehouse.scan(*deltas).join(keys_df, self._keys, "left_semi")
            )
        batch_df = self._warehouse.scan(last_batch).withColumn("is_old", lit(False))
        candidates_df = union_all(
            [union_all(previous_dfs).withColumn("is_old", lit(True)), batch_df]
        )
        # Each key has at most one row in the snapshot and one in each subsequent batch.
        rank_window = Window.partitionBy(*self._keys).orderBy(
            *self._precedence, desc("is_old")
        )
        running_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        flagged_df = candidates_df.select(
            *self._columns,
            (col("is_old") & (count_if("is_old").over(running_window) == 1)).alias(
                "was_current"
            ),
            (row_number().over(rank_window) == 1).alias("is_current"),
        )
        return flagged_df.filter(col("was_current") | col("is_current"))

    def compact(self) -> None:
        """Write the current rows as a new snapshot. The previous state remains readable."""
        snapshot, *deltas = self._parts()
        if deltas:
            batch_id = deltas[-1].number
            self._warehouse.write(
                *self._copies, self.read(), batch_id, bucket_by=self._keys
            )
            self._warehouse.discard_own(*self._copies, before=snapshot.number)
            self._warehouse.discard_own(*self._batches, before=deltas[0].number)

    def _last_batch(self) -> Version:
        return self._warehouse.versions(*self._batches)[-1]

    def _parts(self, as_of_batch_id: int | None = None) -> list[Version]:
        """Return the latest snapshot and its subsequent deltas, optionally as of a given batch."""

        def list_versions(table: tuple[str, str]) -> list[Version]:
            versions = self._warehouse.versions(*table)
            return [
                v
                for v in versions
                if as_of_batch_id is None or v.number <= as_of_batch_id
            ]

        snapshot = list_versions(self._copies)[-1]
        return [
            snapshot,
            *[
                delta
                for delta in list_versions(self._batches)
                if delta.number > snapshot.number
            ],
        ]


class RunningSummary:
    """A small table of running aggregates per key, published after every batch.

    The `aggregates` must support re-aggregating their own output, as sum and max do.
    `starting_rows` is aggregated as batch 0 unless the table already exists.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        keys: Sequence[str],
        aggregates: Sequence[Column],
        starting_rows: DataFrame,
    ):
        self._warehouse = warehouse
        self._table = (layer, name)
        self._keys = keys
        self._aggregates = aggregates
        if not warehouse.versions(*self._table):
            self._publish(0, starting_rows)

    def awaits(self, batch_id: int) -> bool:
        """Return whether the batch still needs to be applied."""
        return _is_next_batch(
            batch_id, self._warehouse.versions(*self._table)[-1].number
        )

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Aggregate a batch into the summary, skipping it if it has already been applied."""
        if self.awaits(batch_id):
            self._publish(batch_id, union_all([self.stored(), batch_df]))
            self._warehouse.discard_own(*self._table, before=batch_id - 1)

    def stored(self) -> DataFrame:
        """Return the latest published summary."""
        return self._warehouse.table(*self._table)

    def _publish(self, batch_id: int, df: DataFrame) -> None:
        summary_df = df.groupBy(*self._keys).agg(*self._aggregates)
        self._warehouse.replace(*self._table, summary_df, number=batch_id)


def find_superseded_folders(warehouse: Warehouse, layer: str) -> list[Location]:
    """List the obsolete folders that previous runs left in a layer's merged tables.

    A table's last two snapshots and subsequent batches are excluded, as a restart still needs them.
    """
    folders = []
    for table in warehouse.tables(layer):
        snapshots = (
            [] if table.endswith(_BATCHES_SUFFIX) else warehouse.versions(layer, table)
        )
        if len(snapshots) > 1:
            folders += warehouse.superseded(layer, table, snapshots[-2].number)
            folders += warehouse.superseded(
                layer, table + _BATCHES_SUFFIX, snapshots[-2].number + 1
            )
    return folders


def _is_next_batch(batch_id: int, last_applied_id: int) -> bool:
    """Return True for the next batch and False for one already applied. Raise on a gap in IDs."""
    if batch_id > last_applied_id + 1:
        raise ValueError(
            f"batch {batch_id} cannot be applied before batch {last_applied_id + 1}"
        )
    return batch_id > last_applied_id

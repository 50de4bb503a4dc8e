"""The three warehouse layers: their tables, join keys and storage metadata.

Each build is a *run* with a unique number, which is also the version of the tables it writes.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from reelstrata.operators import profiling
from reelstrata.operators.reports import union_with_label
from reelstrata.session import run_concurrently
from reelstrata.sources.dumps import DUMPS
from reelstrata.sources.tables import Tables
from reelstrata.sources.warehouse import Version, Warehouse


@dataclass(frozen=True)
class Layer:
    """A warehouse layer: its name, its tables and their join keys.

    Tables are bucketed by join key, except those in `unbucketed`, where a hot key could cause skew.
    """

    name: str
    keys: Mapping[str, str]
    unbucketed: tuple[str, ...]

    def write(
        self, warehouse: Warehouse, tables: Tables, run_number: int
    ) -> dict[str, Version]:
        """Write the given tables concurrently without publishing them."""
        warehouse.create_layer(self.name)
        writes = [
            partial(
                warehouse.write,
                self.name,
                table,
                df,
                run_number,
                bucket_by=self.buckets_of(table),
            )
            for table, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(warehouse.spark, writes)))

    def store(
        self, warehouse: Warehouse, tables: Tables, run_number: int
    ) -> dict[str, DataFrame]:
        """Write the run's remaining tables, then publish the whole layer."""
        self.write(warehouse, tables, run_number)
        return self.read(warehouse)

    def read(self, warehouse: Warehouse, runs_back: int = 0) -> dict[str, DataFrame]:
        """Return all tables from the latest finished run, keyed by name.

        Readers, including SQL queries, see a consistent snapshot even if a later run is in progress
        or has failed. `runs_back` reads an earlier finished run instead, if it has not expired.
        """
        finished = self.finished_runs(warehouse)
        if len(finished) <= runs_back:
            raise LookupError(
                f"{warehouse.root} has {len(finished)} finished {self.name} runs"
            )
        open_table = warehouse.read if runs_back else warehouse.publish
        return {version.table: open_table(version) for version in finished[runs_back]}

    def finished_runs(self, warehouse: Warehouse) -> list[list[Version]]:
        """Return the table versions of each run that wrote the whole layer, newest first."""
        versions_by_run = defaultdict(dict)
        for table in self.keys:
            for version in warehouse.versions(self.name, table):
                versions_by_run[version.number][table] = version
        runs = (
            list(versions_by_run[run].values())
            for run in sorted(versions_by_run, reverse=True)
        )
        return [versions for versions in runs if len(versions) == len(self.keys)]

    def buckets_of(self, table: str) -> list[str]:
        """Return the table's bucketing columns, if any."""
        return [] if table in self.unbucketed else [self.keys[table]]

    def last_run(self, warehouse: Warehouse) -> int | None:
        """Return the latest run that started writing this layer."""
        started_runs = (warehouse.last_begun(self.name, table) for table in self.keys)
        return max((run for run in started_runs if run is not None), default=None)

    def written_by(self, warehouse: Warehouse) -> dict[str, int | None]:
        """Map each table to the latest run that finished writing it."""
        return {
            table: max(
                (v.number for v in warehouse.versions(self.name, table)), default=None
            )
            for table in self.keys
        }

    def finished_by(self, warehouse: Warehouse) -> int | None:
        """Return the layer's latest started run if it finished every table, otherwise None."""
        run_number = self.last_run(warehouse)
        return (
            run_number
            if set(self.written_by(warehouse).values()) == {run_number}
            else None
        )

    def sizes(self, tables: Tables) -> DataFrame:
        """Return the row count and distinct key count of each table in the layer."""
        counts = {
            table: tables[table].agg(
                count("*").alias("n_rows"), count_distinct(key).alias("n_keys")
            )
            for table, key in self.keys.items()
        }
        return union_with_label("table_name", counts)


BRONZE = Layer(
    "bronze",
    {dump.table: dump.key for dump in DUMPS},
    unbucketed=tuple(dump.table for dump in DUMPS),
)
SILVER = Layer(
    "silver",
    {
        "movies": "tconst",
        "ratings": "tconst",
        "movie_genre_bridge": "tconst",
        "movie_director_bridge": "tconst",
        "names": "nconst",
    },
    unbucketed=("movie_director_bridge",),
)
GOLD = Layer(
    "gold",
    {
        "dim_movie": "tconst",
        "dim_director": "nconst",
        "bridge_movie_genre": "tconst",
        "bridge_movie_director": "tconst",
        "fact_movie_ratings": "tconst",
    },
    unbucketed=("bridge_movie_director",),
)
LAYERS = (BRONZE, SILVER, GOLD)


def get_next_run_number(warehouse: Warehouse) -> int:
    """Return one more than the highest run number started in any layer, or 1 if there is none."""
    return max(layer.last_run(warehouse) or 0 for layer in LAYERS) + 1


def build_inventory(
    warehouse: Warehouse, layers: tuple[Layer, ...] = LAYERS
) -> DataFrame:
    """List every stored table in the layers, with its row count and the run that wrote it."""

    def describe_version(version: Version) -> DataFrame:
        written_by_run = lit(version.number).alias("written_by_run")
        return warehouse.scan(version).agg(count("*").alias("n_rows"), written_by_run)

    def describe_layer(layer: Layer) -> DataFrame:
        latest_versions = (
            warehouse.versions(layer.name, table)[-1] for table in layer.keys
        )
        return union_with_label(
            "table_name",
            {version.table: describe_version(version) for version in latest_versions},
        )

    return union_with_label(
        "layer", {layer.name: describe_layer(layer) for layer in layers}
    )


def preview(warehouse: Warehouse, layers: tuple[Layer, ...] = LAYERS) -> DataFrame:
    """Read each table in the layers by name and return up to five arbitrary rows as text lines."""

    def preview_layer(layer: Layer) -> DataFrame:
        tables = layer.read(warehouse)
        return union_with_label(
            "table_name", {name: profiling.preview(df) for name, df in tables.items()}
        )

    return union_with_label(
        "layer", {layer.name: preview_layer(layer) for layer in layers}
    )

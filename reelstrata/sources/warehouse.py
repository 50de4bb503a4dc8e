"""Versioned Parquet tables, organized by layer under one root folder.

A table is replaced by writing a new folder, `<root>/<layer>/<table>/v<number>-<token>`, adding a
commit marker and pointing the catalog at it. A failed write leaves the previous version readable
and is never treated as committed. A new session can discover every table from storage alone.
"""

import json
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelstrata.sources.filesystem import Location, OwnFolder
from reelstrata.sources.scratch import create_scratch_folder

_COMMIT_MARKER = "_FINISHED"
_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]{10})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """A committed version of a table."""

    layer: str
    table: str
    number: int
    folder: Location

    @cached_property
    def definition(self) -> dict[str, str]:
        """The commit metadata: the `columns` DDL, the `layout` clause and the data `location`."""
        return {
            "location": str(self.folder),
            **json.loads((self.folder / _COMMIT_MARKER).read_text()),
        }

    @property
    def is_bucketed(self) -> bool:
        """Whether this version is bucketed by a key."""
        return "CLUSTERED BY" in self.definition["layout"]

    @property
    def is_partitioned(self) -> bool:
        """Whether this version is partitioned by a column."""
        return "PARTITIONED BY" in self.definition["layout"]


class Warehouse:
    """A single-writer store of tables under `root`, registered as `<prefix><layer>.<table>`.

    Tables bucketed on the same key join without a shuffle. `buckets` should be large enough that a
    single task can process one bucket of the largest table; it defaults to the session's number of
    shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.prefix = prefix
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._own_folders: dict[str, OwnFolder] = {}
        self._known_layers: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int | None = None) -> "Warehouse":
        """Create an empty, uniquely prefixed warehouse whose files are deleted on application exit."""
        root = create_scratch_folder(spark, "warehouse")
        return cls(spark, str(root), f"scratch_{uuid4().hex[:12]}_", buckets)

    def name(self, layer: str, table: str) -> str:
        """Return the schema-qualified table name."""
        return f"{self.prefix}{layer}.{table}"

    def create_layer(self, layer: str) -> None:
        """Create the layer's schema in the catalog if it does not exist."""
        if layer not in self._known_layers:
            self.spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
                {"name": self.prefix + layer, "location": str(self.root / layer)},
            )
            self._known_layers.add(layer)

    def begin(self, layer: str, table: str, number: int) -> OwnFolder:
        """Create the folder for a new version, which is uncommitted until its marker is written."""
        folder = (self.root / layer / table).new_folder(
            f"v{number:010d}-{uuid4().hex[:8]}"
        )
        self._own_folders[str(folder)] = folder
        return folder

    def write(
        self,
        layer: str,
        table: str,
        rows: DataFrame,
        number: int | None = None,
        bucket_by: Sequence[str] = (),
        partition_by: str | None = None,
        unmoved: DataFrame | None = None,
    ) -> Version:
        """Write and commit `rows` as version `number`, which defaults to the next version.

        `unmoved` holds additional rows from an identically bucketed version, which are written
        without a shuffle. The catalog does not point to the new version until `publish` is called.
        """
        if number is None:
            number = (self.last_begun(layer, table) or 0) + 1
        folder = self.begin(layer, table, number)
        layout_clauses = []
        if bucket_by:
            rows = rows.repartition(self.buckets, *bucket_by)
        if unmoved is not None:
            rows = rows.unionByName(unmoved)
        writer = rows.write.format("parquet").mode("append").option("path", str(folder))
        if partition_by:
            writer = writer.partitionBy(partition_by)
            layout_clauses.append(f"PARTITIONED BY (`{partition_by}`)")
        if bucket_by:
            # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
            temp_table = self._draft_name(layer)
            writer.bucketBy(self.buckets, *bucket_by).sortBy(*bucket_by).saveAsTable(
                temp_table
            )
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": temp_table})
            key_sql = f"(`{'`, `'.join(bucket_by)}`)"
            layout_clauses.append(
                f"CLUSTERED BY {key_sql} SORTED BY {key_sql} INTO {self.buckets} BUCKETS"
            )
        else:
            writer.save()
        _commit_version(folder, rows, layout=" ".join(layout_clauses))
        return Version(layer, table, number, folder)

    def replace(self, layer: str, table: str, rows: DataFrame, **options) -> DataFrame:
        """Replace the whole table and return the stored result. `options` are passed to `write`."""
        return self.publish(self.write(layer, table, rows, **options))

    def adopt(self, layer: str, table: str, path: str, number: int) -> None:
        """Register existing Parquet files as a table version without copying them."""
        df = self.spark.read.parquet(path)
        location = str(Location(self.spark, path).absolute())
        _commit_version(
            self.begin(layer, table, number), df, layout="", location=location
        )

    def table(self, layer: str, table: str) -> DataFrame:
        """Read the latest committed version through the catalog, updating the entry if stale."""
        versions = self.versions(layer, table)
        if not versions:
            raise LookupError(
                f"{layer}.{table} has no finished version below {self.root}"
            )
        return self.publish(versions[-1])

    def publish(self, version: Version) -> DataFrame:
        """Point the catalog entry at `version`, if needed, and return the table.

        An unpartitioned table with unchanged schema and bucketing is repointed in a single step, so
        its name always resolves.
        """
        name = self.name(version.layer, version.table)
        definition = version.definition
        ddl_hash = zlib.crc32(
            f"{definition['columns']} {definition['layout']}".encode()
        )
        comment = f"version {version.folder.name} of shape {ddl_hash:08x}"
        catalog = self.spark.catalog
        entry = catalog.getTable(name) if catalog.tableExists(name) else None
        if entry is None:
            self._create_entry(name, version, comment)
        elif entry.tableType != "EXTERNAL":
            raise ValueError(f"{name} belongs to something else; choose another prefix")
        elif entry.description != comment:
            sql_args = {
                "name": name,
                "location": definition["location"],
                "comment": comment,
            }
            if (entry.description or "").endswith(
                f"{ddl_hash:08x}"
            ) and not version.is_partitioned:
                for clause in (
                    "LOCATION :location",
                    "TBLPROPERTIES ('comment' = :comment)",
                ):
                    self.spark.sql(
                        f"ALTER TABLE IDENTIFIER(:name) SET {clause}", sql_args
                    )
            else:
                self.spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)
                self._create_entry(name, version, comment)
        return self.spark.table(name)

    def scan(self, *versions: Version) -> DataFrame:
        """Read the given versions directly from their Parquet files. They must share a schema."""
        reader = self.spark.read.schema(versions[0].definition["columns"])
        return reader.parquet(*[version.definition["location"] for version in versions])

    def read(self, version: Version) -> DataFrame:
        """Read a version, published or not, preserving its bucketing metadata for joins."""
        if not version.is_bucketed:
            return self.scan(version)
        # Spark only gets bucketing metadata from the catalog. The plan stays valid after the drop.
        temp_table = self._draft_name(version.layer)
        self._create_entry(temp_table, version, "")
        df = self.spark.table(temp_table)
        self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": temp_table})
        return df

    def tables(self, layer: str) -> list[str]:
        """List the names of the tables that have a folder in the layer."""
        return [folder.name for folder in (self.root / layer).children()]

    def versions(self, layer: str, table: str) -> list[Version]:
        """List the table's committed versions, oldest first."""
        all_versions = (
            Version(layer, table, *entry) for entry in self._begun(layer, table)
        )
        return [
            version
            for version in all_versions
            if (version.folder / _COMMIT_MARKER).exists()
        ]

    def last_begun(self, layer: str, table: str) -> int | None:
        """Return the highest version number, including uncommitted versions."""
        return max((number for number, _ in self._begun(layer, table)), default=None)

    def superseded(
        self, layer: str, table: str, before: int | None = None
    ) -> list[Location]:
        """List version folders older than `before`, which defaults to the latest committed version."""
        if before is None:
            before = max(
                (version.number for version in self.versions(layer, table)), default=0
            )
        return [
            folder for number, folder in self._begun(layer, table) if number < before
        ]

    def discard_own(self, layer: str, table: str, before: int) -> None:
        """Delete the `superseded` folders created by this instance. Others need manual cleanup."""
        for folder in map(str, self.superseded(layer, table, before)):
            if folder in self._own_folders:
                self._own_folders.pop(folder).remove()

    def _begun(self, layer: str, table: str) -> list[tuple[int, Location]]:
        folders = (self.root / layer / table).children()
        matches = (
            (_VERSION_FOLDER_PATTERN.fullmatch(folder.name), folder)
            for folder in folders
        )
        return [(int(match[1]), folder) for match, folder in matches if match]

    def _draft_name(self, layer: str) -> str:
        self.create_layer(layer)
        return self.name(layer, f"draft_{uuid4().hex[:12]}")

    def _create_entry(self, name: str, version: Version, comment: str) -> None:
        self.create_layer(version.layer)
        definition = version.definition
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({definition['columns']}) USING parquet"
            f" {definition['layout']} LOCATION :location COMMENT :comment",
            {"name": name, "location": definition["location"], "comment": comment},
        )
        if version.is_partitioned:
            self.spark.catalog.recoverPartitions(name)


def _commit_version(folder: Location, rows: DataFrame, **metadata: str) -> None:
    """Write the commit marker. It includes the schema because an empty table has no data files."""
    schema_ddl = rows.schema.toNullable().toDDL()
    (folder / _COMMIT_MARKER).create_text(
        json.dumps({"columns": schema_ddl, **metadata})
    )

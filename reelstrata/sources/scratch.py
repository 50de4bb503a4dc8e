"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelstrata.sources.filesystem import Location, OwnFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelstrata-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = Location(spark, get_checkpoint_folder(spark)).new_folder(
        f"{prefix}-{uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


class ScratchTable:
    """A DataFrame materialized in its own scratch folder, which iterative jobs can delete early."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "table")
        rows.write.mode("append").parquet(str(self._folder))
        self.rows = spark.read.schema(rows.schema).parquet(str(self._folder))

    def free(self) -> None:
        """Delete the files. No query that depends on `rows` may run afterwards."""
        self._folder.remove()

    def replaced_by(self, rows: DataFrame) -> "ScratchTable":
        """Materialize `rows`, which may depend on this table, then delete this table's files."""
        new_table = ScratchTable(rows)
        self.free()
        return new_table


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage and gives the planner accurate size statistics for downstream joins.
    """
    return ScratchTable(rows).rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Return a reliable checkpoint of the DataFrame, preserving its partitioning and ordering."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()

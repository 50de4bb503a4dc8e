"""Delivery validation queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.sources.deliveries import validate_files
from reelstrata.sources.tables import TableFolder


def dump_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivered file's header and field counts before it replaces a bronze table."""
    return validate_files(TableFolder(spark, folder)["dump_lines"])

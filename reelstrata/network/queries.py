"""Co-director network jobs that use a folder of input tables as the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from reelstrata.plans import queries as layers

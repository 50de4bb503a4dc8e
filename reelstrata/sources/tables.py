"""Input table schemas and a reader for folders of Parquet tables."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

Tables = Mapping[str, DataFrame]

_TITLE_SCHEMA = (
    "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string,"
    " startYear string, endYear string, runtimeMinutes string, genres string"
)
_RATING_SCHEMA = "tconst string, averageRating string, numVotes string"

SCHEMAS = {
    "title_basics": _TITLE_SCHEMA,
    "title_ratings": _RATING_SCHEMA,
    "title_crew": "tconst string, directors string, writers string",
    "name_basics": (
        "nconst string, primaryName string, birthYear string, deathYear string,"
        " primaryProfession string, knownForTitles string"
    ),
    "rating_updates": f"{_RATING_SCHEMA}, updated_at timestamp, received_at timestamp",
    "title_changes": (
        f"change_id bigint, {_TITLE_SCHEMA}, is_deleted boolean, changed_at timestamp,"
        " received_at timestamp"
    ),
    "dump_lines": "delivery_id bigint, file_name string, line_no bigint, line_text string",
    "allowed_genres": "genre string",
}


class TableFolder(Mapping[str, DataFrame]):
    """A mapping of input table names to DataFrames, read lazily from `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        """Return the table's path, which may be a single file or a folder of part files."""
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals, avoiding `createDataFrame`'s Python workers."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    struct_array = array(*structs).cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(struct_array))

"""The four catalogue dumps: gzipped TSV files with a header and no quoting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp


@dataclass(frozen=True)
class Dump:
    """A dump's target bronze table, source file name and the columns required for cleaning."""

    table: str
    file_name: str
    required: tuple[str, ...]

    @property
    def key(self) -> str:
        """The expected primary key column."""
        return self.required[0]


TITLES = Dump(
    "title_basics",
    "title.basics.tsv.gz",
    ("tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres"),
)
RATINGS = Dump(
    "title_ratings", "title.ratings.tsv.gz", ("tconst", "averageRating", "numVotes")
)
CREW = Dump("title_crew", "title.crew.tsv.gz", ("tconst", "directors"))
NAMES = Dump("name_basics", "name.basics.tsv.gz", ("nconst", "primaryName"))
DUMPS = (TITLES, RATINGS, CREW, NAMES)

PROVENANCE_COLUMNS = ("_source_file", "_ingested_at")

# Spark disables quoting by using NUL as the quote character, which corrupts fields that start with
# NUL. Use a line feed instead, since it can never appear within a field.
_NO_QUOTE = "\n"


def read_dump(spark: SparkSession, path: str, quote: str | None = None) -> DataFrame:
    """Read a dump file, or a folder of part files, with every header column as a string.

    Quotes, backslashes, spaces and the missing-value marker are preserved, and empty fields become
    null. Part files with mismatched headers fail the read instead of misaligning columns. Set
    `quote` only for files with quoted fields.
    """
    quote = quote or _NO_QUOTE
    return spark.read.csv(path, sep="\t", header=True, quote=quote, enforceSchema=False)


def with_provenance(df: DataFrame, source_file: Column) -> DataFrame:
    """Add the source file and ingestion timestamp columns."""
    return df.withColumns(
        dict(zip(PROVENANCE_COLUMNS, (source_file, current_timestamp())))
    )


def without_provenance(df: DataFrame) -> DataFrame:
    """Drop the provenance columns, leaving only the source columns."""
    return df.drop(*PROVENANCE_COLUMNS)

"""Corpus input schemas and helpers for keying, joining and deduplicating documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnull, struct, xxhash64

from reelstrata.operators.joins import lookup
from reelstrata.operators.keys import first_per_key

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table defined in `SCHEMAS` from `<input_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def null_safe_key(column_name: str) -> Column:
    """Wrap a column in a non-null struct so that nulls group and join like any other value."""
    return struct(col(column_name).alias("value"))


def join_findings(
    documents: DataFrame, findings: DataFrame, *aggregations: Column
) -> DataFrame:
    """Aggregate `findings` by `doc_id` and left join them to `documents` on a null-safe key."""
    doc_key = null_safe_key("doc_id").alias("doc_key")
    aggregated = findings.groupBy(doc_key).agg(*aggregations)
    return lookup(documents.select("*", doc_key), aggregated, "doc_key", "left").drop(
        "doc_key"
    )


def document_key(documents: DataFrame) -> Column:
    """Build a `doc_key` that distinguishes documents even when their ids are null or duplicated.

    The key is never null. It sorts by `doc_id`, nulls last, then by a digest of text and source.
    """
    hashes = [
        xxhash64(name) for name in ("text", "source") if name in documents.columns
    ]
    key = struct(isnull("doc_id"), "doc_id", xxhash64(*hashes))
    # Make the fields nullable to match a stored key; otherwise joining to one casts and reshuffles.
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return key.cast(
        f"struct<unnamed: boolean, doc_id: {id_type}, digest: bigint>"
    ).alias("doc_key")


def key_documents(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_key`, nesting its columns in a `row` struct to avoid name clashes."""
    return documents.select(document_key(documents), struct("*").alias("row"))


def deduplicate_by_key(keyed_documents: DataFrame) -> DataFrame:
    """Deterministically keep one row per `doc_key` from the output of `key_documents`."""
    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    return first_per_key(keyed_documents, ["doc_key"], [tiebreaker])

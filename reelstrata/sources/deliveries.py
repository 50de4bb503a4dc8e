"""Checking and reading untidy deliveries, each landed in a folder `delivery_id=<number>`.

Deliveries are handled together in one job, however many there are. Files are seen as *numbered
lines*: rows of `line_no` and `line_text`, whose other columns say which file they belong to.
"""

import re
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    url_decode,
    when,
)

from reelstrata.functions.statistics import total
from reelstrata.operators.joins import lookup
from reelstrata.session import run_concurrently
from reelstrata.sources.dumps import DUMPS, Dump
from reelstrata.sources.filesystem import Location
from reelstrata.sources.scratch import materialize

_DELIVERY_PATTERN = r"delivery_id=(-?[0-9]+)"
# Captures the delivery ID and its top-level entry: a dump file or a folder of part files.
_LANDED_PATH_PATTERN = rf".*/{_DELIVERY_PATTERN}/([^/]+)"
_BLANK_LINE_PATTERN = r"\A[ \t]*\z"
_MANIFEST_SCHEMA = pa.schema(
    {
        "delivery_id": "int64",
        "file_name": "string",
        "status": "string",
        "size_bytes": "int64",
    }
)


def build_landing_manifest(spark: SparkSession, landing_path: str) -> DataFrame:
    """Build a manifest of the present, missing and unexpected files in each delivery.

    Only file system listings are read, several folders at a time. Unlike Spark's readers, these
    include the empty, hidden and partially copied files that this check is meant to detect.
    """
    expected_files = [dump.file_name for dump in DUMPS]
    folders = [
        f
        for f in Location(spark, landing_path).children()
        if re.fullmatch(_DELIVERY_PATTERN, f.name)
    ]

    def check_delivery(folder: Location) -> list[tuple]:
        delivery_id = int(folder.name.partition("=")[2])
        sizes = folder.child_sizes()
        statuses = dict.fromkeys(sizes, "unexpected")
        statuses |= {
            name: "present" if name in sizes else "missing" for name in expected_files
        }
        return [
            (delivery_id, name, status, sizes.get(name))
            for name, status in statuses.items()
        ]

    listings = run_concurrently(
        spark, [partial(check_delivery, folder) for folder in folders]
    )
    rows = [
        dict(zip(_MANIFEST_SCHEMA.names, row))
        for listing in listings
        for row in listing
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _MANIFEST_SCHEMA))


def read_landed_lines(
    spark: SparkSession,
    landing_path: str,
    dumps: Sequence[Dump] | None = None,
    delivery_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Read delivered gzip files as numbered lines, optionally filtered by dump or delivery.

    Gzip is not splittable, so one task reads each file and `line_no` increases monotonically within
    it, though not from 1. The result is materialized so that each file is decompressed once,
    downstream stages can split it, and line numbers stay stable across those stages.
    """
    path = col("_metadata.file_path")
    delivery_id, file_name = _parse_landed_path(
        url_decode(replace(path, lit("+"), lit("%2B")))
    )
    predicate = (
        delivery_id.isNotNull()
        if delivery_ids is None
        else delivery_id.isin(*delivery_ids)
    )
    if dumps is not None:
        predicate &= file_name.isin([dump.file_name for dump in dumps])
    raw_df = spark.read.text(
        landing_path, recursiveFileLookup=True, pathGlobFilter="*.gz"
    ).filter(predicate)
    lines_df = raw_df.select(
        delivery_id,
        file_name,
        col("_metadata.file_name").alias("piece"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line_text"),
    )
    return materialize(lines_df)


def read_delivered(spark: SparkSession, landing_path: str, dump: Dump) -> DataFrame:
    """Read a dump's required columns from every delivery, using each file's own header."""
    parsed_df = parse_fields_by_header(
        read_landed_lines(spark, landing_path, [dump]), dump.required
    )
    return parsed_df.select(
        "delivery_id", col("file_name").alias("source_file"), *dump.required
    )


def parse_fields_by_header(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split numbered lines on tabs and select `columns` by their position in each file's header.

    Blank lines are skipped. A field is null if it is empty, past the end of a short line, or
    missing from the header. All other values are kept as raw strings.
    """
    file_keys = _file_keys(lines_df)
    header = split(min_by("line_text", "line_no"), "\t")
    positions = array(
        *[array_position(header, name).cast("int") - 1 for name in columns]
    )
    headers_df = lines_df.groupBy(*file_keys).agg(
        F.min("line_no").alias("header_no"), positions.alias("positions")
    )
    records_df = (
        lookup(
            lines_df.filter(~col("line_text").rlike(_BLANK_LINE_PATTERN)),
            headers_df,
            file_keys,
        )
        .filter(col("line_no") > col("header_no"))
        .withColumn("fields", split("line_text", "\t"))
    )
    field_exprs = [
        nullif(get("fields", col("positions")[index]), lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    return records_df.select(*file_keys, *field_exprs)


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Return one validation result per file, with missing columns and malformed line counts.

    A file is loadable if it is one of the four dumps, has every required column and contains at
    least one data row.
    """
    file_keys = _file_keys(lines_df)
    text = col("line_text")
    is_blank = text.rlike(_BLANK_LINE_PATTERN)
    n_fields = octet_length(text) - octet_length(replace(text, lit("\t"))) + 1
    # Aggregate each file by (is_blank, n_fields) in one pass. The header is one group's first line.
    line_stats_df = lines_df.groupBy(
        *file_keys, is_blank.alias("is_blank"), n_fields.alias("n_fields")
    ).agg(
        count("*").alias("n_lines"),
        F.min(struct("line_no", "line_text")).alias("first_line"),
    )
    header_columns = split("header.line_text", "\t")
    n_body_lines = col("n_lines") - (col("first_line") == col("header")).cast("int")
    is_data_row = ~col("is_blank")
    field_count_diff = col("n_fields") - size(header_columns)
    count_filters = {
        "n_rows": is_data_row,
        "n_blank": ~is_data_row,
        "n_short": is_data_row & (field_count_diff < 0),
        "n_long": is_data_row & (field_count_diff > 0),
    }
    file_stats_df = (
        line_stats_df.withColumn(
            "header", F.min("first_line").over(Window.partitionBy(*file_keys))
        )
        .groupBy(*file_keys, "header")
        .agg(
            *[
                total(when(cond, n_body_lines)).alias(name)
                for name, cond in count_filters.items()
            ]
        )
    )
    file_name = col("file_name")
    required_columns = coalesce(
        *[when(file_name == dump.file_name, lit(list(dump.required))) for dump in DUMPS]
    )
    missing_columns = concat_ws(",", array_except(required_columns, header_columns))
    return file_stats_df.select(
        *file_keys,
        size(header_columns).alias("n_columns"),
        missing_columns.alias("missing_columns"),
        *count_filters,
        (
            required_columns.isNotNull() & (missing_columns == "") & (col("n_rows") > 0)
        ).alias("is_loadable"),
    )


def _parse_landed_path(path: Column) -> tuple[Column, Column]:
    delivery_id = regexp_extract(path, _LANDED_PATH_PATTERN, 1).try_cast("bigint")
    file_name = regexp_extract(path, _LANDED_PATH_PATTERN, 2)
    return delivery_id.alias("delivery_id"), file_name.alias("file_name")


def _file_keys(lines_df: DataFrame) -> list[str]:
    return [name for name in lines_df.columns if name not in ("line_no", "line_text")]

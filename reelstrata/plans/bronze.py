"""Bronze layer: the four raw dumps, stored unmodified so that cleaning can always be rerun."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    length,
    lit,
    struct,
)

from reelstrata.functions.parsing import MISSING_MARKER
from reelstrata.functions.statistics import total
from reelstrata.operators.reports import union_with_label
from reelstrata.plans.layers import BRONZE, get_next_run_number
from reelstrata.session import run_concurrently
from reelstrata.sources.dumps import (
    DUMPS,
    Dump,
    read_dump,
    with_provenance,
    without_provenance,
)
from reelstrata.sources.filesystem import Location
from reelstrata.sources.tables import TableFolder, Tables
from reelstrata.sources.warehouse import Warehouse


def ingest(
    warehouse: Warehouse, landing_dir: str, run_number: int | None = None
) -> dict[str, DataFrame]:
    """Replace the bronze tables with the dumps in `landing_dir` and return the stored tables.

    Nothing is loaded if any dump is missing or lacks a required column. Gzip files are not
    splittable, so a large dump should be landed as a directory of part files.
    """
    paths = {
        dump: Location(warehouse.spark, landing_dir) / dump.file_name for dump in DUMPS
    }
    missing_files = [
        dump.file_name
        for dump, path in paths.items()
        if not (path.exists() and path.size())
    ]
    if missing_files:
        raise FileNotFoundError(f"{landing_dir} lacks {', '.join(missing_files)}")

    def read_validated_dump(dump: Dump) -> tuple[str, DataFrame]:
        df = read_dump(warehouse.spark, str(paths[dump]))
        missing_cols = [name for name in dump.required if name not in df.columns]
        if missing_cols:
            raise ValueError(
                f"the header of {paths[dump]} lacks {', '.join(missing_cols)}"
            )
        return dump.table, with_provenance(df, lit(dump.file_name))

    tables = dict(
        run_concurrently(
            warehouse.spark, [partial(read_validated_dump, dump) for dump in DUMPS]
        )
    )
    return BRONZE.store(warehouse, tables, run_number or get_next_run_number(warehouse))


def adopt(warehouse: Warehouse, tables: TableFolder) -> None:
    """Register existing Parquet dumps as the bronze layer without copying them."""
    run_number = (
        0 if BRONZE.last_run(warehouse) is None else get_next_run_number(warehouse)
    )
    for table in BRONZE.keys:
        warehouse.adopt(BRONZE.name, table, tables.path(table), run_number)


def build_load_report(bronze: Tables) -> DataFrame:
    """Count rows, nulls, missing-value markers and characters per column for reconciliation."""

    def profile_dump(dump: Dump) -> DataFrame:
        df = bronze[dump.table]
        source_cols = {
            name: col(f"`{name}`") for name in without_provenance(df).columns
        }
        column_metrics = [
            struct(
                lit(name).alias("column_name"),
                coalesce(first("_source_file"), lit(dump.file_name)).alias(
                    "source_file"
                ),
                count("*").alias("n_rows"),
                count_if(value.isNull()).alias("n_null"),
                count_if(value == MISSING_MARKER).alias("n_sentinel"),
                total(length(value)).alias("n_chars"),
            )
            for name, value in source_cols.items()
        ]
        return df.agg(array(*column_metrics).alias("columns")).select(inline("columns"))

    return union_with_label(
        "table_name", {dump.table: profile_dump(dump) for dump in DUMPS}
    )

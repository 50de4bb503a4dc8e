"""Helpers for building small input tables and comparing Spark and DuckDB results."""

import gzip
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from reelstrata.duckdb_sql import load_statements
from reelstrata.sources.tables import SCHEMAS
from reelstrata.sources.warehouse import Warehouse

NA = "\\N"
STATEMENTS = load_statements()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(days=0, **offset):
    """Return the naive UTC timestamp at the given offset from 2026-01-01."""
    return datetime(2026, 1, 1) + timedelta(days=days, **offset)


def title(
    key, name="Untitled", year="2000", runtime="100", genres="Drama", kind="movie"
):
    return (key, kind, name, name, "0", year, NA, runtime, genres)


def crew(key, *directors):
    return (key, ",".join(directors), NA)


def person(key, name="Somebody"):
    return (key, name, NA, NA, NA, NA)


def update(key, rating, votes, updated_at, received_at=None):
    return (key, str(rating), str(votes), updated_at, received_at or updated_at)


def change(change_id, row, changed_at, received_at=None, is_deleted=False):
    return (change_id, *row, is_deleted, changed_at, received_at or changed_at)


def make_arrow_table(schema, rows):
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder, **rows):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def run_duckdb(folder, statement):
    """Run raw SQL or a named library statement in DuckDB against the tables in `folder`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(STATEMENTS.get(statement, statement)).to_arrow_table()


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, with timestamps in naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_sorted_rows(result):
    """Return the output of `collect_rows`, sorted with nulls first."""

    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(collect_rows(result), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that column names, value types and rows match, ignoring row order."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert [type(v) for v in actual_row] == [
            _normalized_type(v) for v in expected_row
        ]
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)


def _normalized_type(value):
    # DuckDB's integer sums are 128-bit and are returned to Python as decimals.
    return (
        int
        if isinstance(value, Decimal) and value.as_tuple().exponent == 0
        else type(value)
    )


class SimulatedCrash(Exception):
    """A failure injected by a test."""


class CrashingWarehouse(Warehouse):
    """A warehouse wrapper that crashes on writing a given table version, leaving orphaned files."""

    def __init__(self, warehouse, table, number):
        super().__init__(warehouse.spark, str(warehouse.root), warehouse.prefix)
        self._fatal = (table, number)

    def write(self, layer, table, rows, number=None, **layout):
        if (table, number) != self._fatal:
            return super().write(layer, table, rows, number, **layout)
        rows.write.mode("append").parquet(str(self.begin(layer, table, number)))
        raise SimulatedCrash


# Force small inputs to run like large ones, with many partitions and shuffle joins.
LARGE_SCALE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_executed_plan(rows):
    """Execute the DataFrame and return its final physical plan as a string."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def walk_plan(node):
    """Yield an executed plan node and all its descendants, including subqueries."""
    yield node
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type == "ReusedExchangeExec":
        children = [node.child()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        child_seqs = (node.children(), node.subqueries())
        children = [
            nodes.apply(index) for nodes in child_seqs for index in range(nodes.size())
        ]
    for child in children:
        yield from walk_plan(child)


def get_shuffles(plan):
    """Return the partitioning and number of rows written for each shuffle in an executed plan."""
    return [
        (
            str(node.outputPartitioning()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in walk_plan(plan)
        if node.nodeName() == "Exchange"
    ]

"""Running totals, lagged values and row numbers over groups too large for one task.

A plain window sends an entire group to one task. These operators split each group into ordered,
contiguous *blocks*. Each block is aggregated to one row, a window over those aggregates computes
the values carried into each block, and the row-level window only processes one block at a time.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from reelstrata.operators.keys import Order
from reelstrata.sources.scratch import checkpoint, materialize

# `monotonically_increasing_id` stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_range_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition by `order_by` into similarly sized blocks and add a `block` column.

    Range boundaries are sampled from the data, so skewed groups are split across blocks. The
    result is materialized because re-evaluating it could sample different boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and previous-row values within each group.

    Args:
        df: Input with a `block` column that is non-decreasing along `order_by` within a group.
        keys: Grouping columns; must not be null.
        order_by: Columns that sort each group in ascending order; must have no ties.
        sums: For each name, adds `<name>_before`, the sum over the group's preceding rows, and
            `<name>_total`, the sum over the whole group.
        previous: Columns to lag by one row, added as a `previous` struct; null for the first row.
    """
    sums = sums or {}
    block_keys = [*keys, "block"]
    group_window = Window.partitionBy(*keys)
    cross_block_window = group_window.orderBy("block")
    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)

    def sum_preceding(value: Column | str, window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    block_aggs = []
    carryover_cols = []
    output_cols = {}
    for name, value in sums.items():
        block_aggs.append(F.sum(value).alias(name))
        carryover_cols.append(
            sum_preceding(name, cross_block_window).alias(f"{name}_before")
        )
        carryover_cols.append(F.sum(name).over(group_window).alias(f"{name}_total"))
        output_cols[f"{name}_before"] = col(f"{name}_before") + sum_preceding(
            value, block_window
        )
    if previous:
        row = struct(*previous)
        block_aggs.append(max_by(row, struct(*order_by)).alias("last_row"))
        carryover_cols.append(
            lag("last_row").over(cross_block_window).alias("previous")
        )
        output_cols["previous"] = coalesce(lag(row).over(block_window), "previous")

    # Spark would infer these filters for only one join side. Filtering both lets them share a scan.
    for name in block_keys:
        df = df.filter(col(name).isNotNull())
    block_carryover = (
        df.groupBy(*block_keys).agg(*block_aggs).select(*block_keys, *carryover_cols)
    )
    return df.join(block_carryover, block_keys).withColumns(output_cols).drop("block")


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Sort by `order_by` and add a 1-based row number without moving all rows to one partition.

    The output partitions are also in order, so writing the result produces sorted files. Only one
    count per partition is collected to the driver.
    """
    ordered = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    position = col(output_col) % 2**_POSITION_BITS
    return ordered.withColumn(output_col, lit(list(offsets))[partition_id] + position)

"""Change tracking: validity periods from time-series readings, and row-level change detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
)

from reelstrata.functions.times import time_slot


def build_validity_periods(
    readings: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    latest_cols: Sequence[str] = (),
    block_duration: timedelta = timedelta(hours=1),
    n_tasks: int | None = None,
) -> DataFrame:
    """Collapse each key's consecutive readings with the same non-null value into one period.

    Expects one reading per key and timestamp. Each period has `valid_from`, an exclusive `valid_to`
    (null for the key's last period), `n_readings`, and the `latest_cols` of its last reading.

    To avoid sending a hot key's full history to one task, runs are first found within time blocks
    of `block_duration`. Interior runs are final, so only each block's first and last runs are
    merged across blocks. Both passes sort in `n_tasks` tasks; by default Spark picks the number.
    """
    initial_periods = readings.select(
        key,
        time_slot(col(time_col), block_duration).alias("block"),
        col(time_col).alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        value_col,
        lit(1).alias("n_readings"),
        *latest_cols,
    )

    def merge_periods(periods: DataFrame) -> DataFrame:
        partitioned = periods.repartition(n_tasks, key, "block") if n_tasks else periods
        return _merge_adjacent_periods(partitioned, key, value_col, latest_cols)

    is_final = (col("run") > 1) & col("valid_to").isNotNull()
    block_periods = merge_periods(initial_periods).withColumn(
        "block", when(is_final, col("block"))
    )
    return merge_periods(block_periods).drop("block", "run")


def _merge_adjacent_periods(
    periods: DataFrame, key: str, value_col: str, latest_cols: Sequence[str]
) -> DataFrame:
    """Per key and block, merge each open period into the next, or close it if the value changes.

    Only the last row of each run is kept, with its start time and count derived from running
    aggregates. This streams the sorted rows without holding a separate table of runs.
    """
    ordered_window = Window.partitionBy(key, "block").orderBy("valid_from")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    open_value = when(col("valid_to").isNull(), col(value_col))
    window_cols = {
        "starts_run": ~lag(open_value).over(ordered_window).eqNullSafe(col(value_col)),
        "goes_on": lead(value_col).over(ordered_window).eqNullSafe(open_value),
        "next_from": lead("valid_from").over(ordered_window),
        "n_so_far": F.sum("n_readings").over(running_window),
    }

    def value_at_run_start(monotonic_col: Column) -> Column:
        return F.max(when(col("starts_run"), monotonic_col)).over(running_window)

    running_count = col("n_so_far")
    return (
        periods.withColumns(window_cols)
        .select(
            key,
            "block",
            count_if("starts_run").over(running_window).alias("run"),
            value_at_run_start(col("valid_from")).alias("run_from"),
            coalesce("valid_to", "next_from").alias("valid_to"),
            value_col,
            (
                running_count - value_at_run_start(running_count - col("n_readings"))
            ).alias("n_readings"),
            *latest_cols,
            (col("next_from").isNull() | ~col("goes_on")).alias("ends_run"),
        )
        .filter("ends_run")
        .drop("ends_run")
        .withColumnRenamed("run_from", "valid_from")
    )


def detect_row_changes(
    snapshot: DataFrame, updates: DataFrame, key: str, is_present_col: str
) -> DataFrame:
    """Return the keys 'added', 'removed' or 'changed' by `updates`, with the changed columns.

    `updates` has at most one row per key, holding its new values and an `is_present_col` flag for
    whether the key exists after the update. Comparisons are null-safe.
    """
    value_cols = [name for name in snapshot.columns if name != key]
    before, after = col("before"), col("after")
    changed_cols = [
        when(~before[name].eqNullSafe(after[name]), name) for name in value_cols
    ]
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        updates.select(
            key, when(col(is_present_col), struct(*value_cols)).alias("after")
        )
        .join(snapshot.select(key, struct(*value_cols).alias("before")), key, "left")
        .filter(~before.eqNullSafe(after))
        .select(
            key,
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )

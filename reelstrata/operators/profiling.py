"""Data profiling: missing values, duplicate keys, outliers and orphan keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from reelstrata.functions.parsing import is_missing, missing_to_null
from reelstrata.functions.statistics import percentage, total
from reelstrata.operators.reports import fill_missing_labels


def profile_completeness(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of missing values per string column, in a single scan."""
    n_rows = count("*")
    column_metrics = [
        struct(
            lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            count_if(is_missing(col(name))).alias("n_missing"),
        )
        for name in columns
    ]
    counts = rows.agg(array(*column_metrics).alias("columns")).select(inline("columns"))
    return counts.withColumn("pct_missing", percentage(col("n_missing"), col("n_rows")))


def column_profile(rows: DataFrame) -> DataFrame:
    """Profile each string column: missing and distinct counts, maximum length and mode."""
    value, n = col("value"), col("n")
    frequencies = (
        rows.unpivot([], None, "column_name", "text")
        .groupBy("column_name", missing_to_null(col("text")).alias("value"))
        .agg(count("*").alias("n"))
    )
    most_frequent = F.min(when(value.isNotNull(), struct((-n).alias("rarity"), value)))
    profile = frequencies.groupBy("column_name").agg(
        F.sum(n).alias("n_rows"),
        total(when(value.isNull(), n)).alias("n_missing"),
        count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )
    count_cols = ["n_rows", "n_missing", "n_distinct"]
    return fill_missing_labels(profile, {"column_name": rows.columns}, count_cols)


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with `n_versions`: 1 for exact duplicates, more for conflicts."""
    return (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("n_copies"))
        .groupBy(col(key).alias("key_value"))
        .agg(F.sum("n_copies").alias("n_rows"), count("*").alias("n_versions"))
        .filter(col("n_rows") > 1)
    )


def find_orphan_keys(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` missing from `parent`, with the row count for each.

    Both sides are reduced to distinct keys first, so a hot key cannot skew the join.
    """
    key_counts = rows.groupBy(key).agg(count("*").alias("n_rows"))
    orphans = key_counts.join(parent.select(key).distinct(), key, "left_anti")
    return orphans.withColumnRenamed(key, "key_value")


def tukey_fences(
    rows: DataFrame, value: Column, multiplier: float = 1.5, rank_error: float = 0.001
) -> dict[str, Column]:
    """Return the approximate quartiles `q1` and `q3`, and their `lower_fence` and `upper_fence`."""
    approx_quartiles = percentile_approx(
        value.cast("double"), [0.25, 0.75], math.ceil(1 / rank_error)
    )
    # Collect once, since re-evaluating the approximation could give different quartiles.
    quartiles = rows.agg(approx_quartiles).first()[0] or (None, None)
    q1, q3 = (lit(quartile).cast("double") for quartile in quartiles)
    scaled_iqr = multiplier * (q3 - q1)
    return {
        "q1": q1,
        "q3": q3,
        "lower_fence": q1 - scaled_iqr,
        "upper_fence": q3 + scaled_iqr,
    }


def is_outlier(value: Column, fences: Mapping[str, Column]) -> Column:
    """Return whether the value lies strictly outside the bounds from `tukey_fences`."""
    return ~value.between(fences["lower_fence"], fences["upper_fence"])


def count_iqr_outliers(rows: DataFrame, column: str) -> DataFrame:
    """Return a column's `tukey_fences` and the exact number of values outside them."""
    fences = tukey_fences(rows, col(column))
    return rows.agg(
        count(column).alias("n_values"),
        *[value.alias(name) for name, value in fences.items()],
        count_if(is_outlier(col(column), fences)).alias("n_outliers"),
    )


def preview(rows: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return up to `n_rows` arbitrary rows as tab-separated lines, with nulls as empty strings."""
    values = [col(f"`{name}`").cast("string") for name in rows.columns]
    line = array_join(array(*values), "\t", "")
    sample = rows.limit(n_rows).select(line.alias("row_text"))
    row_no = row_number().over(Window.orderBy("row_text"))
    return sample.select(row_no.alias("row_no"), "row_text")

"""Exact order statistics computed from value counts, without sorting the input rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
)

from reelstrata.functions.statistics import round_statistic
from reelstrata.operators.running import with_preceding

# Blocks per natural log unit. Each block spans about 0.1% of its values' magnitude, so 21,500
# blocks cover all positive 32-bit integers.
_BLOCKS_PER_LOG_UNIT = 1000


def cumulative_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `n_before` (rows with a lower value) and `n_total` to counts `n` per key and value.

    Additional `sums` are accumulated in the same way; see `with_preceding`.
    """
    block = floor(signum(value_col) * log1p(F.abs(value_col)) * _BLOCKS_PER_LOG_UNIT)
    sums = {"n": col("n"), **(sums or {})}
    return with_preceding(counts.withColumn("block", block), keys, [value_col], sums)


def value_counts(df: DataFrame, keys: Sequence[str], *value_cols: str) -> DataFrame:
    """Return the row count `n` for each key and distinct non-null value."""
    return (
        df.dropna(subset=value_cols)
        .groupBy(*keys, *value_cols)
        .agg(count("*").alias("n"))
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return the exact nearest-rank percentile of `value_col` for each key and `pct`."""
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError("percents must be above 0 and at most 100")
    scaled_rank = col("pct") * col("n_total")
    lower_bound = col("n_before") * 100
    upper_bound = (col("n_before") + col("n")) * 100
    return (
        cumulative_counts(value_counts(df, keys, value_col), keys, value_col)
        .withColumn("pct", explode(lit(list(percents))))
        .filter((lower_bound < scaled_rank) & (scaled_rank <= upper_bound))
        .select(*keys, "pct", value_col, col("n_total").alias("n_values"))
    )


def rank_correlation(
    counts: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Compute the row count `n` and Spearman's `spearman_r` per key from counts per `x` and `y`.

    Ties get their average rank. The correlation is null when either column is constant.
    """
    n = col("n")
    # Ranks are centred on zero and scaled to (-1, 1), which leaves their correlation unchanged.
    centred_rank = (2 * col("n_before") + n - col("n_total")) / col("n_total")
    ranked = counts
    for value_col, rank_col in ((x, "x_rank"), (y, "y_rank")):
        marginal_counts = counts.groupBy(*keys, value_col).agg(F.sum(n).alias("n"))
        ranks = cumulative_counts(marginal_counts, keys, value_col).withColumn(
            rank_col, centred_rank
        )
        ranked = ranked.join(
            ranks.select(*keys, value_col, rank_col), [*keys, value_col]
        )
    u, v = col("x_rank"), col("y_rank")
    correlation = try_divide(
        F.sum(n * u * v), sqrt(F.sum(n * u * u) * F.sum(n * v * v))
    )
    return ranked.groupBy(*keys).agg(
        F.sum(n).alias("n"), round_statistic(correlation, 3).alias("spearman_r")
    )


def concentration(
    df: DataFrame, keys: Sequence[str], value_col: str, top_percent: int
) -> DataFrame:
    """Compute concentration metrics per key for a non-negative integer column.

    Returns the row count `n`, the column's `total`, the `top_share` of that total held by the
    highest `top_percent` of the rows (rounded up to whole rows), and the `gini` coefficient.
    """
    amount = col(value_col)
    n = col("n")
    n_below = col("n_before")
    n_above = col("n_total") - n_below - n
    top_size = call_function("div", col("n_total") * top_percent + 99, lit(100))
    n_in_top = greatest(least(n, top_size - n_above), lit(0))
    total = F.sum(amount * n)
    # Each value is added once per lower row and subtracted once per higher row.
    pairwise_diff_sum = F.sum((amount * n).cast("decimal(19,0)") * (n_below - n_above))
    return (
        cumulative_counts(value_counts(df, keys, value_col), keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            total.alias("total"),
            try_divide(F.sum(amount * n_in_top), total).alias("top_share"),
            try_divide(pairwise_diff_sum.cast("double") / F.sum(n), total).alias(
                "gini"
            ),
        )
    )

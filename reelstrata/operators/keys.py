"""Deduplication by key, top-k per key and global top-k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first `k` rows per key by `order_by`, numbered from 1 in column `place`.

    Spark applies the limit within each input partition before the shuffle (a partial
    `WindowGroupLimit`, for `k` up to 1000). A hot key therefore sends at most `k` rows per input
    partition to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key by `order_by`, limiting before the shuffle like `top_per_key`."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Deterministically keep the first row per key, ordered by the other columns, nulls last."""
    order_by = [asc_nulls_last(name) for name in df.columns if name != key]
    return first_per_key(df, [key], order_by)


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first `k` rows by `order_by`, numbered in column `place`, without a full sort."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )

"""Joins that handle skewed keys or avoid shuffling one side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Salt buckets are hash-partitioned, so each task needs many of them to balance the load.
_BUCKETS_PER_TASK = 32


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `table` on `keys` in a way that lets Spark split skewed keys in `rows`.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. A table
    just aggregated or deduplicated by the join keys needs no shuffle, so a plain join would send a
    hot key to a single task. Adding the key hash as an extra join key forces both sides to shuffle
    without changing the result. A table that Spark measures to be small is still broadcast.

    Spark measures skew in compressed bytes, so exact duplicates in `rows` should be merged first.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows, table = (df.withColumn("key_hash", xxhash64(*keys)) for df in (rows, table))
    return rows.join(table, [*keys, "key_hash"], how).drop("key_hash")


def balanced_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: str, n_tasks: int
) -> DataFrame:
    """Join `rows` to `table` on salted `keys`, balancing `rows` across `n_tasks` tasks.

    Unlike `lookup`, this measures skew by row count rather than compressed bytes. Hot keys are
    salted by hashing the `salt_by` column, and their `table` rows are replicated to every salt
    bucket. Only the hot key list is broadcast, with under `_BUCKETS_PER_TASK` entries per task.

    `rows` is read several times, so it should be materialized first.
    """
    rows_per_bucket = rows.count() // (n_tasks * _BUCKETS_PER_TASK) + 1
    bucket_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / rows_per_bucket).alias("n_lanes")
    )
    hot_keys = broadcast(bucket_counts.filter(col("n_lanes") > 1))
    n_buckets = coalesce("n_lanes", lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(hot_keys, list(keys), "left")
            .withColumn("lane", salt)
            .drop("n_lanes")
        )
        return salted.repartition(n_tasks, *keys, "lane")

    rows = repartition_with_salt(rows, pmod(xxhash64(salt_by), n_buckets))
    table = repartition_with_salt(table, explode(sequence(lit(0), n_buckets - 1)))
    return rows.join(table.hint("merge"), [*keys, "lane"]).drop("lane")


def filter_by_keys(bucketed_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter a bucketed table to rows that match (`left_semi`) or do not match (`left_anti`) `keys`.

    Only `keys` is shuffled and hashed, so the bucketed table is neither shuffled nor sorted.
    """
    return bucketed_df.join(keys.hint("shuffle_hash"), keys.columns, how)

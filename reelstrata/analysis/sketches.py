"""Approximate aggregations using fixed-size sketches to avoid the shuffle cost of exact results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from reelstrata.analysis.genres import grain
from reelstrata.plans.catalogue import Catalogue, explode_genres
from reelstrata.sources.warehouse import Warehouse

# 2**14 registers: at most 16 kB per sketch, with a relative standard error of about 0.8%.
_HLL_PRECISION = 14
# Partial sketches are merged in this many groups first, so that no task has to merge them all.
_MERGE_GROUPS = 256


def approx_vote_quantiles(
    catalogue: Catalogue,
    percents: Sequence[int] = (25, 50, 75, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate vote count percentiles for each genre's rated films, without interpolation."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = percentile_approx("num_votes", probabilities, math.ceil(1 / rank_error))
    return (
        explode_genres(catalogue.rated)
        .groupBy("genre")
        .agg(count("*").alias("n_movies"), quantiles.alias("num_votes"))
        .withColumn("pct", lit(list(percents)))
        .select("genre", "n_movies", inline(arrays_zip("pct", "num_votes")))
        .select("genre", "pct", "n_movies", "num_votes")
    )


def store_director_sketches(catalogue: Catalogue, warehouse: Warehouse) -> DataFrame:
    """Store one HyperLogLog sketch of the directors per genre and decade, and return the table."""
    dated_films = catalogue.films.filter(col("decade").isNotNull())
    sketches = (
        explode_genres(catalogue.per_director(dated_films))
        .groupBy("genre", "decade")
        .agg(hll_sketch_agg(xxhash64("nconst"), _HLL_PRECISION).alias("directors"))
    )
    return warehouse.replace("summaries", "director_sketches", sketches)


def approx_distinct_directors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct directors by genre, decade, both and overall, using only the sketches."""
    level = grain(grouping("genre") == 0, grouping("decade") == 0)
    estimate = hll_sketch_estimate(hll_union_agg("directors"))
    return (
        sketches.cube("genre", "decade")
        .agg(level.alias("grain"), estimate.alias("n_directors"))
        .select("grain", "genre", "decade", "n_directors")
    )


def approx_busiest_titles(feed: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Find titles with at least `min_share` of the feed's rows, in one pass with bounded memory.

    The frequent-items sketch is sized to keep the count error within `min_share / 8` of total rows.
    There are no false negatives, and no title below `0.75 * min_share` is reported.
    """
    # A sketch tracking m items has a maximum count error of 2.625 / m of the total rows.
    n_counters = lit(math.ceil(8 * 2.625 / min_share))
    n_candidates = lit(math.ceil(2 / min_share))
    partial_sketch = call_function("approx_top_k_accumulate", col("tconst"), n_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), n_counters)
    candidates = call_function("approx_top_k_estimate", col("sketch"), n_candidates)
    return (
        feed.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("n"))
        # Group by a constant so empty partitions don't emit a sketch that Spark cannot serialize.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select(inline(candidates).alias("tconst", "n_rows"), "n_total")
        .filter(col("n_rows") >= 7 / 8 * min_share * col("n_total"))
    )

"""Bootstrap confidence intervals for group means, without replicating rows per resample."""

import sys
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint

from reelstrata.functions.statistics import EXACT_SUM_TYPE, to_exact_decimal

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap_means(
    df: DataFrame,
    key_col: str,
    value_col: str,
    n_resamples: int = 1000,
    min_rows: int = 1,
    bin_width: float = 1e-4,
) -> DataFrame:
    """Return count `n`, exact `total` and the mean's 95% CI (`ci_low`, `ci_high`) per string key.

    Sampling `n` rows with replacement is one multinomial draw over the group's histogram. Spark
    builds the histograms with bins of `bin_width`, each represented by its mean, so by default a
    task sees at most 100,001 bins for a 0 to 10 scale, regardless of group size. Sampling is seeded
    by the key, so intervals are reproducible. Groups with fewer than `min_rows` rows are dropped.
    """

    def resample(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("cell")
        counts = histogram["n"].to_numpy()
        bin_means = histogram["total"].cast(pa.float64()).to_numpy() / counts
        n = counts.sum()
        rng = np.random.default_rng(zlib.crc32(histogram[key_col][0].as_py().encode()))
        sample_means = [
            rng.multinomial(n, counts / n) @ bin_means / n for _ in range(n_resamples)
        ]
        low, high = np.percentile(sample_means, [2.5, 97.5])
        total = pa.array([pc.sum(histogram["total"]).as_py()], histogram["total"].type)
        return pa.table(
            {
                key_col: histogram[key_col][:1],
                "n": [n],
                "total": total,
                "ci_low": [low],
                "ci_high": [high],
            }
        )

    histograms = (
        df.dropna(subset=[key_col, value_col])
        .groupBy(key_col, rint(col(value_col) / bin_width).alias("cell"))
        .agg(
            count("*").alias("n"),
            F.sum(to_exact_decimal(col(value_col))).alias("total"),
        )
        .withColumn("group_size", F.sum("n").over(Window.partitionBy(key_col)))
        .filter(col("group_size") >= min_rows)
    )
    schema = f"`{key_col}` string, n bigint, total {EXACT_SUM_TYPE}, ci_low double, ci_high double"
    return histograms.groupBy(key_col).applyInArrow(resample, schema)

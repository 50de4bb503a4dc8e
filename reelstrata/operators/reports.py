"""Helpers for combining small aggregates into a single report."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row, in a single job."""
    unioned = union_all(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def fill_missing_labels(
    summary: DataFrame, labels: Mapping[str, Sequence], count_cols: Sequence[str]
) -> DataFrame:
    """Return the summary with a row for every combination of `labels`, even those with no data.

    In the added rows, `count_cols` are 0 and the other metrics are null.
    """
    expected = summary.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in labels.items():
        expected = expected.withColumn(name, explode(lit(list(values))))
    complete = expected.join(summary, list(labels), "left")
    return complete.withColumns({name: coalesce(name, lit(0)) for name in count_cols})

"""Helpers that stop the optimizer from duplicating expensive column expressions in filters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, inline, struct


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, even if downstream filters reference them.

    After `withColumns`, predicate pushdown inlines the column's full expression into each
    comparison. Spark does not push filters through a generator, so a single-row one prevents this.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", inline(F.array(values)))


def per_item(rows: DataFrame, array: str, item: str) -> DataFrame:
    """Explode the `array` column into one row per non-null element, added as column `item`.

    With a plain `explode`, Spark infers a filter that evaluates the array two more times.
    """
    return rows.withColumn(item, explode_outer(array)).filter(col(item).isNotNull())

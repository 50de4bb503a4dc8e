"""Level-wise frequent itemset mining with per-itemset sums (Agrawal and Srikant, 1994)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from reelstrata.operators.joins import lookup
from reelstrata.operators.reports import union_all
from reelstrata.sources.scratch import ScratchTable, materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return sorted, non-empty itemsets in at least `min_count` rows, with `n_rows` and `sum_cols`.

    `baskets` has an array of distinct `items`. The state pairs each frequent itemset with the items
    remaining in its baskets, merging identical pairs into one row. An item that makes an itemset
    infrequent is pruned from its extensions, which avoids enumerating every subset of a basket.
    """
    measures = ["n_rows", *sum_cols]
    sum_aggs = [F.sum(name).alias(name) for name in measures]
    initial_cols = {
        "rest": sort_array("items"),
        "items": F.slice("items", 1, 0),
        "n_rows": lit(1),
    }
    state = ScratchTable(
        baskets.withColumns(initial_cols).groupBy("items", "rest").agg(*sum_aggs)
    )
    extended_itemset = array_append("items", col("item"))
    levels = []
    while not levels or not state.rows.isEmpty():
        candidates = state.rows.withColumn("item", explode("rest"))
        candidate_totals = candidates.groupBy("items", "item").agg(*sum_aggs)
        frequent = materialize(candidate_totals.filter(col("n_rows") >= min_count))
        levels.append(frequent.select(extended_itemset.alias("items"), *measures))

        frequent_candidates = lookup(
            candidates, frequent.select("items", "item"), ["items", "item"]
        )
        extensions = frequent_candidates.groupBy("items", "rest", *measures).agg(
            sort_array(collect_list("item")).alias("usable")
        )
        suffix = F.slice("usable", col("place") + 2, size("usable"))
        state = state.replaced_by(
            extensions.select("*", posexplode("usable").alias("place", "item"))
            .filter(size(suffix) > 0)
            .groupBy(extended_itemset.alias("items"), suffix.alias("rest"))
            .agg(*sum_aggs)
        )
    state.free()
    return union_all(levels)

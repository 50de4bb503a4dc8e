"""Mix data sources according to curriculum weights that vary over training.

Each source has a *schedule*: weights at evenly spaced points from the start (0) to the end (1) of
training, linearly interpolated. The integral of a schedule determines the source's target word
count, and the integral up to a point is its cumulative demand. Each source's documents are ordered
by a seeded hash, and each is placed at the position where cumulative demand reaches it.

Planning reads only ids and sizes. It collects no per-source data and uses no broadcast hints, so it
scales to any number of sources. Running totals are computed in blocks to handle large sources.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelstrata.llm.corpus import (
    key_documents,
    document_key,
    null_safe_key,
    deduplicate_by_key,
)
from reelstrata.llm.words import WORD_PATTERN
from reelstrata.operators.joins import lookup
from reelstrata.operators.running import (
    with_global_row_number,
    with_preceding,
    with_range_blocks,
)
from reelstrata.sources.scratch import materialize

# Weights at the start and end of training. The means are 5, 2 and 1, and the mix shifts towards
# the highest-weighted sources as training progresses.
DEFAULT_SCHEDULE_ROTATION = [[4.0, 6.0], [2.5, 1.5], [1.5, 0.5]]

_ROW_KEY_COLUMNS = ["doc_key", "entry"]


@dataclass(frozen=True)
class Mix:
    """A plan of which documents to sample and in what training order.

    Attributes:
        documents: One row per input row, with `doc_id`, `doc_key`, `source`, `size` in words, the
            source's `source_size` and `target`, and `entry`, a surrogate key local to this plan.
        draws: One row per sample, in training order: `doc_id`, `doc_key`, `entry`, `size`,
            `epoch` (0-based), `position` (training progress, 0 to 1) and `step` (1-based).
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with `taken` (words sampled, including repeats) and `first_step`."""
        aggregations = F.sum("size").alias("taken"), F.min("step").alias("first_step")
        usage_stats = self.draws.groupBy("entry").agg(*aggregations)
        return (
            self.documents.join(usage_stats, "entry", "left")
            .drop(*_ROW_KEY_COLUMNS)
            .fillna({"taken": 0})
        )

    def arrange(self, documents: DataFrame) -> DataFrame:
        """Return one row of `documents` per draw, globally sorted into training order.

        Adds `epoch`, `position` and `step`, replacing any existing columns with those names.
        """
        plan_columns = ["epoch", "position", "step"]
        keyed = key_documents(documents.drop(*plan_columns))
        grouped = self.documents.groupBy("doc_key")
        duplicate_keys = materialize(grouped.count().filter(col("count") > 1))
        # Shuffle only duplicate rows for deduplication. `lookup` handles the skew in their draws.
        deduplicated = deduplicate_by_key(
            keyed.join(duplicate_keys, "doc_key", "left_semi")
        )
        unique_docs = keyed.join(duplicate_keys, "doc_key", "left_anti").union(
            deduplicated
        )
        sampled = lookup(
            self.draws.select("doc_key", *plan_columns), unique_docs, "doc_key"
        )
        return sampled.select("row.*", *plan_columns).orderBy("step")


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> Mix:
    """Build a deterministic plan of which documents to sample, how often and in what order.

    Documents are sampled whole, so a source misses its target by at most half a document. Documents
    without words are never sampled. Every row counts as a document, including duplicate rows and
    rows with null or duplicate ids. A null source is treated as a separate source.

    Args:
        documents: DataFrame with `doc_id`, `text` and `source`.
        schedules: One row per `source`, with a `weights` array. A single weight is constant over
            training. Null weights, negative weights and missing schedules are treated as 0.
        budget: Number of words to sample, as a multiple of the total word count.
        max_epochs: Cap on each target, as a multiple of the source's size. The excess is
            redistributed by weight among the sources that still have capacity.
        seed: Seed for the document order within each source.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = documents.select(
        "doc_id", document_key(documents), "source", size.alias("size")
    )
    keys = {
        "source_key": null_safe_key("source"),
        "entry": monotonically_increasing_id(),
    }
    sizes = materialize(sizes.withColumns(keys))
    sources = _with_targets(
        _join_source_schedules(sizes, schedules), budget, max_epochs
    )

    # `entry` depends on the partitioning, but only breaks ties between identical rows.
    sort_keys = ["ticket", *_ROW_KEY_COLUMNS]
    candidates = sizes.drop("doc_id", "source").withColumn(
        "ticket", xxhash64("doc_key", lit(seed))
    )
    candidates = with_range_blocks(
        candidates.filter(col("size") > 0), ["source_key", *sort_keys]
    )
    candidates = with_preceding(
        candidates, ["source_key"], sort_keys, sums={"words": col("size")}
    )
    draws = _sample_to_targets(lookup(candidates, sources, "source_key"), max_epochs)

    position = _invert_cumulative_demand(col("demand")).alias("position")
    positioned = draws.select(*_ROW_KEY_COLUMNS, "size", "epoch", position)
    targets = lookup(
        sizes, sources.select("source_key", "source_size", "target"), "source_key"
    )
    ordered_draws = with_global_row_number(
        positioned, ["position", *_ROW_KEY_COLUMNS, "epoch"], "step"
    )
    return Mix(targets.drop("source_key"), ordered_draws.select("doc_key.doc_id", "*"))


def plan_default_mix(documents: DataFrame) -> Mix:
    """Plan a corpus-sized mix, assigning `DEFAULT_SCHEDULE_ROTATION` to sources round-robin."""
    return plan_mix(
        documents, assign_round_robin_schedules(documents, DEFAULT_SCHEDULE_ROTATION)
    )


def assign_round_robin_schedules(
    documents: DataFrame, rotation: list[list[float]]
) -> DataFrame:
    """Assign the schedules in `rotation` round-robin to the sorted sources, nulls last."""
    sources = with_global_row_number(
        documents.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    schedule_index = ((col("place") - 1) % len(rotation)).cast("int")
    return sources.select("source", lit(rotation)[schedule_index].alias("weights"))


def _join_source_schedules(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, schedule `weights`, cumulative `areas` and mean `weight`."""
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    keyed_schedules = schedules.select(
        null_safe_key("source").alias("source_key"), "weights"
    )
    weights = col("weights")
    n_segments = F.size("weights") - 1
    padded_weights = when(n_segments > 0, weights).otherwise(
        array_repeat(get(weights, 0), 2)
    )

    def accumulate_area(areas: Column, end: Column) -> Column:
        segment_area = (weights[end - 1] + weights[end]) / 2
        return array_append(areas, element_at(areas, -1) + segment_area)

    initial_areas = array(lit(0.0)).cast("array<double>")
    return materialize(
        sources.join(keyed_schedules, "source_key", "left")
        .withColumn(
            "weights", transform(padded_weights, lambda w: greatest(w, lit(0.0)))
        )
        .withColumn(
            "areas",
            aggregate(sequence(lit(1), n_segments), initial_areas, accumulate_area),
        )
        .withColumn("weight", element_at("areas", -1) / n_segments)
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` by water-filling, redistributing the excess of capped sources."""
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(capacity, weight * level))
        level = next_level


def _sample_to_targets(candidates: DataFrame, max_epochs: float) -> DataFrame:
    """Sample documents to fill each target, with the cumulative `demand` share at their midpoints.

    Documents are taken in order, over multiple epochs if needed, while they fit within the target.
    The remaining gap is filled by the unsampled document of that epoch that is closest in size.
    """
    size = col("size")
    target = col("target")
    start = col("start")
    epoch_start = col("epoch") * col("source_size")
    exploded = materialize(
        candidates.withColumn("epoch", explode(sequence(lit(0), lit(ceil(max_epochs)))))
        .filter(epoch_start < target)
        .withColumn("start", epoch_start + col("words_before"))
        .select(
            "source_key",
            *_ROW_KEY_COLUMNS,
            "size",
            "epoch",
            "start",
            "target",
            "weights",
            "areas"
        )
    )
    fits_target = start + size <= target
    gaps = exploded.filter(~fits_target & (start < target)).select(
        "source_key", (target - start).alias("gap")
    )
    gap = col("gap")
    size_error = F.abs(size - col("gap"))
    final_draw = struct(
        *_ROW_KEY_COLUMNS, "size", "epoch", "weights", "areas", (1 - gap / 2 / target)
    )
    final_draws = (
        lookup(exploded.filter(~fits_target), gaps, "source_key")
        .filter(size_error < gap)
        .groupBy("source_key")
        .agg(min_by(final_draw, struct(size_error, start)).alias("last"))
    )
    demand = ((start + size / 2) / target).alias("demand")
    draws = exploded.filter(fits_target).select(
        *_ROW_KEY_COLUMNS, "size", "epoch", "weights", "areas", demand
    )
    return draws.union(final_draws.select("last.*"))


def _invert_cumulative_demand(demand: Column) -> Column:
    """Map a cumulative demand share to a training position using the schedule's inverse CDF."""
    weights, areas = col("weights"), col("areas")
    target_area = demand * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remainder = target_area - areas[segment]
    height = weights[segment]
    slope = weights[segment + 1] - height
    # Solve height * x + slope * x^2 / 2 = remainder, in a form that is also valid for zero slope.
    offset = (
        2
        * remainder
        / (height + sqrt(greatest(height * height + 2 * slope * remainder, lit(0))))
    )
    return (segment + offset) / (F.size(weights) - 1)

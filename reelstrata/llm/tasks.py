"""Helpers for running NumPy code in Spark tasks: chunked text UDFs and array aggregation."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

Batches = Iterable[pa.RecordBatch]

MAX_SHARED_BYTES = 256 << 20

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 256 << 10
# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64
_VALUES_PER_ROW = 32


def iter_chunks(
    batches: Batches, n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `n_bytes` of `text`. Longer texts are kept whole."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(sizes + _ROW_BYTES, dtype=np.int64) // n_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch[start:stop]


def apply_chunked_udf(
    chunk_fn: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    n_bytes: int = CHUNK_BYTES,
    **inputs: Column,
) -> Column:
    """Apply `chunk_fn` as an Arrow UDF to chunks of `inputs`, which must include `text`."""
    names = list(inputs)

    def apply(*columns):
        chunks = iter_chunks([pa.record_batch(list(columns), names)], n_bytes)
        return pa.concat_arrays([chunk_fn(chunk) for chunk in chunks])

    return arrow_udf(apply, return_type)(*inputs.values())


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def total(
    rows: DataFrame,
    partition_fn: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of the given `shape` that `partition_fn` returns for each partition.

    The arrays are split into short rows that Spark sums by position, so neither a task nor the
    driver ever holds more than one array.
    """
    names = [f"value_{i}" for i in range(_VALUES_PER_ROW)]
    size = prod(shape)
    n_slots = -(-size // _VALUES_PER_ROW)

    def map_partition(batches: Batches) -> Batches:
        values = np.zeros((n_slots, _VALUES_PER_ROW))
        values.reshape(-1)[:size] = partition_fn(batches).ravel()
        slots = np.flatnonzero(values.any(axis=1))
        yield pa.record_batch([slots, *values[slots].T], ["slot", *names])

    schema = ", ".join(["slot long", *(f"{name} double" for name in names)])
    slots, *sums = (
        rows.mapInArrow(map_partition, schema)
        .groupBy("slot")
        .sum(*names)
        .toArrow()
        .columns
    )
    result = np.zeros((n_slots, _VALUES_PER_ROW))
    result[slots.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return result.reshape(-1)[:size].reshape(shape)


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` across all shuffle partitions.

    Without an explicit count, Spark would coalesce partitions by size rather than compute cost.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, *keys).groupBy(*keys)


def explode_parts(n_parts: Column) -> Column:
    """Generate one row per part index, for a shard processed by `n_parts` tasks."""
    return explode(sequence(lit(0).cast("long"), n_parts - 1))


def ticket(name: str, seed: int = 0) -> Column:
    """Return a deterministic sampling hash in [0, 1) for the given column and seed."""
    return shiftrightunsigned(xxhash64(name, lit(seed)), 11) / 2**53


def sampling_hash_threshold(
    sample_size: int | np.ndarray, n_rows: int | np.ndarray
) -> np.ndarray:
    """Return a near-certain upper bound on the lowest `sample_size` of `n_rows` sampling hashes.

    Pre-filtering on it means sampling reads about twice the sample size from any number of tasks.
    """
    return (2 * sample_size + 50) / np.maximum(n_rows, 1)


def sample_by_hash(rows: DataFrame, n_rows: int, key: str) -> pa.Table:
    """Deterministically sample the `n_rows` of a materialized table with the lowest `key` hashes."""
    candidates = rows.filter(
        ticket(key) < float(sampling_hash_threshold(n_rows, rows.count()))
    )
    return candidates.orderBy(ticket(key), *rows.columns).limit(n_rows).toArrow()


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is bounded by its settings. Raise ValueError if too large."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_SHARED_BYTES:
        raise ValueError(f"a model of {len(payload):,} bytes is too large to broadcast")
    return spark.sparkContext.broadcast(_Pickled(payload))


class _Pickled:
    """Wrapper that unpickles to the object in `payload`.

    A plain broadcast would pickle the object's class by reference only.
    """

    def __init__(self, payload: bytes):
        self._payload = payload

    def __reduce__(self):
        return pickle.loads, (self._payload,)

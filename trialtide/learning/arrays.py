"""NumPy helpers for Spark tasks, including Arrow conversions and tree aggregation."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 16
PAIRS_PER_CHUNK = 500_000
_PARTIAL_SCHEMA = "part int, value binary"
_SOURCE_PARTITION = "_source_partition"

Summary = TypeVar("Summary")


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of `as_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def squared_distances(
    left: np.ndarray, right: np.ndarray, right_sq_norms: np.ndarray | None = None
) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, at a slight loss of precision.

    Pass `right_sq_norms` to reuse a precomputed `squared_norms(right)`.
    """
    sq_distances = (-2 * left) @ right.T
    sq_distances += squared_norms(left)[:, None]
    sq_distances += squared_norms(right) if right_sq_norms is None else right_sq_norms
    return np.maximum(sq_distances, 0, out=sq_distances)


def chunk_slices(num_rows: int, pairs_per_row: int) -> Iterator[slice]:
    """Split `num_rows` rows into slices that bound the memory used by pairwise comparisons."""
    chunk_size = max(1, PAIRS_PER_CHUNK // pairs_per_row)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def add_each(left: tuple, right: tuple) -> tuple:
    """Add two tuples of partial sums element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def few_tasks(num_partitions: int, cores: int) -> int:
    """Choose `tasks` for large aggregates: enough to use all cores, with at most `FAN_IN` partitions per task."""
    return min(
        num_partitions,
        max(cores, FAN_IN // cores * cores, math.ceil(num_partitions / FAN_IN)),
    )


def tree_aggregate(
    df: DataFrame,
    num_partitions: int,
    aggregate_batch: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary] = add_each,
    tasks: int | None = None,
) -> Summary:
    """Reduce a non-empty DataFrame with `num_partitions` partitions to one fixed-size aggregate.

    Partial aggregates are merged in a tree and in partition order, so no process holds more than `FAN_IN`
    of them and floating-point sums are deterministic.

    For large aggregates, set `tasks`: each task merges several partitions locally before the shuffle, and
    only the final result is collected. `aggregate_batch` receives the same batches, but floating-point
    rounding then depends on how Spark coalesces the partitions.
    """
    batch_size = None
    if tasks and tasks < num_partitions:
        batch_size = int(
            df.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        )
        df = df.withColumn(_SOURCE_PARTITION, F.spark_partition_id()).coalesce(tasks)
        num_partitions = tasks

    def merge_and_serialize(partition_id: int, summaries) -> pa.RecordBatch:
        value = pickle.dumps(reduce(merge, summaries))
        return pa.record_batch(
            {"part": pa.array([partition_id], pa.int32()), "value": [value]}
        )

    def deserialize(partials: pa.Table):
        return (
            pickle.loads(value.as_py()) for value in partials.sort_by("part")["value"]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = map(
            aggregate_batch,
            (
                batches
                if batch_size is None
                else _rebatch_by_source_partition(batches, batch_size)
            ),
        )
        for first in summaries:
            yield merge_and_serialize(
                TaskContext.get().partitionId(), chain([first], summaries)
            )

    def merge_branch(partials: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [merge_and_serialize(partials["branch"][0].as_py(), deserialize(partials))]
        )

    partials = df.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)
    while num_partitions > (1 if tasks else FAN_IN):
        branches = partials.withColumn(
            "branch", F.floor(F.col("part") / FAN_IN)
        ).groupBy("branch")
        partials = branches.applyInArrow(merge_branch, _PARTIAL_SCHEMA)
        num_partitions = math.ceil(num_partitions / FAN_IN)
    return reduce(
        merge, (pickle.loads(row.value) for row in sorted(partials.collect()))
    )


def _rebatch_by_source_partition(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Restore the batch boundaries each partition had before coalescing. A `batch_size` below 1 means no limit."""

    def split_by_partition() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            partition_ids = batch[_SOURCE_PARTITION].to_numpy()
            for start, stop in pairwise(
                np.flatnonzero(np.diff(partition_ids, prepend=-1, append=-1))
            ):
                yield partition_ids[start], batch[start:stop].drop_columns(
                    _SOURCE_PARTITION
                )

    for _, partition_chunks in groupby(split_by_partition(), key=lambda item: item[0]):
        buffer = []
        for _, chunk in partition_chunks:
            rows = pa.concat_batches([*buffer, chunk]) if buffer else chunk
            num_ready = (
                len(rows) - len(rows) % batch_size if batch_size > 0 else len(rows)
            )
            buffer = [rows[num_ready:]] if num_ready < len(rows) else []
            if num_ready:
                yield rows[:num_ready]
        yield from buffer

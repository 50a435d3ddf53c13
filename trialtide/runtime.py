"""Cluster runtime utilities: shared scratch storage, checkpointing and concurrent actions."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from fractions import Fraction
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000
_SESSION_BYTES = 150 << 20

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    If none is configured, fall back to a temporary directory in local mode and raise on a cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="trialtide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/trialtide/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, preserving partitions and their row order."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch Parquet table and read it back.

    Unlike a checkpoint, this gives accurate size statistics for broadcast joins and supports column pruning.
    """
    path = new_shared_path(df.sparkSession, "scratch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the context. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def checkpoint_deterministically(
    df: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Checkpoint `df` partitioned and sorted by its unique `keys`, so seeded fits are reproducible."""
    return checkpoint_df(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def choose_partition_count(
    row_count: int, min_rows_per_task: int = MIN_ROWS_PER_TASK
) -> int:
    """Choose the partition count for a table that is scanned repeatedly.

    Every scan incurs per-task overhead, so task count and task size both scale with the square root of the
    row count, up to `MAX_ROWS_PER_TASK` rows per task. Cluster size is ignored so it cannot affect results.
    """
    balanced_count = math.sqrt(row_count / min_rows_per_task)
    return max(1, math.ceil(balanced_count), math.ceil(row_count / MAX_ROWS_PER_TASK))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation for small data, such as model parameters or grid points, without launching tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return the results in the order of `items`."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def get_model_memory_bytes(spark: SparkSession) -> int:
    """Return the driver heap bytes available for building Spark ML models, after Spark's own overhead."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory() - _SESSION_BYTES


class CapacityLimiter:
    """Concurrency limiter that blocks new actions while the acquired shares total 1 or more."""

    def __init__(self) -> None:
        self._taken = Fraction(0)
        self._changed = threading.Condition()

    @contextmanager
    def take(self, share: Fraction) -> Iterator[None]:
        """Block until any capacity is free, then hold `share` for the duration of the context."""
        with self._changed:
            self._changed.wait_for(lambda: self._taken < 1)
            self._taken += share
        try:
            yield
        finally:
            with self._changed:
                self._taken -= share
                self._changed.notify_all()


class SharedResultCache:
    """Thread-safe cache for results shared by concurrent actions. The first caller computes each result."""

    def __init__(self) -> None:
        self._locks, self._results = {}, {}

    def once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Get or compute the result for `key`. Failures are not cached, so the next caller retries."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

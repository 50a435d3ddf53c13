"""Parquet sinks with exactly-once writes per micro-batch. Files are only ever added, never overwritten."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from trialtide.runtime import cached, create_local_df
from trialtide.sources import files
from trialtide.sources.sinks import write_table

MANIFEST = "manifest.txt"


@dataclass(frozen=True)
class _BatchStore:
    """Base store that writes each batch attempt to its own directory and uses one committed attempt per batch."""

    spark: SparkSession
    path: str
    schema: str

    def _finished(self) -> dict[int, str]:
        attempt_ids = reversed(
            files.list_complete_partitions(self.spark, self.path, "batch")
        )
        return {
            int(attempt_id.partition("-")[0]): f"batch={attempt_id}"
            for attempt_id in attempt_ids
        }

    def _new_attempt(self, batch_id: int) -> str | None:
        """Return a directory name for a new attempt, or None if the batch is already committed."""
        if batch_id <= max(self._finished(), default=-1):
            return None
        return f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def _scan(self, subdirs: Collection[str]) -> DataFrame:
        if not subdirs:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{subdir}" for subdir in subdirs)
        )


class GrowingTable(_BatchStore):
    """A table to which each batch appends its rows."""

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read all committed batches, optionally restricted to `batch_ids`."""
        return self._scan(
            [
                subdir
                for id_, subdir in self._finished().items()
                if batch_ids is None or id_ in batch_ids
            ]
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows. Does nothing if the batch is already committed."""
        if batch_dir := self._new_attempt(batch_id):
            write_table(df, f"{self.path}/{batch_dir}")


@dataclass(frozen=True)
class KeyedTable(_BatchStore):
    """A copy-on-write table with one row per key. Each batch rewrites only the partitions it affects.

    `partition` must be a date or number derived from the key. `merge` reduces existing and new rows to one per
    key; without it, a batch's rows replace their partitions. The latest committed batch's `MANIFEST` lists the
    current directory of every partition. These hold plain Parquet for any reader; unlisted ones can be expired.
    """

    partition: Column
    merge: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self._scan(self._current().values())

    def rewritten_by(self, batch_id: int) -> DataFrame:
        """Read all rows in the partitions last rewritten by the given batch."""
        batch_dir = self._finished()[batch_id]
        return self._scan(
            [
                subdir
                for subdir in self._current().values()
                if subdir.startswith(batch_dir)
            ]
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows into the table. Does nothing if the batch is already committed."""
        if not (batch_dir := self._new_attempt(batch_id)):
            return
        partition_dirs = self._current()
        with cached(df):
            if self.merge and partition_dirs:
                affected = {
                    part
                    for part, in df.select(self.partition.cast("string"))
                    .distinct()
                    .collect()
                }
                df = df.unionByName(
                    self._scan(
                        [
                            partition_dirs[part]
                            for part in affected & partition_dirs.keys()
                        ]
                    )
                )
            merged_df = (self.merge(df) if self.merge else df).withColumn(
                "part", self.partition
            )
            merged_df.hint("rebalance", "part").write.partitionBy("part").parquet(
                f"{self.path}/{batch_dir}/rows"
            )
        for partition_path in files.glob_paths(
            self.spark, f"{self.path}/{batch_dir}/rows/part=*"
        ):
            part = partition_path.rpartition("=")[2]
            partition_dirs[part] = f"{batch_dir}/rows/part={part}"
        files.write_text(
            self.spark,
            f"{self.path}/{batch_dir}/{MANIFEST}",
            "\n".join(sorted(partition_dirs.values())),
        )
        files.mark_complete(self.spark, f"{self.path}/{batch_dir}")

    def _current(self) -> dict[str, str]:
        if not (committed := self._finished()):
            return {}
        manifest = files.read_text(
            self.spark, f"{self.path}/{committed[max(committed)]}/{MANIFEST}"
        )
        return {subdir.rpartition("=")[2]: subdir for subdir in manifest.splitlines()}

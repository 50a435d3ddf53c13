"""Helpers for reading file streams and running them with the `availableNow` trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from trialtide.sources.warehouse import SCHEMAS, replace_nans_with_nulls

# Split a large backlog into several micro-batches to limit reprocessing after a failure.
BYTES_PER_BATCH = 256 * 2**30


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes every file once. The default `maxFileAge` would skip those over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `path`, using a warehouse table's schema."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[table])
    return replace_nans_with_nulls(reader.parquet(path, recursiveFileLookup=True))


def run_available_now(writer: DataStreamWriter, target_dir: str) -> None:
    """Run a stream from its checkpoint in `target_dir` until all currently available files are processed."""
    writer = writer.option("checkpointLocation", f"{target_dir}/checkpoint")
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Exactly-once ingestion of CSV files from a drop directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.operators.frames import union_all
from trialtide.operators.joins import lookup_join
from trialtide.runtime import stored
from trialtide.sources import files
from trialtide.sources.csv_files import file_name
from trialtide.streaming.batch_table import GrowingTable
from trialtide.streaming.file_streams import (
    create_file_stream_reader,
    run_available_now,
)

_LINES_SCHEMA = (
    "file_name string, split_start bigint, line_text string, line_order bigint"
)


def ingest_new_files(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    force: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Ingest the lines of each unprocessed `*.csv` file. Use `read_ingested_lines` to read them.

    `force` starts a new load with a fresh checkpoint, which reprocesses every file. Files that Spark
    treats as hidden (leading dot or underscore) are streamed from a copy in the load directory.
    """
    load_ids = _list_load_ids(spark, target_dir)
    load_dir = f"{target_dir}/load={max(load_ids) + force if load_ids else 0}"
    files.copy_hidden_files(
        spark,
        files.glob_paths(spark, f"{source_dir}/{{[._]*.csv,.csv}}"),
        f"{load_dir}/revealed",
    )

    def stream_lines(path: str, file_name_col: Column) -> DataFrame:
        return (
            create_file_stream_reader(spark, files_per_batch)
            .text(path, lineSep="\n", pathGlobFilter="*.csv")
            .select(
                file_name_col.alias("file_name"),
                F.col("_metadata.file_block_start").alias("split_start"),
                F.regexp_replace("value", r"\r\z", "").alias("line_text"),
            )
        )

    original_name = F.substr(file_name(), F.lit(len(files.HIDDEN_COPY_PREFIX) + 1))
    lines = stream_lines(source_dir, file_name()).union(
        stream_lines(f"{load_dir}/revealed", original_name)
    )

    def write_batch(df: DataFrame, batch_id: int) -> None:
        _lines_table(spark, load_dir).write(
            df.withColumn("line_order", F.monotonically_increasing_id()), batch_id
        )

    run_available_now(lines.writeStream.foreachBatch(write_batch), load_dir)


def read_ingested_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the latest version of each ingested file. Sort by `split_start` and `line_order` to restore line order.

    A file never spans batches, so even an interrupted reload returns only complete files.
    """
    load_ids = _list_load_ids(spark, target_dir) or [0]
    lines = union_all(
        _lines_table(spark, f"{target_dir}/load={load}")
        .read()
        .withColumn("load", F.lit(load))
        for load in load_ids
    )
    if len(load_ids) > 1:
        latest_loads = stored(
            lines.groupBy("file_name").agg(F.max("load").alias("load"))
        )
        lines = lookup_join(lines, latest_loads, ["file_name", "load"])
    return lines.drop("load")


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Count lines, empty lines and characters per ingested file, for reconciliation with the source."""
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("line_text") == "").alias("empty_lines"),
        F.sum(F.length("line_text")).alias("char_count"),
    )


def _list_load_ids(spark: SparkSession, target_dir: str) -> list[int]:
    return [
        int(path.rpartition("=")[2])
        for path in files.glob_paths(spark, f"{target_dir}/load=*")
    ]


def _lines_table(spark: SparkSession, load_dir: str) -> GrowingTable:
    return GrowingTable(spark, f"{load_dir}/lines", _LINES_SCHEMA)

"""Parquet and CSV sinks. Only `overwrite_stage` overwrites existing data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trialtide.runtime import run_concurrently
from trialtide.sources import files

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Standard CSV with a header: embedded quotes are doubled and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

log = logging.getLogger(__name__)


def _write_parquet(df: DataFrame, path: str, mode: str) -> DataFrame:
    df.write.mode(mode).option(SUCCESS_MARKER_SETTING, True).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    return _write_parquet(df, path, "errorifexists")


def overwrite_stage(df: DataFrame, path: str) -> DataFrame:
    """Like `write_table`, but overwrite a previous run's table. Raises if `path` contains non-Spark files."""
    names = (
        entry.rpartition("/")[2] for entry in files.list_paths(df.sparkSession, path)
    )
    if unexpected_files := [
        name for name in names if not name.startswith(("part-", "_", "."))
    ]:
        raise FileExistsError(
            f"{path} is not a table that Spark wrote: found {unexpected_files[0]}"
        )
    return _write_parquet(df, path, "overwrite")


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising if it has no completion marker."""
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(path)


def append_log(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet run history table."""
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> None:
    """Write a new CSV export partitioned by the `split_by` columns, and log its path."""
    df.write.options(**CSV_DIALECT).partitionBy(*split_by).csv(path)
    log.info("wrote %s", path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a `write_csv` export losslessly, preserving line breaks and empty strings."""
    # Use a null sentinel that never occurs in the data, so quoted empty strings are not read as null.
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, multiLine=True, nullValue="\0"
    )


def write_reports(output_dir: str, **reports: DataFrame) -> None:
    """Export each of a job's auxiliary reports as `<name>.csv`."""
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        lambda name: write_csv(reports[name], f"{output_dir}/{name}.csv"),
        reports,
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Materialize `df` as `<path>.parquet`, export it to `<path>.csv`, and return the Parquet table."""
    table = write_table(df, f"{path}.parquet")
    write_csv(table, f"{path}.csv")
    return table

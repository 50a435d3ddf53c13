"""Daily visit and signup counts per platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.operators.frames import last_per_key
from trialtide.operators.timeseries import signup_rate, visit_counts
from trialtide.streaming.batch_table import KeyedTable
from trialtide.streaming.file_streams import run_available_now, read_table_stream

_KEY_COLUMNS = ("visit_day", "platform")


def daily_visits_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    """Return the visits table, keyed by date and platform. Counts only increase, so the highest is the latest."""
    schema = "visit_day date, platform string, visit_count bigint, signups bigint, signup_rate double"
    month = F.trunc("visit_day", "month")
    return KeyedTable(
        spark,
        f"{target_dir}/table",
        schema,
        month,
        lambda df: last_per_key(df, _KEY_COLUMNS, ["visit_count"]),
    )


def update_daily_visits(
    spark: SparkSession,
    visits_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add new visits to the daily counts. Streaming state holds one row per date and platform regardless of volume."""
    aggregates = visit_counts() | {"signup_rate": signup_rate()}
    counts = (
        read_table_stream(spark, visits_dir, "visits", files_per_batch)
        .withColumn("visit_day", F.col("visit_date").cast("date"))
        .dropna(subset=_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    table = daily_visits_table(spark, target_dir)
    run_available_now(
        counts.writeStream.outputMode("update").foreachBatch(table.write), target_dir
    )
    return table.read()

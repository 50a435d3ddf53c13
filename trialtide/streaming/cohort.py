"""Incrementally update the labelled cohort as trial starts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import CHANNEL, LABEL, TRIAL_LENGTH, USER
from trialtide.operators.cohort import filter_eligible_trials, label_conversion
from trialtide.operators.frames import last_per_key
from trialtide.streaming.batch_table import KeyedTable
from trialtide.streaming.file_streams import run_available_now, read_table_stream

USER_BUCKETS = 16
_SCHEMA = f"""
    {USER} bigint, start_id bigint, create_time timestamp_ntz, {TRIAL_LENGTH} int, {CHANNEL} string,
    {LABEL} int"""


def _get_latest_starts(starts: DataFrame) -> DataFrame:
    return last_per_key(starts, [USER], ["create_time", "start_id"])


def cohort_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    """Return the table of each user's latest eligible start, by event time rather than arrival time."""
    return KeyedTable(
        spark,
        f"{target_dir}/table",
        _SCHEMA,
        F.pmod(F.xxhash64(USER), F.lit(USER_BUCKETS)),
        _get_latest_starts,
    )


def update_cohort(
    spark: SparkSession,
    starts_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new starts by user. All state is kept in the table, so no state store is needed."""
    starts = read_table_stream(spark, starts_dir, "trial_starts", files_per_batch)
    eligible = label_conversion(filter_eligible_trials(starts, by=TRIAL_LENGTH)).dropna(
        subset=[USER, "create_time"]
    )
    updates = eligible.selectExpr(
        USER, "id AS start_id", "create_time", TRIAL_LENGTH, CHANNEL, LABEL
    )
    table = cohort_table(spark, target_dir)
    run_available_now(updates.writeStream.foreachBatch(table.write), target_dir)
    return table.read()

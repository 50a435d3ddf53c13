"""Streaming join of discussion posts to the trials during which they were created."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import USER
from trialtide.operators.frames import union_all
from trialtide.operators.joins import is_within_trial, lookup_join
from trialtide.streaming.batch_table import GrowingTable
from trialtide.streaming.file_streams import run_available_now, read_table_stream

_STARTS_SCHEMA = f"start_id bigint, {USER} bigint, create_time timestamp_ntz, original_trial_end timestamp_ntz"
_POSTS_SCHEMA = f"post_id bigint, {USER} bigint, post_time timestamp_ntz, score bigint"


def _matches(posts: DataFrame, starts: DataFrame) -> DataFrame:
    return (
        lookup_join(posts, starts, [USER])
        .filter(is_within_trial("post_time"))
        .select("start_id", *posts.columns)
    )


def update_trial_posts(
    spark: SparkSession,
    starts_dir: str,
    posts_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join deduplicated posts to trial starts and append each match once, regardless of arrival order.

    Rows can arrive arbitrarily late, so both sides are retained indefinitely. Each row is stored once, in a
    table rather than the state store. Each micro-batch joins its new rows to these tables and splits only
    skewed user keys.
    """
    starts, posts = (
        GrowingTable(spark, f"{target_dir}/{name}", schema)
        for name, schema in (("starts", _STARTS_SCHEMA), ("posts", _POSTS_SCHEMA))
    )
    matches = GrowingTable(
        spark, f"{target_dir}/table", f"start_id bigint, {_POSTS_SCHEMA}"
    )
    starts_stream = (
        read_table_stream(spark, starts_dir, "trial_starts", files_per_batch)
        .selectExpr("id AS start_id", USER, "create_time", "original_trial_end")
        .dropna()
    )
    posts_stream = (
        read_table_stream(spark, posts_dir, "discussions", files_per_batch)
        .selectExpr(
            "id AS post_id", f"user_id AS {USER}", "create_time AS post_time", "score"
        )
        .dropna(subset=[USER, "post_time"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_posts = posts.read(range(batch_id))
        batch_posts = (
            batch_df.filter(F.isnull("start_id"))
            .select(*posts_stream.columns)
            .dropDuplicates(["post_id"])
        )
        posts.write(batch_posts.join(existing_posts, "post_id", "left_anti"), batch_id)
        starts.write(
            batch_df.filter(F.isnotnull("start_id")).select(*starts_stream.columns),
            batch_id,
        )
        new_matches = _matches(posts.read([batch_id]), starts.read()), _matches(
            existing_posts, starts.read([batch_id])
        )
        matches.write(union_all(new_matches), batch_id)

    run_available_now(
        union_all([starts_stream, posts_stream]).writeStream.foreachBatch(
            process_batch
        ),
        target_dir,
    )
    return matches.read()

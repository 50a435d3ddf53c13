"""Data quality checks and profiling for the raw tables. Run these before relying on downstream outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.operators import profiling
from trialtide.operators.courses import enrich_views
from trialtide.operators.frames import union_all
from trialtide.runtime import create_local_df
from trialtide.sources.warehouse import Warehouse

NULL_CHECKED_TABLES = ("trial_starts", "video_views", "reviews")
# The join key or expected unique key of each table.
AUDITED_KEYS = {
    "trial_starts": "user_uid",
    "subs_meta": "user_uid",
    "user_comments": "id",
    "reviews": "review_id",
}
# (table, user column, time column) for each activity log.
ACTIVITY_LOGS = (
    ("video_views", "uid", "view_date"),
    ("user_comments", "user_id", "create_time"),
    ("discussions", "user_id", "create_time"),
    ("projects", "uid", "create_time"),
    ("reviews", "uid", "create_time"),
    ("user_follows", "follower_uid", "follow_time"),
    ("user_follows", "target_uid", "follow_time"),
)
MEASURES = {
    "video_views": ("seconds_watched", "video_duration"),
    "reviews": ("rating",),
    "user_comments": ("score",),
}
ATTRIBUTION_COLUMNS = (
    "sub_utm_channel",
    "sub_utm_source",
    "sub_utm_medium",
    "sub_utm_campaign",
    "sub_utm_term",
    "referral_source",
)


def _prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of `trial_starts`, `video_views` and `reviews`."""
    tables = Warehouse(spark, data_dir)
    return union_all(
        _prepend_literal_columns(profiling.count_nulls(tables[name]), source_table=name)
        for name in NULL_CHECKED_TABLES
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that would cause join fan-out, and report whether their rows are identical or conflict."""
    tables = Warehouse(spark, data_dir)
    return profiling.find_duplicate_keys(
        {name: (tables[name], key) for name, key in AUDITED_KEYS.items()}
    )


def activity_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct user count and time range of each activity log."""
    tables = Warehouse(spark, data_dir)
    return union_all(
        _prepend_literal_columns(
            profiling.summarize_log(tables[name], user_col, time_col),
            source_table=name,
            user_column=user_col,
        )
        for name, user_col, time_col in ACTIVITY_LOGS
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quartiles of the viewing, rating and vote measures."""
    tables = Warehouse(spark, data_dir)
    values = union_all(
        profiling.unpivot_measures(tables[name], columns)
        for name, columns in MEASURES.items()
    )
    metrics = create_local_df(
        spark,
        [[metric] for columns in MEASURES.values() for metric in columns],
        "metric string",
    )
    summary = profiling.describe(values, "value", ["metric"])
    return metrics.join(summary, "metric", "left").fillna({"value_count": 0})


def approx_attribution_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each attribution column to identify candidates for one-hot encoding."""
    year = F.year("create_time")
    month = F.month("create_time")
    signup_month = F.when(
        F.isnotnull("create_time"), F.format_string("%04d-%02d", year, month)
    )
    starts = Warehouse(spark, data_dir)["trial_starts"].withColumn(
        "signup_month", signup_month
    )
    return profiling.approximate_cardinality(
        starts, ATTRIBUTION_COLUMNS, "signup_month"
    )


def approx_watch_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of seconds watched per view for each subcategory."""
    tables = Warehouse(spark, data_dir)
    views = tables["video_views"].select("class_id", "seconds_watched")
    categorized_views = enrich_views(views, tables["classes"], ["subcategory"]).filter(
        F.isnotnull("subcategory")
    )
    quartiles = profiling.approximate_quartiles(
        categorized_views, "seconds_watched", ["subcategory"]
    )
    return quartiles.withColumnsRenamed(
        {"min_value": "min_seconds", "max_value": "max_seconds"}
    )

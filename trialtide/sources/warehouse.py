"""Schemas and reader for the warehouse tables, each stored as `<folder>/<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trialtide.functions.numeric import nan_to_null

SCHEMAS = {
    "trial_starts": """
        id bigint, user_uid bigint, create_time timestamp_ntz, is_active boolean, plan_length int,
        is_team boolean, is_scholarship boolean, is_direct_to_paid boolean, had_trial boolean,
        was_upgraded boolean, trial_length_days int, trial_length_offer string,
        original_trial_end timestamp_ntz, first_payment_time timestamp_ntz, is_refunded boolean,
        cancellation_time timestamp_ntz, is_cancelled boolean, payment_provider string,
        payment_ux string, sub_utm_channel string, sub_utm_source string, sub_utm_medium string,
        sub_utm_campaign string, sub_utm_term string, referral_source string""",
    "subs_meta": """
        user_uid bigint, signup_country_name string, signup_geo_region string,
        signup_platform string""",
    "video_views": """
        uid bigint, class_id bigint, lesson_id bigint, is_trailer boolean, view_date timestamp_ntz,
        video_duration double, seconds_watched double""",
    "classes": """
        class_id bigint, category string, subcategory string, is_top_teacher boolean,
        has_non_english_content boolean, create_time timestamp_ntz, n_lessons int, level_id int,
        review_avg double, quality_grade double, trailer_duration double, description string""",
    "user_comments": """
        id bigint, user_id bigint, create_time timestamp_ntz, score bigint, comment_text string""",
    "discussions": "id bigint, user_id bigint, create_time timestamp_ntz, score bigint",
    "projects": "id bigint, uid bigint, create_time timestamp_ntz, num_up bigint",
    "reviews": "review_id bigint, uid bigint, create_time timestamp_ntz, rating double",
    "user_follows": "follower_uid bigint, target_uid bigint, follow_time timestamp_ntz",
    "visits": "visit_date timestamp_ntz, platform string, has_signup boolean",
    "lexicon": "word string, word_kind string, valence double, is_stop_word boolean",
}


def column_types(table: str) -> dict[str, str]:
    """Return a mapping of column name to SQL type for a warehouse table."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, sql_type in df.dtypes if sql_type in ("float", "double")
    ]
    return (
        df.withColumns({name: nan_to_null(name) for name in float_columns})
        if float_columns
        else df
    )


@dataclass(frozen=True)
class Warehouse:
    """Reads a directory's tables by name, e.g. `Warehouse(spark, folder)["video_views"]`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS[name])
        return replace_nans_with_nulls(reader.parquet(f"{self.folder}/{name}.parquet"))

"""Build the feature table for production training and scoring, with one labelled row per trial viewer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.domain import CHANNEL, LABEL, TRIAL_LENGTH, USER
from trialtide.functions.names import (
    columns_by_value,
    feature_name,
    quoted,
    value_columns,
)
from trialtide.functions.numeric import flag
from trialtide.operators.cohort import label_conversion, get_latest_starts
from trialtide.operators.courses import enrich_views
from trialtide.operators.encoding import one_hot_encode
from trialtide.operators.frames import to_long, collect_vocabulary
from trialtide.operators.joins import attach_features
from trialtide.operators.watch import (
    EDGE_LENGTH_COLUMNS,
    EDGE_WATCH_COLUMNS,
    edge_day_sums,
    with_elapsed_day,
)
from trialtide.runtime import stored

# Countries that have a dedicated indicator column.
COUNTRY_FLAGS = {
    "country_us": "United States",
    "country_uk": "United Kingdom",
    "country_ca": "Canada",
    "country_in": "India",
}
# Features present in every batch. Channel and subcategory features vary with the data.
FIXED_FEATURES = (
    TRIAL_LENGTH,
    *EDGE_WATCH_COLUMNS,
    *EDGE_LENGTH_COLUMNS,
    *COUNTRY_FLAGS,
)


def _build_viewing_features(
    cohort_df: DataFrame, views_df: DataFrame, classes_df: DataFrame
) -> DataFrame:
    """Compute each user's edge-day totals and share of watch time per subcategory.

    Raw views are joined only to trials, because elapsed days depend on the trial's start time.
    They are aggregated by user and course before the catalogue join.
    """
    subject_cols = value_columns(
        "subcategory", collect_vocabulary(classes_df, "subcategory")
    )
    subject_index = F.array_position(
        F.lit(list(subject_cols)), F.col("subcategory")
    ).cast("int")
    view_events_df = views_df.select(
        "uid", "class_id", "view_date", "seconds_watched", "video_duration"
    )
    trials_df = cohort_df.select(
        USER, "create_time", (F.col(TRIAL_LENGTH) - 1).alias("last_day")
    )
    per_course_df = (
        with_elapsed_day(view_events_df, trials_df)
        .groupBy(USER, "class_id")
        .agg(
            *edge_day_sums(),
            F.sum("seconds_watched").alias("seconds_watched"),
            F.max("trial_day").alias("trial_day"),
        )
    )
    enriched_df = enrich_views(
        per_course_df,
        classes_df.withColumn("subject_no", subject_index),
        ["subject_no"],
        origin=views_df,
    )

    def build_share_expr(index: int) -> Column:
        subtotal, total = (
            f"sum(CASE WHEN subject_no {cond} THEN seconds_watched END)"
            for cond in (f"= {index}", "> 0")
        )
        return F.expr(f"coalesce(try_divide({subtotal}, {total}), 0D)")

    share_exprs = (
        build_share_expr(index).alias(name)
        for index, name in enumerate(subject_cols.values(), start=1)
    )
    has_required_views = (
        (F.count("trial_day") > 0) & (F.count("subject_no") > 0)
    ).alias("_has_both")
    edge_day_exprs = (
        F.sum(name).alias(name) for name in (*EDGE_WATCH_COLUMNS, *EDGE_LENGTH_COLUMNS)
    )
    per_user_df = enriched_df.groupBy(USER).agg(
        *edge_day_exprs, *share_exprs, has_required_views
    )
    return per_user_df.filter("_has_both").drop("_has_both")


def clean_trials(
    starts_df: DataFrame,
    views_df: DataFrame,
    classes_df: DataFrame,
    signups_df: DataFrame,
) -> DataFrame:
    """Return each user's latest trial start with its label and viewing, subcategory, country and channel features.

    `starts_df` must already be filtered for eligibility. Users are kept only if they have a view on
    elapsed days 1 to 30 and a view of a course with a subcategory. Country flags are null for users
    missing from `signups_df`.
    """
    cohort_df = get_latest_starts(label_conversion(starts_df))
    country = F.col("signup_country_name")
    country_flags_df = signups_df.groupBy(USER).agg(
        *(
            F.max(flag(country == name)).alias(column)
            for column, name in COUNTRY_FLAGS.items()
        )
    )
    viewers_df = cohort_df.join(
        _build_viewing_features(cohort_df, views_df, classes_df), USER
    )
    users_df = stored(attach_features(viewers_df, country_flags_df))
    return users_df.withColumns(
        one_hot_encode(CHANNEL, collect_vocabulary(users_df, CHANNEL), prefix="channel")
    )


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the model input columns in `df`, sorted by feature name."""
    feature_cols = [name for name in FIXED_FEATURES if name in df.columns]
    for prefix in ("channel", "subcategory"):
        feature_cols += columns_by_value(prefix, df.columns).values()
    return sorted(feature_cols, key=feature_name)


def finalize_features(cleaned_df: DataFrame) -> DataFrame:
    """Select the user, label and features, casting features to double and filling their nulls with 0.

    Drops timestamps, status and columns that are constant after the eligibility filter.
    """
    feature_cols = map(quoted, get_feature_columns(cleaned_df))
    return cleaned_df.selectExpr(
        USER,
        LABEL,
        *(f"coalesce(double({name}), 0) AS {name}" for name in feature_cols),
    )


def get_trainable_columns(training_df: DataFrame) -> list[str]:
    """Return the feature columns, excluding channels with no users in the training data."""
    channel_cols = list(columns_by_value("channel", training_df.columns).values())
    stats = training_df.selectExpr(
        "count(*)", *(f"max({quoted(name)})" for name in channel_cols)
    ).first()
    unseen_channels = {
        name for name, max_value in zip(channel_cols, stats[1:]) if not max_value
    }
    return [
        name for name in get_feature_columns(training_df) if name not in unseen_channels
    ]


def unpivot_features(features_df: DataFrame) -> DataFrame:
    """Unpivot a feature table to a fixed schema with one row per user and `feature`."""
    columns = {
        feature_name(name): quoted(name) for name in get_feature_columns(features_df)
    }
    long_df = to_long(features_df, [USER, LABEL], columns, "feature", "feature_value")
    return long_df.select(USER, "feature", LABEL, "feature_value")

"""The first two production pipeline stages: batch cleaning and feature engineering.

A batch is either the historical data in the warehouse or a set of CSV files with a common name prefix.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import CHANNEL, LABEL, TRIAL_LENGTH, USER
from trialtide.functions.names import feature_name, quoted
from trialtide.operators import features
from trialtide.operators.encoding import align_features
from trialtide.operators.frames import first_per_key, to_long
from trialtide.operators.watch import EDGE_LENGTH_COLUMNS, EDGE_WATCH_COLUMNS
from trialtide.runtime import new_shared_path
from trialtide.sources import exports, files
from trialtide.sources.csv_files import POSITION
from trialtide.sources.sinks import read_stage, overwrite_stage
from trialtide.sources.spec import load_specs
from trialtide.sources.warehouse import Warehouse

HISTORY_BATCH = "history"
RECENT_DAYS = 14


def cleaned_path(output_dir: str, batch: str) -> str:
    """Return the path of a batch's cleaned table."""
    return f"{output_dir}/cleaned/{batch}.parquet"


def features_path(output_dir: str, batch: str) -> str:
    """Return the path of a batch's feature table."""
    return f"{output_dir}/features/{batch}.parquet"


def clean_batch(
    warehouse: Warehouse,
    batch: str = HISTORY_BATCH,
    drop_dir: str | None = None,
    spec_file: str | None = None,
) -> DataFrame:
    """Read a batch's inputs according to their specs and clean them.

    Non-history batches read trial starts and views from `drop_dir`, which defaults to the
    warehouse directory. Courses and signup details always come from the warehouse.
    """
    specs = load_specs(spec_file)

    def read_table(name: str) -> DataFrame:
        return specs[name].apply(warehouse[name])

    if batch == HISTORY_BATCH:
        starts_df = read_table("trial_starts")
        views_df = read_table("video_views")
    else:
        reader_args = (warehouse.spark, drop_dir or warehouse.folder, batch, spec_file)
        # Deduplicate redelivered trial starts by id, keeping the first occurrence.
        raw_starts_df = exports.read_starts(*reader_args, with_position=True)
        starts_df = first_per_key(raw_starts_df, ["id"], [POSITION]).drop(POSITION)
        views_df = exports.read_views(*reader_args)
    return features.clean_trials(
        starts_df, views_df, read_table("classes"), read_table("subs_meta")
    )


def write_features(spark: SparkSession, batch: str, output_dir: str) -> DataFrame:
    """Build features from a batch's cleaned table and overwrite its feature table."""
    cleaned_df = read_stage(spark, cleaned_path(output_dir, batch))
    return overwrite_stage(
        features.finalize_features(cleaned_df), features_path(output_dir, batch)
    )


def build_model_features(warehouse: Warehouse) -> DataFrame:
    """Build the history batch's feature table for ad hoc analysis, without writing stage outputs."""
    return features.finalize_features(clean_batch(warehouse))


def build_cleaned_dataset(
    spark: SparkSession,
    data_dir: str,
    batch: str = HISTORY_BATCH,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    spec_file: str | None = None,
) -> DataFrame:
    """Overwrite `cleaned/<batch>.parquet` and return the columns common to all batches.

    The stored table also has a `channel=` flag per channel and a `subcategory=` share per subcategory.
    """
    cleaned_df = clean_batch(Warehouse(spark, data_dir), batch, drop_dir, spec_file)
    written_df = overwrite_stage(
        cleaned_df, cleaned_path(output_dir or new_shared_path(spark, "stages"), batch)
    )
    trial_columns = (USER, "create_time", "is_active", TRIAL_LENGTH, CHANNEL, LABEL)
    return written_df.select(
        *trial_columns,
        *EDGE_WATCH_COLUMNS,
        *EDGE_LENGTH_COLUMNS,
        *features.COUNTRY_FLAGS,
    )


def build_feature_set(
    spark: SparkSession,
    data_dir: str,
    batch: str = HISTORY_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite `features/<batch>.parquet` and return it with one row per user and feature.

    The batch is cleaned first, unless its cleaned table already exists in `output_dir`.
    """
    output_dir = output_dir or new_shared_path(spark, "stages")
    if not files.is_complete(spark, cleaned_path(output_dir, batch)):
        build_cleaned_dataset(spark, data_dir, batch, output_dir)
    return features.unpivot_features(write_features(spark, batch, output_dir))


def split_features_by_signup_date(
    warehouse: Warehouse, recent_days: int = RECENT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split historical features into earlier signups and signups in the data's last `recent_days` days."""
    cleaned_df = clean_batch(warehouse)
    signup_date = F.col("create_time").cast("date")
    last_date = cleaned_df.agg(F.max(signup_date)).first()[0]
    is_recent = F.datediff(F.lit(last_date), signup_date) < recent_days
    earlier_df = cleaned_df.filter(~is_recent)
    recent_df = cleaned_df.filter(is_recent)
    return features.finalize_features(earlier_df), features.finalize_features(recent_df)


def align_scoring_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align features for the last two weeks of signups to the training feature list, in long format.

    The feature list is derived from earlier signups only and saved as `feature_list.json`.
    """
    training_df, scoring_df = split_features_by_signup_date(Warehouse(spark, data_dir))
    path = f"{output_dir or new_shared_path(spark, 'layout')}/feature_list.json"
    files.write_text(
        spark, path, json.dumps(features.get_trainable_columns(training_df), indent=1)
    )

    feature_columns = json.loads(files.read_text(spark, path))
    aligned_df = scoring_df.select(
        USER, *align_features(scoring_df.columns, feature_columns)
    )
    columns_by_index = dict(enumerate(map(quoted, feature_columns)))
    name_expr = F.get(
        F.lit([feature_name(column) for column in feature_columns]), F.col("feature_no")
    )
    long_df = to_long(
        aligned_df, [USER], columns_by_index, "feature_no", "feature_value"
    )
    return long_df.select(
        USER, "feature_no", name_expr.alias("feature"), "feature_value"
    )

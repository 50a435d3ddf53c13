"""Build the wide analysis table and encode signup attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import CHANNEL, LABEL, OFFER, USER
from trialtide.functions.names import feature_name
from trialtide.operators import encoding
from trialtide.operators.cohort import filter_eligible_trials, with_signup_details
from trialtide.operators.frames import to_long, collect_vocabularies
from trialtide.operators.joins import attach_features
from trialtide.operators.watch import watch_matrix
from trialtide.plans.inputs import load_trial_activity, load_cohort
from trialtide.runtime import new_shared_path, stored
from trialtide.sources.sinks import read_csv, write_csv, write_table
from trialtide.sources.warehouse import Warehouse

START_ATTRIBUTES = ("payment_provider", "payment_ux", OFFER, CHANNEL, "sub_utm_source")
SIGNUP_ATTRIBUTES = ("signup_country_name", "signup_geo_region", "signup_platform")
CODED_ATTRIBUTES = START_ATTRIBUTES + SIGNUP_ATTRIBUTES
CODE_COLUMNS = tuple(map(encoding.code_column, CODED_ATTRIBUTES))
DUMMY_ATTRIBUTES = ("payment_provider", "payment_ux", "signup_platform")
_OUTCOME_COLUMNS = (
    "create_time",
    "original_trial_end",
    "cancellation_time",
    LABEL,
    "cancelled",
)

# Channels and countries with enough volume to get their own feature column.
MAIN_CHANNELS = (
    "Video Influencer",
    "Paid Search (Brand)",
    "Paid Search (Non-brand)",
    "Organic Search",
    "Direct",
)
COUNTRY_GROUPS = {
    "United States": ["United States"],
    "United Kingdom": ["United Kingdom"],
    "Canada": ["Canada"],
    "India": ["India"],
    "Western Europe": [
        "Spain",
        "France",
        "Germany",
        "Italy",
        "Portugal",
        "Denmark",
        "Netherlands",
    ],
}


def build_enriched_cohort(warehouse: Warehouse) -> DataFrame:
    """Materialize the cohort with its timestamps, outcomes and all eight categorical attributes."""
    cohort_df = load_cohort(warehouse).select(
        USER, *_OUTCOME_COLUMNS, *START_ATTRIBUTES
    )
    return stored(
        with_signup_details(cohort_df, warehouse["subs_meta"], SIGNUP_ATTRIBUTES)
    )


def build_attribute_lookups(warehouse: Warehouse, users_df: DataFrame) -> DataFrame:
    """Build code lookups: start attributes from all eligible trials, signup attributes from `users_df`."""
    starts_df = filter_eligible_trials(warehouse["trial_starts"]).dropna(
        subset=[USER, "create_time"]
    )
    source_dfs = starts_df.select(*START_ATTRIBUTES), users_df.select(
        *SIGNUP_ATTRIBUTES
    )
    return stored(encoding.build_code_lookups(*source_dfs))


def combined_table(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the wide table (one row per cohort user, including non-viewers) and its code lookups."""
    users_df = build_enriched_cohort(warehouse)
    lookups_df = build_attribute_lookups(warehouse, users_df)
    encoded_df = encoding.encode(users_df, CODED_ATTRIBUTES, lookups_df)
    daily_watch_df = watch_matrix(users_df, warehouse["video_views"])
    return (
        attach_features(
            encoded_df, daily_watch_df, load_trial_activity(warehouse, users_df)
        ),
        lookups_df,
    )


def require_one_row_per_user(df: DataFrame) -> None:
    """Raise ValueError on duplicate users, to catch join fan-out before it reaches downstream consumers."""
    if duplicates := df.groupBy(USER).count().filter("count > 1").take(1):
        raise ValueError(
            f"user {duplicates[0][USER]} has {duplicates[0]['count']} rows"
        )


def write_lookups(lookups_df: DataFrame, output_dir: str) -> None:
    """Write the lookups as CSV, partitioned as `lookups/attribute_name=<attribute>`."""
    write_csv(lookups_df, f"{output_dir}/lookups", split_by=["attribute_name"])


def read_lookups(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lookups exported by `write_lookups`."""
    lookups_df = read_csv(spark, f"{output_dir}/lookups", encoding.LOOKUP_SCHEMA)
    return lookups_df.select("attribute_name", "attribute_value", "code", "volume")


def decode_with_lookups(encoded_df: DataFrame, output_dir: str) -> DataFrame:
    """Decode a table's `_code` columns using the lookups in `output_dir`."""
    attributes = [
        name
        for name in CODED_ATTRIBUTES
        if encoding.code_column(name) in encoded_df.columns
    ]
    return encoding.decode(
        encoded_df, attributes, read_lookups(encoded_df.sparkSession, output_dir)
    )


def build_combined_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export `combined.csv` (outcome, encoded attributes, watch time and activity) and `lookups`."""
    output_dir = output_dir or new_shared_path(spark, "combined")
    wide_df, lookups_df = combined_table(Warehouse(spark, data_dir))
    combined_df = write_table(wide_df, f"{output_dir}/combined.parquet")
    require_one_row_per_user(combined_df)
    write_csv(combined_df, f"{output_dir}/combined.csv")
    write_lookups(lookups_df, output_dir)
    return combined_df


def build_category_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the lookups for the eight encoded attributes and return them as read back from CSV.

    A round-trip check runs before returning: the files must decode the cohort to its original values.
    """
    output_dir = output_dir or new_shared_path(spark, "lookups")
    warehouse = Warehouse(spark, data_dir)
    users_df = build_enriched_cohort(warehouse).select(USER, *CODED_ATTRIBUTES)
    lookups_df = build_attribute_lookups(warehouse, users_df)
    write_lookups(lookups_df, output_dir)

    values = F.struct(*CODED_ATTRIBUTES)
    encoded_df = encoding.encode(
        users_df.withColumn("original", values), CODED_ATTRIBUTES, lookups_df
    )
    if (
        mismatches := decode_with_lookups(encoded_df, output_dir)
        .filter(F.col("original") != values)
        .take(1)
    ):
        raise ValueError(
            f"the lookups in {output_dir} do not restore {mismatches[0].original}"
        )
    return read_lookups(spark, output_dir)


def channel_and_country_flags() -> dict[str, Column]:
    """One-hot encode the main channels and country groups, with a catch-all column for each attribute."""
    channel_flags = encoding.one_hot_encode_groups(
        CHANNEL, {name: [name] for name in MAIN_CHANNELS}, "channel"
    )
    return channel_flags | encoding.one_hot_encode_groups(
        "signup_country_name", COUNTRY_GROUPS, "country"
    )


def signup_flags(users_df: DataFrame) -> dict[str, Column]:
    """Return binary feature expressions for `build_enriched_cohort` rows, keyed by column name.

    Payment and platform are dummy encoded (baseline dropped); channel and country are one-hot encoded by group.
    """
    flags = {}
    for attribute, values in collect_vocabularies(users_df, DUMMY_ATTRIBUTES).items():
        flags |= encoding.dummy_encode(attribute, values)
    return flags | channel_and_country_flags()


def encode_signup_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trial user's payment, platform, channel and country as binary features in long format."""
    users_df = build_enriched_cohort(Warehouse(spark, data_dir))
    group_flags = {
        feature_name(column): flag
        for column, flag in channel_and_country_flags().items()
    }
    dummies_df = encoding.dummy_encode_long(users_df, USER, DUMMY_ATTRIBUTES)
    return dummies_df.unionByName(
        to_long(users_df, [USER], group_flags, "feature", "flag")
    )

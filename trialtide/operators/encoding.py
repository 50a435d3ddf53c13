"""Categorical encoding: one-hot encoding for low-cardinality columns, label encoding for any column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.functions.names import feature_name, quoted, value_columns
from trialtide.functions.numeric import flag
from trialtide.operators.frames import filter_by, to_long, union_all
from trialtide.operators.joins import fits_broadcast, lookup_join
from trialtide.operators.ordered import number_rows
from trialtide.runtime import stored

MISSING_CODE = -1
LOOKUP_SCHEMA = "attribute_value string, code int, volume bigint, attribute_name string"


def one_hot_encode(
    column: str, values: Sequence[str], prefix: str | None = None
) -> dict[str, Column]:
    """Return a 0/1 column `<prefix>=<value>` per listed value. Null and unlisted values encode as all zeros."""
    source = F.col(column)
    names = value_columns(prefix or column, values)
    return {name: source.eqNullSafe(value).cast("int") for value, name in names.items()}


def dummy_encode(
    column: str,
    values: Sequence[str],
    baseline: str | None = None,
    prefix: str | None = None,
) -> dict[str, Column]:
    """Apply `one_hot_encode`, omitting the baseline category (by default the first in sorted order)."""
    dropped_value = min(values, default=None) if baseline is None else baseline
    return one_hot_encode(
        column, [value for value in values if value != dropped_value], prefix
    )


def dummy_encode_long(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Dummy-encode in long format: each row's `key` with a 0/1 `flag` per `feature` (`<column>=<value>`).

    Categories are never collected to the driver, so columns can have any cardinality.
    """
    long_df = to_long(df, [F.col(key).alias("key")], columns, "attribute", "own_value")
    categories_df = stored(
        long_df.select("attribute", F.col("own_value").alias("value"))
        .dropna()
        .distinct()
    )
    baselines_df = categories_df.groupBy("attribute").agg(F.min("value").alias("value"))
    features_df = stored(
        categories_df.join(
            F.broadcast(baselines_df), categories_df.columns, "left_anti"
        )
    )
    return lookup_join(long_df, features_df, ["attribute"]).select(
        F.col("key").alias(key),
        F.concat("attribute", F.lit("="), "value").alias("feature"),
        flag(F.col("own_value") == F.col("value")).alias("flag"),
    )


def one_hot_encode_groups(
    column: str,
    groups: Mapping[str, Sequence[str]],
    prefix: str,
    default_group: str = "rest",
) -> dict[str, Column]:
    """Return a 0/1 column per named group of values, plus one for null and all other values."""
    source = F.col(column)
    flags = {group: flag(source.isin(list(values))) for group, values in groups.items()}
    flags[default_group] = 1 - flag(
        source.isin([value for values in groups.values() for value in values])
    )
    return {name: flags[group] for group, name in value_columns(prefix, flags).items()}


def build_code_lookups(*source_dfs: DataFrame) -> DataFrame:
    """Build a lookup table with the code and row count of each non-null value in every input column.

    Codes start at 0 and follow sorted order within `attribute_name`. The table stays distributed
    because columns such as the marketing source have high cardinality.
    """
    long_dfs = (
        to_long(df, [], df.columns, "attribute_name", "attribute_value")
        for df in source_dfs
    )
    counts_df = (
        union_all(long_dfs)
        .filter(F.isnotnull("attribute_value"))
        .groupBy("attribute_name", "attribute_value")
        .agg(F.count("*").alias("volume"))
    )
    numbered_df = number_rows(
        counts_df, ["attribute_value"], "position", by=["attribute_name"]
    )
    code = (F.col("position") - 1).cast("int").alias("code")
    return numbered_df.select("attribute_name", "attribute_value", code, "volume")


def code_column(attribute: str) -> str:
    """Return the name of an attribute's encoded column."""
    return f"{attribute}_code"


def encode(
    df: DataFrame, attributes: Sequence[str], lookups_df: DataFrame
) -> DataFrame:
    """Replace each attribute with its code, or -1 if unmatched. Preserves all rows, including duplicates."""
    renames = {name: (name, code_column(name)) for name in attributes}
    encoded_df = _apply_lookups(df, renames, lookups_df, "attribute_value", "code")
    return encoded_df.fillna(MISSING_CODE, [code_column(name) for name in attributes])


def decode(
    df: DataFrame, attributes: Sequence[str], lookups_df: DataFrame
) -> DataFrame:
    """Map codes from `encode` back to their values. Code -1 decodes to null."""
    renames = {name: (code_column(name), name) for name in attributes}
    return _apply_lookups(df, renames, lookups_df, "code", "attribute_value")


def _apply_lookups(
    df: DataFrame,
    renames: Mapping[str, tuple[str, str]],
    lookups_df: DataFrame,
    key_col: str,
    value_col: str,
) -> DataFrame:
    """Map each attribute with a separate left join, broadcasting small lookup tables."""
    result_df = df
    for attribute, (input_col, output_col) in renames.items():
        mapping_df = (
            filter_by(lookups_df, "attribute_name", attribute)
            .select(key_col, value_col)
            .toDF(input_col, output_col)
        )
        # Until the filtered lookup is materialized, its size estimate is that of all lookups combined.
        mapping_df = mapping_df if fits_broadcast(mapping_df) else stored(mapping_df)
        result_df = lookup_join(
            result_df, mapping_df, [input_col], "left", origin=df
        ).drop(input_col)
    return result_df


def align_features(
    available_cols: Sequence[str], training_cols: Sequence[str]
) -> list[Column]:
    """Return expressions that align a DataFrame with the feature columns used in training.

    Missing features are filled with 0 and extra columns are dropped.
    """
    source_cols = {feature_name(name): quoted(name) for name in available_cols}
    return [
        F.expr(f"double({source_cols.get(feature_name(name), 0)}) AS {quoted(name)}")
        for name in training_cols
    ]

"""Helpers to filter, project, union, deduplicate and reshape DataFrames."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialtide.functions.names import quoted, value_columns

# Session config key and default for the maximum number of distinct values expanded into columns.
MAX_VALUE_COLUMNS_SETTING = "spark.trialtide.maxValueColumns"
MAX_VALUE_COLUMNS = 4096


def filter_by(df: DataFrame, column: str, allowed: object) -> DataFrame:
    """Keep rows where `column` equals a value or is in a list of values. Nulls never match."""
    values = list(allowed) if isinstance(allowed, (list, tuple, set)) else [allowed]
    return df.filter(F.col(quoted(column)).isin(values))


def project(
    df: DataFrame,
    keep: Collection[str] = (),
    containing: Collection[str] = (),
    types: Collection[str] = (),
    drop: Collection[str] = (),
) -> DataFrame:
    """Select columns by exact name, name substring or SQL type, excluding those in `drop`."""

    def is_selected(name: str, sql_type: str) -> bool:
        return (
            name in keep
            or sql_type in types
            or any(substring in name for substring in containing)
        )

    selected_cols = [
        name
        for name, sql_type in df.dtypes
        if is_selected(name, sql_type) and name not in drop
    ]
    return df.select(*map(quoted, selected_cols))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`; see `last_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    # Aggregate each column separately, rather than as one struct, so Spark can prune unused columns.
    sort_key = f"struct({', '.join(map(quoted, order_by))})"
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.expr(f"{agg_func}({name}, {sort_key}) AS {name}") for name in value_cols)
    )


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows by `order_by`, ranked from 1. Each task emits only its local top `k`."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def to_long(
    df: DataFrame,
    keep: Sequence[str | Column],
    columns: Sequence[str] | Mapping[object, str | Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and column, including nulls. Pass a mapping for custom labels.

    Unlike `DataFrame.unpivot`, this preserves the input partitioning and supports numeric labels.
    """
    cols_by_label = (
        columns if isinstance(columns, Mapping) else {c: quoted(c) for c in columns}
    )
    exploded_df = df.select(
        *keep, F.posexplode(F.array(*cols_by_label.values())).alias(name_col, value_col)
    )
    return exploded_df.withColumn(
        name_col, F.get(F.lit(list(cols_by_label)), F.col(name_col))
    )


def to_wide(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    pivot_values: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Pivot to one row per key and one `<prefix>=<value>` column per pivot value. Empty cells are null."""
    if not pivot_values:
        return df.select(*keys).distinct()
    # Pivot on positions to keep special characters out of Spark's generated column names.
    position = F.array_position(F.lit(list(pivot_values)), F.col(name_col))
    indexed_df = df.select(*keys, position.alias("_position"), value_col)
    wide_df = (
        indexed_df.groupBy(*keys)
        .pivot("_position", list(range(1, len(pivot_values) + 1)))
        .sum(value_col)
    )
    return wide_df.toDF(*keys, *value_columns(prefix, pivot_values).values())


def collect_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect the sorted, distinct, non-null values of string columns for encoding or pivoting.

    Raises `ValueError`, without collecting the remaining values, if the total exceeds the limit
    configured by `MAX_VALUE_COLUMNS_SETTING`.
    """
    limit = int(
        df.sparkSession.conf.get(MAX_VALUE_COLUMNS_SETTING, str(MAX_VALUE_COLUMNS))
    )
    distinct_df = to_long(df, [], columns, "column", "value").dropna().distinct()
    rows = distinct_df.orderBy("column", "value").take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{list(columns)} hold over {limit} values; group them or raise {MAX_VALUE_COLUMNS_SETTING}"
        )
    return {name: [row.value for row in rows if row.column == name] for name in columns}


def collect_vocabulary(df: DataFrame, column: str) -> list[str]:
    """Collect the vocabulary of a single column; see `collect_vocabularies`."""
    return collect_vocabularies(df, [column])[column]

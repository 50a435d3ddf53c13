"""Shared test helpers."""

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def run_sql(data_dir, sql) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory, treating NaN as null."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            table = pq.read_table(path)
            columns = [
                pc.if_else(c.is_nan(), None, c) if c.type == pa.float64() else c
                for c in table.columns
            ]
            connection.from_arrow(pa.table(columns, table.column_names)).create(
                path.stem
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_column.is_null().equals(expected_column.is_null()), field.name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_column.equals(expected_column), field.name


def rows(df) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def to_sorted_pandas(df, index="user_uid") -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, indexed and sorted by `index`."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return table.to_pandas().set_index(index).sort_index()


def read_export(export_dir) -> pd.DataFrame:
    """Read a CSV export's part files with pandas, as a consumer outside Spark would."""
    return pd.concat(
        map(pd.read_csv, sorted(Path(export_dir).glob("part-*"))), ignore_index=True
    )


def run_concurrently(tasks: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run small Spark jobs concurrently and wait for them. A failure is raised in the test that reads its result."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(task) for key, task in tasks.items()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rank_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def standardize(
    values: pd.DataFrame, fit_data: pd.DataFrame | None = None
) -> pd.DataFrame:
    reference = values if fit_data is None else fit_data
    stddev = reference.std(ddof=0).where(reference.min() < reference.max())
    return ((values - reference.mean()) / stddev).fillna(0.0)


def distances(left, right) -> np.ndarray:
    right = np.asarray(right)
    return np.array(
        [np.sqrt(np.square(right - point).sum(axis=1)) for point in np.asarray(left)]
    )


def to_spark_df(spark, pandas_df: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pandas_df, preserve_index=False))

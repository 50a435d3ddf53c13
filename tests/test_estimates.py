"""Tests that compare sketch-based estimates with exact results."""

import numpy as np
import pytest

from tests.support import to_sorted_pandas, run_sql
from trialtide.plans import quality


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    starts = run_sql(data_dir, "SELECT * FROM trial_starts").to_pandas()
    starts_by_period = {
        "all": starts,
        **dict(iter(starts.groupby(starts["create_time"].dt.strftime("%Y-%m")))),
    }
    estimates = to_sorted_pandas(
        quality.approx_attribution_cardinality(spark, data_dir),
        ["field_name", "signup_month"],
    )
    assert len(estimates) == len(starts_by_period) * len(quality.ATTRIBUTION_COLUMNS)
    for (column, period), estimate in estimates.iterrows():
        values = starts_by_period[period][column]
        assert estimate["filled_count"] == values.count()
        assert estimate["approx_distinct"] == pytest.approx(values.nunique(), rel=0.05)


def test_quartiles_are_within_one_percent_by_rank(spark, data_dir):
    sql = "SELECT subcategory, seconds_watched FROM video_views JOIN classes USING (class_id)"
    groups = (
        run_sql(data_dir, sql)
        .to_pandas()
        .dropna()
        .groupby("subcategory")["seconds_watched"]
    )
    estimates = to_sorted_pandas(
        quality.approx_watch_quartiles(spark, data_dir), "subcategory"
    )
    exact_stats = estimates[["value_count", "min_seconds", "max_seconds"]]
    np.testing.assert_array_equal(exact_stats, groups.agg(["count", "min", "max"]))
    for subcategory, values in groups:
        for column, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            assert (values < estimates.loc[subcategory, column]).sum() <= (
                quantile + 0.01
            ) * len(values) + 1
            assert (values <= estimates.loc[subcategory, column]).sum() >= (
                quantile - 0.01
            ) * len(values) - 1


def test_empty_table_has_no_distinct_values(spark, empty_dir):
    estimates = to_sorted_pandas(
        quality.approx_attribution_cardinality(spark, empty_dir), "field_name"
    )
    assert estimates.values.tolist() == [["all", 0, 0]] * len(
        quality.ATTRIBUTION_COLUMNS
    )

"""Compare clustering and PCA results with NumPy reference implementations on the same users."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    distances,
    to_sorted_pandas,
    read_export,
    run_concurrently,
    run_sql,
    standardize,
)
from trialtide.plans import segments
from trialtide.plans.features_sql import FEATURE_SET
from trialtide.plans.inputs_sql import OFFER_COHORT
from trialtide.plans.viewing_sql import CUMULATIVE_WATCH


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def reports(data_dir, tmp_path_factory):
    return tmp_path_factory.mktemp("segments")


@pytest.fixture(scope="module")
def result_of(spark, data_dir, reports):
    def run_job(job, *args):
        return job(spark, data_dir, *args).toArrow()

    report_jobs = (
        segments.segment_users,
        segments.watch_pattern_clusters,
        segments.mixed_type_segments,
    )
    other_jobs = (
        segments.choose_cluster_count,
        segments.watch_principal_components,
        segments.feature_variance_explained,
    )
    tasks = {job: partial(run_job, job, str(reports)) for job in report_jobs} | {
        job: partial(run_job, job) for job in other_jobs
    }
    futures = run_concurrently(tasks)
    return lambda job, key="user_uid": to_sorted_pandas(futures[job].result(), key)


@pytest.fixture(scope="module")
def cohort(data_dir):
    return to_sorted_pandas(
        run_sql(data_dir, f"WITH {OFFER_COHORT} SELECT * FROM cohort")
    )


@pytest.fixture(scope="module")
def days(data_dir):
    return to_sorted_pandas(
        run_sql(data_dir, CUMULATIVE_WATCH), ["user_uid", "trial_day"]
    )["watch_seconds"].unstack()


@pytest.fixture(scope="module")
def scaled_days(days, cohort):
    return standardize(days[cohort["payment_ux"].notna()])


def principal_axes(values, k):
    variances, axes = np.linalg.eigh(np.cov(values.T))
    axes = axes[:, ::-1][:, :k]
    return (
        axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(k)]),
        variances[::-1][:k] / variances.sum(),
    )


def between_cluster_sum_of_squares(points, labels):
    return (
        np.square(points.groupby(np.asarray(labels)).transform("mean") - points.mean())
        .sum()
        .sum()
    )


def run_kmeans_once(points, k, rng):
    centroids = points.to_numpy()[[rng.integers(len(points))]]
    while len(centroids) < k:
        weights = np.square(distances(centroids, points).min(axis=0))
        centroids = np.vstack(
            [centroids, points.iloc[rng.choice(len(points), p=weights / weights.sum())]]
        )
    for _ in range(50):
        labels = distances(centroids, points).argmin(axis=0)
        centroids = points.groupby(labels).mean()
    return labels


def assert_good_clustering(points, labels, k):
    assert labels.index.equals(points.index) and set(labels) == set(range(k))
    assert (
        distances(points.groupby(labels).mean(), points).argmin(axis=0) == labels
    ).mean() >= 0.99
    rng = np.random.default_rng(0)
    best_score = max(
        between_cluster_sum_of_squares(points, run_kmeans_once(points, k, rng))
        for _ in range(10)
    )
    assert between_cluster_sum_of_squares(points, labels) >= 0.9 * best_score


def exact_silhouette(pairwise_distances, labels):
    membership = np.eye(labels.max() + 1, dtype=bool)[labels]
    distance_sums = pairwise_distances @ membership
    cluster_sizes = membership.sum(axis=0)
    intra_dist = distance_sums[membership] / np.maximum(cluster_sizes[labels] - 1, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return np.where(
        cluster_sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()


def test_segment_users_computes_two_clusters_with_projections_and_profiles(
    result_of, days, scaled_days, reports
):
    users = result_of(segments.segment_users)
    assert_good_clustering(scaled_days, users["cluster_id"], 2)
    np.testing.assert_allclose(
        users[["pc1", "pc2"]],
        scaled_days @ principal_axes(scaled_days, 2)[0],
        atol=1e-8,
    )

    centroids = (
        read_export(reports / "centroids.csv").set_index("cluster_id").sort_index()
    )
    np.testing.assert_allclose(
        centroids, users.join(scaled_days).groupby("cluster_id").mean(), atol=1e-8
    )
    profiles = (
        read_export(reports / "day_profiles.csv")
        .set_index(["metric", "cluster_id"])
        .sort_index()
    )
    expected = days[2].groupby(users["cluster_id"]).agg(["mean", "median"])
    np.testing.assert_allclose(
        profiles.loc["day_2", ["mean_value", "median_value"]], expected
    )


def test_cluster_count_is_selected_by_approximate_silhouette_score(
    result_of, scaled_days
):
    result = result_of(segments.choose_cluster_count, ["k", "user_uid"])
    per_k = result.groupby("k").first()
    assert per_k.index.tolist() == [2, 3, 4, 5, 6]
    assert per_k.index[per_k["is_best"]].tolist() == [per_k["silhouette"].idxmax()]
    pairwise_distances = distances(scaled_days, scaled_days)
    for k in per_k.index:
        labels = result.loc[k, "cluster_id"]
        assert_good_clustering(scaled_days, labels, k)
        assert per_k.loc[k, "silhouette"] == pytest.approx(
            exact_silhouette(pairwise_distances, labels.to_numpy()), abs=0.01
        )


def test_watch_patterns_form_four_clusters_with_conversion_rates(
    result_of, days, reports
):
    users = result_of(segments.watch_pattern_clusters)
    assert_good_clustering(days, users["cluster_id"], 4)
    outcomes = users.groupby("cluster_id")["success"]
    np.testing.assert_allclose(users["cluster_users"], outcomes.transform("size"))
    np.testing.assert_allclose(users["cluster_rate"], outcomes.transform("mean"))
    daily_means = read_export(reports / "cluster_days.csv").set_index(
        ["cluster_id", "trial_day"]
    )
    np.testing.assert_allclose(
        daily_means["mean_seconds"].unstack(), days.groupby(users["cluster_id"]).mean()
    )


def test_mixed_type_segments_assign_users_to_nearest_prototype(
    result_of, cohort, days, reports
):
    users = result_of(segments.mixed_type_segments)
    categories = cohort[
        ["sub_utm_channel", "payment_ux", "trial_length_offer"]
    ].dropna()
    np.testing.assert_allclose(
        users["day_1_z"], standardize(days.loc[categories.index])[1], atol=1e-9
    )
    costs = pd.DataFrame(
        {
            cluster_id: (users["day_1_z"] - members["day_1_z"].mean()) ** 2
            + 0.5
            * (categories != categories.loc[members.index].mode().iloc[0]).sum(axis=1)
            for cluster_id, members in users.groupby("cluster_id")
        }
    )
    assert costs.columns.tolist() == [0, 1]
    np.testing.assert_allclose(
        users["distance"], costs[0].where(users["cluster_id"] == 0, costs[1]), atol=1e-9
    )
    assert (users["distance"] <= costs.min(axis=1) + 1e-9).mean() >= 0.99
    assert read_export(reports / "cost.csv")["total_cost"].item() == pytest.approx(
        users["distance"].sum()
    )
    assert len(read_export(reports / "prototypes.csv")) == 2


def test_first_two_principal_component_loadings_match_numpy(result_of, scaled_days):
    result = result_of(
        segments.watch_principal_components, ["trial_day", "component_no"]
    )
    axes, variance_ratios = principal_axes(scaled_days, 2)
    np.testing.assert_allclose(result["loading"].unstack(), axes, atol=1e-9)
    np.testing.assert_allclose(result.loc[1, "variance_ratio"], variance_ratios)
    np.testing.assert_array_equal(
        result["is_major"].unstack(), np.abs(axes) > [0.2, 0.25]
    )

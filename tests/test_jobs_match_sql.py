"""Check that every job with an equivalent SQL query returns exactly the same result as that query."""

from functools import partial

import pytest

from tests.support import (
    assert_same_table,
    get_executed_plan,
    run_concurrently,
    run_sql,
)
from trialtide.plans import (
    cohorts,
    cohorts_sql,
    combined,
    combined_sql,
    community,
    community_sql,
    conversion,
    conversion_sql,
    courses,
    courses_sql,
    features,
    features_sql,
    quality,
    quality_sql,
    topics,
    topics_sql,
    trends,
    trends_sql,
    viewing,
    viewing_sql,
)

SQL_BY_JOB = {
    cohorts.trial_cohort: cohorts_sql.TRIAL_COHORT,
    viewing.daily_watch: viewing_sql.DAILY_WATCH,
    viewing.cumulative_watch: viewing_sql.CUMULATIVE_WATCH,
    viewing.build_watch_matrix: viewing_sql.WATCH_MATRIX,
    viewing.export_edge_day_watch: viewing_sql.EDGE_DAY_WATCH,
    viewing.surrogate_kpis: viewing_sql.SURROGATE_KPIS,
    viewing.watch_bucket_flags: viewing_sql.WATCH_BUCKET_FLAGS,
    viewing.scale_watch_days: viewing_sql.SCALED_WATCH_DAYS,
    courses.subcategory_share: courses_sql.SUBCATEGORY_SHARE,
    courses.subcategory_share_in_trial: courses_sql.SUBCATEGORY_SHARE_IN_TRIAL,
    courses.category_course_counts: courses_sql.CATEGORY_COURSE_COUNTS,
    courses.first_course: courses_sql.FIRST_COURSE,
    courses.build_course_profiles: courses_sql.COURSE_PROFILES,
    courses.course_habits_by_outcome: courses_sql.COURSE_HABITS_BY_OUTCOME,
    courses.first_course_by_outcome: courses_sql.FIRST_COURSE_BY_OUTCOME,
    courses.views_by_fraction_watched: courses_sql.VIEWS_BY_FRACTION_WATCHED,
    community.in_trial_activity: community_sql.IN_TRIAL_ACTIVITY,
    community.lifetime_activity_counts: community_sql.LIFETIME_ACTIVITY_COUNTS,
    community.comment_count_distribution: community_sql.COMMENT_COUNT_DISTRIBUTION,
    community.comment_sentiment: community_sql.COMMENT_SENTIMENT,
    community.user_sentiment: community_sql.USER_SENTIMENT,
    community.follow_degree_centrality: community_sql.FOLLOW_DEGREE_CENTRALITY,
    combined.build_combined_table: combined_sql.COMBINED_TABLE,
    combined.build_category_lookups: combined_sql.CATEGORY_LOOKUPS,
    combined.encode_signup_attributes: combined_sql.SIGNUP_ATTRIBUTE_FLAGS,
    conversion.conversion_by_dimension: conversion_sql.CONVERSION_BY_DIMENSION,
    conversion.outcome_crosstab: conversion_sql.OUTCOME_CROSSTAB,
    conversion.conversion_funnel: conversion_sql.CONVERSION_FUNNEL,
    conversion.watch_threshold_sweep: conversion_sql.WATCH_THRESHOLD_SWEEP,
    conversion.conversion_by_watch_bucket: conversion_sql.CONVERSION_BY_WATCH_BUCKET,
    conversion.bucket_correlation_by_day: conversion_sql.BUCKET_CORRELATION_BY_DAY,
    conversion.daily_watch_by_outcome: conversion_sql.DAILY_WATCH_BY_OUTCOME,
    conversion.edge_day_watch_by_outcome: conversion_sql.EDGE_DAY_WATCH_BY_OUTCOME,
    conversion.conversion_by_preferred_category: conversion_sql.CONVERSION_BY_PREFERRED_CATEGORY,
    conversion.top_referral_sources: conversion_sql.TOP_REFERRAL_SOURCES,
    conversion.surrogate_kpi_accuracy: conversion_sql.SURROGATE_KPI_ACCURACY,
    conversion.feature_correlation_matrix: conversion_sql.FEATURE_CORRELATION_MATRIX,
    conversion.watch_time_histogram: conversion_sql.WATCH_TIME_HISTOGRAM,
    conversion.cancellation_timing: conversion_sql.CANCELLATION_TIMING,
    trends.rolling_conversion_bands: trends_sql.ROLLING_CONVERSION_BANDS,
    trends.rolling_signup_volume: trends_sql.ROLLING_SIGNUP_VOLUME,
    trends.rolling_visit_signup_rate: trends_sql.ROLLING_VISIT_SIGNUP_RATE,
    trends.rolling_signups_by_platform: trends_sql.ROLLING_SIGNUPS_BY_PLATFORM,
    trends.conversion_seasonality: trends_sql.CONVERSION_SEASONALITY,
    quality.null_profile: quality_sql.NULL_PROFILE,
    quality.duplicate_key_audit: quality_sql.DUPLICATE_KEY_AUDIT,
    quality.activity_extent: quality_sql.ACTIVITY_EXTENT,
    quality.describe_measures: quality_sql.MEASURE_SUMMARY,
    features.build_cleaned_dataset: features_sql.CLEANED_DATASET,
    features.build_feature_set: features_sql.FEATURE_SET,
    features.align_scoring_features: features_sql.ALIGNED_SCORING_FEATURES,
    topics.course_tfidf: topics_sql.COURSE_TFIDF,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


def run_jobs(request, spark, data_dir):
    """Run the jobs required by the selected tests and return a future with each job's result and plan."""

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df.toArrow(), get_executed_plan(result_df)

    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return run_concurrently(
        {
            job: partial(run_job, job)
            for job in (t.callspec.params["job"] for t in tests)
        }
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, cluster_like, awkward_dir):
    return run_jobs(request, cluster_like, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_jobs(request, spark, empty_dir)


@parametrize_jobs
def test_matches_sql_on_sample_tables(on_sample, sample_dir, job):
    result, _ = on_sample[job].result()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(sample_dir, SQL_BY_JOB[job]))


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    on_awkward, awkward_dir, job
):
    result, plan = on_awkward[job].result()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(awkward_dir, SQL_BY_JOB[job]))
    for expensive_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert expensive_operator not in plan


@parametrize_jobs
def test_matches_sql_on_empty_tables(on_empty, empty_dir, job):
    assert_same_table(on_empty[job].result()[0], run_sql(empty_dir, SQL_BY_JOB[job]))

"""Test operators on small datasets with hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.made_up_tables import EDGE_CASE_NAMES, start, write_warehouse
from tests.support import to_sorted_pandas, read_export, rows
from trialtide.operators import conversion, encoding, frames, profiling, scaling
from trialtide.plans import combined, community, courses, features, trends, viewing
from trialtide.runtime import create_local_df
from trialtide.sources.sinks import read_csv, read_stage

SIGNUP = datetime(2022, 1, 1, 10)


@pytest.fixture(scope="module")
def hand_dir(tmp_path_factory):
    payment_fields = {"first_payment_time": datetime(2022, 2, 2)}
    view_rows = [
        (1, 10, datetime(2022, 1, 2), 50.0),
        (1, 10, datetime(2022, 1, 3), 100.0),
        (1, 20, datetime(2022, 1, 8), 250.0),
        (1, 20, datetime(2022, 3, 1), 600.0),
        (2, 10, datetime(2022, 1, 1), 30.0),
        (2, 99, datetime(2022, 1, 31), 70.0),
    ]
    post_times = [
        SIGNUP,
        datetime(2022, 1, 1, 11),
        datetime(2022, 1, 8, 9),
        datetime(2022, 1, 8, 10),
    ]
    posts = [
        {"id": i, "user_id": 1, "create_time": t, "score": 10**i}
        for i, t in enumerate(post_times)
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("hand"),
        trial_starts=[
            start(1, 1, SIGNUP, 31),
            start(2, 1, SIGNUP, 7, sub_utm_channel="Other", **payment_fields),
            start(3, 1, datetime(2022, 2, 1), 7, is_team=None),
            start(
                4,
                2,
                datetime(2022, 1, 1),
                31,
                sub_utm_channel="Direct",
                is_refunded=True,
                **payment_fields,
            ),
            start(5, 3, datetime(2022, 1, 5, 12), 7),
            start(6, 4, datetime(2022, 1, 5, 12), 14, **payment_fields),
        ],
        video_views=[
            {
                "uid": uid,
                "class_id": class_id,
                "view_date": ts,
                "seconds_watched": seconds,
                "video_duration": 100.0,
            }
            for uid, class_id, ts, seconds in view_rows
        ],
        classes=[
            {"class_id": 10, "subcategory": "Drawing"},
            {"class_id": 20, "subcategory": "Other"},
        ],
        subs_meta=[{"user_uid": 1, "signup_country_name": "India"}] * 2,
        user_comments=posts,
        discussions=posts,
    )


def test_cleaning_keeps_one_labelled_row_per_viewer(spark, hand_dir, tmp_path):
    features.build_cleaned_dataset(spark, hand_dir, output_dir=str(tmp_path))
    cleaned = to_sorted_pandas(read_stage(spark, f"{tmp_path}/cleaned/history.parquet"))
    assert cleaned["success"].to_dict() == {1: 1, 2: 0}
    assert cleaned[["watch_day_1", "watch_day_m1"]].values.tolist() == [
        [100, 250],
        [0, 70],
    ]
    assert cleaned[["subcategory=Drawing", "subcategory=Other"]].values.tolist() == [
        [0.15, 0.85],
        [1, 0],
    ]
    assert cleaned["channel=Other"].tolist() == [1, 0]
    assert cleaned["country_in"].fillna(-1).tolist() == [1, -1]
    assert not {"first_payment_time", "is_refunded"} & set(cleaned.columns)

    feature_table = to_sorted_pandas(
        features.write_features(spark, "history", str(tmp_path))
    )
    assert (
        feature_table.shape == (2, 1 + 17 + 2 + 2) and feature_table.notna().all().all()
    )
    assert not {"create_time", "is_active", "plan_length", "is_team"} & set(
        feature_table.columns
    )


def test_watch_matrix_excludes_trial_end_date(spark, hand_dir, tmp_path):
    viewing.build_watch_matrix(spark, hand_dir, str(tmp_path))
    cells = read_export(tmp_path / "watch_matrix.csv").set_index("user_uid").stack()
    assert cells[cells > 0].to_dict() == {
        (1, "day_2"): 50,
        (1, "day_3"): 100,
        (2, "day_1"): 30,
        (2, "day_31"): 70,
    }


def test_in_trial_activity_uses_exclusive_bounds_and_filters_comments_by_date(
    spark, hand_dir
):
    activity = to_sorted_pandas(community.in_trial_activity(spark, hand_dir))
    assert activity.loc[1, ["discussion_score", "comment_score"]].tolist() == [
        110,
        1100,
    ]
    assert activity["engaged"].to_dict() == {1: 1, 2: 0, 3: 0}


def test_filtering_views_preserves_global_ranks(spark, hand_dir):
    filters = {"since": datetime(2022, 1, 3), "before": "2022-03-01", "max_fraction": 2}
    ranked_df = courses.views_by_fraction_watched(spark, hand_dir, uid=1, **filters)
    assert rows(ranked_df.select("fraction_watched", "fraction_rank")) == [(1.0, 3)]


def test_category_matrix_leaves_empty_cells_null(spark, hand_dir):
    matrix_df = courses.category_course_matrix(
        spark, hand_dir, "subcategory", presence=True
    )
    assert matrix_df.columns == ["uid", "subcategory=Drawing", "subcategory=Other"]
    assert rows(matrix_df) == [(1, 1, 1), (2, 1, None)]


def test_logs_dates_without_signups(spark, hand_dir, caplog):
    trends.conversion_seasonality(spark, hand_dir)
    assert "no signups on 2022-01-02, 2022-01-03, 2022-01-04" in caplog.text


def test_saved_scaling_statistics_apply_to_new_rows(spark, hand_dir, tmp_path):
    viewing.scale_watch_days(spark, hand_dir, str(tmp_path))
    new_df = create_local_df(
        spark, [(1, 60.0), (4, 9.0)], "trial_day int, seconds double"
    )
    stats_df = read_stage(spark, f"{tmp_path}/watch_scaling.parquet")
    scaled_rows = rows(
        scaling.apply_scaling(new_df, "seconds", stats_df, ["trial_day"])
    )
    assert scaled_rows == [
        (1, 60.0, pytest.approx(50 / 200**0.5), 2.0),
        (4, 9.0, 0.0, 0.0),
    ]


def test_exported_combined_table_decodes_with_lookups(spark, awkward_dir, tmp_path):
    combined_df = combined.build_combined_table(spark, awkward_dir, str(tmp_path))
    exported_df = read_csv(spark, f"{tmp_path}/combined.csv", combined_df.schema)
    assert rows(exported_df) == rows(combined_df)
    assert len(list((tmp_path / "lookups").glob("attribute_name=*"))) == 8
    decoded_df = combined.decode_with_lookups(
        exported_df.select("user_uid", "sub_utm_source_code"), str(tmp_path)
    )
    assert {row.sub_utm_source for row in decoded_df.collect()} == {
        *EDGE_CASE_NAMES,
        None,
    }


def test_rejects_duplicate_users(spark):
    with pytest.raises(ValueError, match="user 5 has 2 rows"):
        combined.require_one_row_per_user(
            create_local_df(spark, [(5,), (5,), (6,)], "user_uid bigint")
        )


def test_alignment_fills_missing_features_and_drops_unknown_ones(spark):
    batch_df = create_local_df(
        spark, [(1, 1, 9)], "`channel=direct` int, `channel=New` int, watch int"
    )
    aligned_df = batch_df.select(
        encoding.align_features(batch_df.columns, ["watch", "channel=Direct"])
    )
    assert aligned_df.first().asDict() == {"watch": 9.0, "channel=Direct": 0.0}


def test_collect_vocabulary_enforces_configurable_cardinality_limit(spark):
    ids_df = spark.range(frames.MAX_VALUE_COLUMNS + 1).select(
        F.col("id").cast("string")
    )
    with pytest.raises(ValueError, match="group them or raise"):
        frames.collect_vocabulary(ids_df, "id")
    session = spark.newSession()
    session.conf.set(frames.MAX_VALUE_COLUMNS_SETTING, "5000")
    assert (
        len(
            frames.collect_vocabulary(
                session.range(5000).select(F.col("id").cast("string")), "id"
            )
        )
        == 5000
    )


def test_encoding_round_trip_preserves_rows_without_unique_key(cluster_like):
    records = [
        (1, "web", "x"),
        (1, "web", "x"),
        (1, "app", None),
        (0, None, "y"),
        (0, "app", "y"),
    ]
    df = create_local_df(
        cluster_like, records, "success int, platform string, source string"
    )
    attributes = ["platform", "source"]
    lookups = encoding.build_code_lookups(df.select(*attributes))
    encoded_df = encoding.encode(df, attributes, lookups)
    assert rows(encoded_df) == [(0, -1, 1), (0, 0, 1), (1, 0, -1), (1, 1, 0), (1, 1, 0)]
    assert rows(encoding.decode(encoded_df, attributes, lookups)) == rows(df)


def test_project_selects_columns_by_name_substring_or_type(spark):
    df = create_local_df(
        spark, [], "uid bigint, start_time string, end_time string, x double, y int"
    )
    projected_df = frames.project(
        df, keep=["uid"], containing=["time"], types=["double"], drop=["end_time"]
    )
    assert projected_df.columns == ["uid", "start_time", "x"]


def test_value_counts_and_crosstab_null_handling(spark):
    df = create_local_df(
        spark, [("a", "x"), ("a", "y"), ("b", "x"), (None, "x")], "k string, v string"
    )
    assert rows(profiling.value_counts(df, "k")) == [
        ("a", 2, 0.5),
        ("b", 1, 0.25),
        (None, 1, 0.25),
    ]
    assert rows(profiling.value_counts(df, "k", drop_null=True))[0] == (
        "a",
        2,
        pytest.approx(2 / 3),
    )
    assert rows(profiling.crosstab(df, "k", "v")) == [("a", 1, 1), ("b", 1, 0)]


def test_bucket_correlation_can_exclude_unbounded_top_bucket(spark):
    rates = [(1, 2, 0.1), (1, 3, 0.5), (1, 7, 0.0)]
    df = create_local_df(spark, rates, "day int, bucket_no int, conversion_rate double")
    assert rows(conversion.compute_bucket_correlation(df, ["day"], drop_top=True)) == [
        (1, 2, pytest.approx(1.0))
    ]
    assert rows(conversion.compute_bucket_correlation(df, ["day"]))[0][2] < 0

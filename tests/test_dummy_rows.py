import pytest

from trialtide.operators.encoding import dummy_encode_long
from trialtide.operators.frames import MAX_VALUE_COLUMNS_SETTING
from trialtide.plans.combined import encode_signup_attributes
from trialtide.runtime import create_local_df

SCHEMA = "id int, screen string, value string, unset string"
COLUMNS = ["screen", "value", "unset"]


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_dummy_encoding_drops_first_category(request, session):
    rows = [
        (1, "web", "", None),
        (2, "Web", "a.b", None),
        (3, None, "a.b", None),
        (4, "é", None, None),
    ]
    actual = dummy_encode_long(
        create_local_df(request.getfixturevalue(session), rows, SCHEMA), "id", COLUMNS
    ).collect()
    ids_by_feature = {"screen=web": {1}, "screen=é": {4}, "value=a.b": {2, 3}}
    assert sorted(actual) == [
        (row_id, feature, row_id in ids)
        for row_id in (1, 2, 3, 4)
        for feature, ids in ids_by_feature.items()
    ]


def test_empty_input_returns_no_flags(spark):
    flags_df = dummy_encode_long(create_local_df(spark, [], SCHEMA), "id", COLUMNS)
    assert (
        flags_df.dtypes == [("id", "int"), ("feature", "string"), ("flag", "int")]
        and flags_df.isEmpty()
    )


def test_long_format_signup_flags_are_not_subject_to_column_limit(spark, sample_dir):
    session = spark.newSession()
    session.conf.set(MAX_VALUE_COLUMNS_SETTING, "1")
    features_df = (
        encode_signup_attributes(session, sample_dir).select("feature").distinct()
    )
    assert features_df.filter("feature LIKE 'payment%'").count() > 1

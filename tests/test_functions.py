from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from trialtide.functions import buckets, dates, names, numeric, parsing, text
from trialtide.runtime import create_local_df


def evaluate(spark, schema, inputs, expression):
    df = create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [row[0] for row in df.select(expression).collect()]


def assert_evaluates_to(spark, schema, expression, expected: dict):
    assert (
        dict(zip(expected, evaluate(spark, schema, expected, expression))) == expected
    )


def test_elapsed_days_are_floored_and_ignore_daylight_saving(cluster_like):
    signup_time = datetime(2024, 3, 9, 2, 30)
    expected = {
        (datetime(2024, 3, 9, 1, 30), signup_time): -1,
        (signup_time, signup_time): 0,
        (datetime(2024, 3, 10, 2, 29, 59, 999999), signup_time): 0,
        (datetime(2024, 3, 10, 2, 30), signup_time): 1,
        (datetime(2024, 3, 8, 2, 30), signup_time): -1,
        (datetime(2024, 3, 10, 2, 30, 0, 1), datetime(2024, 3, 9, 2, 30, 0, 2)): 0,
        (datetime(1970, 1, 1, 12, 0, 0, 7), datetime(1969, 12, 31, 12, 0, 0, 6)): 1,
        (None, signup_time): None,
    }
    assert_evaluates_to(
        cluster_like,
        "a timestamp_ntz, b timestamp_ntz",
        dates.elapsed_days("a", "b"),
        expected,
    )


def test_signup_date_is_calendar_day_one(spark):
    signup_time = datetime(2024, 2, 28, 23)
    expected = {
        (datetime(2024, 2, 28), signup_time): 1,
        (datetime(2024, 3, 1), signup_time): 3,
    }
    assert_evaluates_to(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        dates.calendar_day("a", "b"),
        expected,
    )


def test_buckets_include_their_lower_bound(spark):
    seconds = [0.0, 0.5, 59.9, 60.0, 300.0, 900.0, 1800.0, 3600.0, 7199.0, 7200.0, None]
    labels = [
        "0",
        "0-1",
        "0-1",
        "1-5",
        "5-15",
        "15-30",
        "30-60",
        "60-120",
        "60-120",
        "120+",
        None,
    ]
    assert (
        evaluate(
            spark, "s double", seconds, buckets.bucket_label(buckets.bucket_index("s"))
        )
        == labels
    )
    assert (
        evaluate(
            spark, "s double", seconds[:-1], sum(buckets.bucket_flags("s").values())
        )
        == [1] * 10
    )


def test_rounds_half_to_even(spark):
    assert_evaluates_to(
        spark,
        "x double",
        numeric.round_half_even(F.col("x")),
        {0.625: 0.62, 0.375: 0.38, 0.651: 0.65},
    )


def test_argmax_returns_first_label_on_ties_and_null_for_all_zeros(spark):
    expected = {(0, 1): "B", (2, 2): "A", (0, 0): None, (None, 1): "B"}
    assert_evaluates_to(
        spark, "a int, b int", numeric.argmax_label({"A": "a", "B": "b"}), expected
    )


def test_correlation_of_constant_column_is_null_across_partitions(spark):
    constant_df = spark.range(1000, numPartitions=7).withColumn("x", F.lit(0.1))
    assert constant_df.agg(numeric.pearson("x", "id")).first()[0] is None


# The malformed values below are synthetic.
@pytest.mark.parametrize(
    ("sql_type", "valid", "invalid"),
    [
        (
            "bigint",
            {"-7": -7, "9007199254740993.0": 2**53 + 1},
            ["1.5", " 1", "1\n", "1e3", "9" * 20, "٣"],
        ),
        ("int", {"263": 263}, ["3000000000"]),
        (
            "double",
            {"1.5": 1.5, "2": 2.0, "1e-05": 1e-5},
            ["NaN", "inf", "1d", "1,5", "1.5 "],
        ),
        ("boolean", {"True": True, "False": False}, ["true", "yes", "1"]),
        (
            "timestamp_ntz",
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            },
            [
                "2023-02-29",
                "2024-03-01 24:00:00",
                "2024-03-01 10:00:60",
                "2024",
                "2024-3-1",
                "0000-01-01",
            ],
        ),
    ],
)
def test_parsers_are_strict(cluster_like, sql_type, valid, invalid):
    expected = valid | dict.fromkeys([*invalid, "", None])
    assert_evaluates_to(
        cluster_like,
        "field string",
        parsing.PARSERS[sql_type](F.col("field")),
        expected,
    )


def test_invalid_timestamp_raises_when_coerce_is_disabled(spark):
    with pytest.raises(SparkRuntimeException, match="not a valid time: soon"):
        evaluate(
            spark,
            "field string",
            ["soon"],
            parsing.parse_time(F.col("field"), coerce=False),
        )


def test_tokenizer_strips_html_tags_but_not_entities(spark):
    html = "<p>Wa<b>ter</b> &amp; Café a_1 x < y didn't</p>"
    terms = ["water", "amp", "café", "a_1", "didn"]
    assert_evaluates_to(
        spark,
        "html string",
        text.tokens("html", text.TERM_PATTERN),
        {html: terms, None: []},
    )
    assert evaluate(
        spark, "html string", [html], text.tokens("html", text.WORD_PATTERN)
    )[0][-3:] == ["x", "y", "didn't"]


@settings(database=None)
@given(st.sets(st.text("aAßẞıİ2e%.` =\n", max_size=3)))
def test_value_columns_are_distinct_and_reversible(values):
    columns = names.value_columns("channel", sorted(values))
    assert len({name.lower() for name in columns.values()}) == len(values)
    assert (
        names.columns_by_value("channel", [*columns.values(), "subcategory=a"])
        == columns
    )


def test_formats_display_names_and_parses_day_numbers():
    assert names.display_name("watch_day_m3") == "Watch Day -3"
    assert [
        names.parse_day_number(name) for name in ("watch_day_2", "length_day_m1")
    ] == [2, -1]

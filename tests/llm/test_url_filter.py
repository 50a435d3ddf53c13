import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_table, get_executed_plan, rows, run_sql
from trialtide.llm import jobs, jobs_sql
from trialtide.llm.bloom_cascade import BloomCascade
from trialtide.llm.url_filter import apply_url_rules
from trialtide.runtime import create_local_df

RULE_SCHEMA = "host string, path string, verdict string"
# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?x=/en/", "example.net", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("x://Ä.org/fr/a://b\nc", "Ä.org", "/fr/a://b\nc", "org/fr/", "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (
        "http://" + "a." * 5000 + "example.com/de/",
        "a." * 5000 + "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("example.net/", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id bigint, url string")


def test_parses_urls_and_applies_matching_rules(spark):
    pages_df = make_pages_df(spark, [case[0] for case in CASES]).withColumns(
        {name: F.lit(1) for name in ("host", "rule", "key")}
    )
    verdicts_df = apply_url_rules(
        pages_df, create_local_df(spark, jobs.URL_RULES, RULE_SCHEMA)
    )
    assert [
        row[1:]
        for row in rows(
            verdicts_df.select("page_id", "url", "host", "path", "rule", "verdict")
        )
    ] == CASES


def test_handles_tied_conflicting_and_incomplete_rules(spark):
    rules = [
        ("b.c", "/", "allow"),
        ("c", "/xy", "block"),
        ("D.e", None, "allow"),
        ("d.e", "", "block"),
    ]
    rules.append((None, "/", "allow"))
    pages_df = make_pages_df(spark, ["h://b.c/xy", "h://z.d.e", "h://other/"])
    verdicts_df = apply_url_rules(
        pages_df, create_local_df(spark, rules, RULE_SCHEMA), default="block"
    )
    assert rows(verdicts_df.select("rule", "verdict")) == [
        ("b.c/", "allow"),
        ("d.e", "block"),
        (None, "block"),
    ]


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []),
            create_local_df(spark, jobs.URL_RULES, RULE_SCHEMA),
        ).count()
        == 0
    )
    verdicts_df = apply_url_rules(
        make_pages_df(spark, ["http://a.net/"]), create_local_df(spark, [], RULE_SCHEMA)
    )
    assert rows(verdicts_df.select("rule", "verdict")) == [(None, "allow")]


def test_bloom_cascade_is_exact_despite_first_level_false_positives(spark):
    universe_df = spark.range(200_000).withColumn("key", F.col("id").cast("string"))
    is_member = F.col("id") % 40 == 0
    cascade = BloomCascade.build(universe_df.filter(is_member), universe_df)
    assert len(cascade.levels) >= 3
    assert (
        universe_df.filter(cascade.levels[0].passes(F.col("key")) != is_member).count()
        > 1000
    )
    assert universe_df.filter(cascade.contains(F.col("key")) != is_member).count() == 0
    assert sum(8 * len(level.words) for level in cascade.levels) < 3 * 5000
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.build(universe_df.filter(is_member), universe_df, max_bytes=100)


def test_job_matches_reference_sql_without_join_or_shuffle(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    assert not any(
        operator in get_executed_plan(verdicts_df)
        for operator in ("Join", "Exchange", "Python", "from_json")
    )
    assert_same_table(verdicts_df.toArrow(), run_sql(sample_dir, jobs_sql.URL_VERDICTS))

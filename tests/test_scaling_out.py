"""Test the skew-handling utilities that distribute hot keys and large groups across tasks."""

import random
import re
from collections import Counter
from itertools import accumulate, groupby
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, rows
from trialtide.learning.arrays import FAN_IN, few_tasks, tree_aggregate
from trialtide.operators import features, joins
from trialtide.operators.ordered import number_rows, with_running_totals
from trialtide.plans import courses, viewing
from trialtide.plans.conversion import conversion_by_watch_bucket
from trialtide.runtime import (
    MAX_ROWS_PER_TASK,
    create_local_df,
    choose_partition_count,
    get_shared_root,
    stored,
)
from trialtide.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def many_partitions(cluster_like):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def make_skewed_facts(spark):
    """Build a fact table split into thirds: a single hot key, null keys and evenly distributed keys."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(6000, numPartitions=24).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(many_partitions, how):
    facts_df = make_skewed_facts(many_partitions)
    lookup_df = many_partitions.range(400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = joins.salted_join(
        facts_df,
        lookup_df,
        joins.find_hot_keys(facts_df, ["key"], rows_per_slice=100),
        how,
    )
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(many_partitions):
    facts_df = make_skewed_facts(many_partitions)
    lookup_df = many_partitions.range(400).toDF("key")
    joined_df = joins.salted_join(
        facts_df,
        lookup_df,
        joins.find_hot_keys(facts_df, ["key"], rows_per_slice=100),
        "left",
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 6000 / 6


def test_lookup_join_respects_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    small_df, large_df = (
        stored(session.range(n).select(F.xxhash64("id").alias("key")))
        for n in (10, 100_000)
    )
    assert "_salt" not in get_executed_plan(
        joins.lookup_join(make_skewed_facts(session), small_df, ["key"])
    )
    assert "_salt" in get_executed_plan(
        joins.lookup_join(make_skewed_facts(session), large_df, ["key"])
    )


def test_running_totals_accumulate_across_range_partitions(many_partitions):
    rng = random.Random(3)
    groups = ["big"] * 400 + [None] * 150 + [f"small {n % 40}" for n in range(100)]
    data = [
        (group, position, rng.randint(-5, 9)) for position, group in enumerate(groups)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(data, key=lambda r: (r[0] or "", -r[1])), key=lambda r: r[0]
    ):
        group_rows = list(group_rows)
        running_totals = list(accumulate(value for *_, value in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]

    df = create_local_df(
        many_partitions, rng.sample(data, len(data)), "g string, position int, x int"
    )
    assert Counter(
        rows(with_running_totals(df, [F.desc("position")], ["x"], by=["g"]))
    ) == Counter(expected)


def test_global_row_numbering_uses_multiple_partitions(many_partitions):
    numbered_df = number_rows(many_partitions.range(3000), [F.desc("id")], "n")
    result = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(row.id + row.n == 3000 for row in result)
    assert max(Counter(row.task for row in result).values()) < 3000 / 4


def test_tree_aggregate_merges_partial_aggregates(spark):
    num_partitions = FAN_IN + 3
    df = spark.range(1000, numPartitions=num_partitions).filter("id > 99")
    count, total = tree_aggregate(
        df, num_partitions, lambda batch: (len(batch), np.sum(batch["id"].to_numpy()))
    )
    assert (count, total) == (900, sum(range(100, 1000)))


def test_tree_aggregate_batches_are_independent_of_task_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    df = session.range(1000, numPartitions=FAN_IN + 3).filter("id > 99")

    def collect_batches(num_tasks):
        return tree_aggregate(
            df, FAN_IN + 3, lambda batch: ([batch.to_pydict()],), tasks=num_tasks
        )

    assert collect_batches(4) == collect_batches(None)
    assert [few_tasks(num_partitions, cores=6) for num_partitions in (5, 40, 1600)] == [
        5,
        12,
        100,
    ]
    assert few_tasks(1600, cores=400) == 400


def test_partition_count_limits_rows_per_task():
    assert choose_partition_count(0) == 1
    assert all(
        size / choose_partition_count(size) <= MAX_ROWS_PER_TASK
        for size in (10**n for n in range(13))
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(conversion_by_watch_bucket(session, sample_dir))
    assert "EqualTo(plan_length,12)" in plan
    assert (
        "ReadSchema: struct<uid:bigint,view_date:timestamp_ntz,seconds_watched:double>"
        in plan
    )
    assert "referral_source" not in plan
    assert plan.count("FileScan") == 2


def count_raw_view_shuffles(df) -> int:
    """Count the Exchange nodes between the `seconds_watched` scan and the first aggregate above it."""
    lines = get_executed_plan(df).splitlines()
    (scan_index,) = (
        i
        for i, line in enumerate(lines)
        if re.search(r"FileScan parquet \[[^]]*seconds_watched", line)
    )
    depth, num_shuffles = len(lines[scan_index]), 0
    for node in (re.search(r"\w+", line) for line in lines[scan_index::-1]):
        if node.start() < depth:
            if node[0].endswith("Aggregate"):
                break
            depth = node.start()
            num_shuffles = num_shuffles + (node[0] == "Exchange")
    return num_shuffles


def test_raw_views_are_shuffled_at_most_once(cluster_like, sample_dir):
    tables = Warehouse(cluster_like, sample_dir)
    features_df = features._build_viewing_features(
        tables["trial_starts"], tables["video_views"], tables["classes"]
    )
    assert count_raw_view_shuffles(features_df) == 1
    jobs = (
        courses.subcategory_share,
        viewing.surrogate_kpis,
        courses.subcategory_share_in_trial,
    )
    assert [count_raw_view_shuffles(job(cluster_like, sample_dir)) for job in jobs] == [
        0,
        0,
        1,
    ]

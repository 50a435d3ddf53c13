"""Check that streaming results match batch results regardless of file arrival order or restarts."""

import random
from datetime import datetime, timedelta
from functools import partial

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.made_up_tables import make_arrow_table, make_edge_case_tables, start
from tests.support import assert_same_table, rows, run_concurrently, run_sql
from trialtide.plans import incremental
from trialtide.runtime import create_local_df
from trialtide.streaming import cohort, ingest, posts, results_sql, views, visits
from trialtide.streaming.batch_table import MANIFEST, GrowingTable, KeyedTable


def write_stream_input(folder, table_name: str, records: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def replay(folder, names, update):
    """Randomly split each edge-case table into three files and process them across two job runs."""
    tables = {name: make_edge_case_tables()[name] for name in names}
    for records in tables.values():
        random.Random(1).shuffle(records)
    for file_indices in ((0,), (1, 2)):
        for name, records in tables.items():
            for file_index in file_indices:
                write_stream_input(folder / name, name, records[file_index::3])
        result_df = update(
            *(str(folder / name) for name in names),
            str(folder / "target"),
            files_per_batch=1,
        )
    return result_df.toArrow()


JOBS = {
    visits.update_daily_visits: (["visits"], results_sql.DAILY_VISIT_SIGNUPS),
    cohort.update_cohort: (["trial_starts"], results_sql.LATEST_STARTS),
    incremental.refresh_watch_days: (["video_views"], results_sql.WATCHED_DAYS),
    incremental.refresh_milestones: (["video_views"], results_sql.WATCH_MILESTONES),
    posts.update_trial_posts: (
        ["trial_starts", "discussions"],
        results_sql.IN_TRIAL_POSTS,
    ),
}


@pytest.fixture(scope="module")
def replayed(cluster_like, awkward_dir, tmp_path_factory):
    tasks = {}
    for job, (names, _) in JOBS.items():
        update = (
            partial(job, cluster_like, awkward_dir)
            if names == ["video_views"]
            else partial(job, cluster_like)
        )
        tasks[job] = partial(replay, tmp_path_factory.mktemp("stream"), names, update)
    return run_concurrently(tasks)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_streaming_result_matches_batch_result(replayed, awkward_dir, job):
    assert_same_table(replayed[job].result(), run_sql(awkward_dir, JOBS[job][1]))


SIGNUP = datetime(2024, 1, 1, 12)


def make_view_event(day: int, lesson_id: int, seconds: float) -> dict:
    return {
        "uid": 1,
        "lesson_id": lesson_id,
        "view_date": SIGNUP + timedelta(days=day - 1),
        "seconds_watched": seconds,
    }


def test_late_views_update_milestones_without_double_counting_after_crash(
    spark, tmp_path, monkeypatch
):
    trials_df = spark.createDataFrame(
        make_arrow_table("trial_starts", [start(1, 1, SIGNUP)])
    )
    source = write_stream_input(
        tmp_path / "views",
        "video_views",
        [
            make_view_event(1, 1, 0),
            make_view_event(3, 2, 0),
            make_view_event(20, 3, 3600),
        ],
    )
    update = partial(
        views.update_milestones, trials_df, source, str(tmp_path / "target")
    )
    assert rows(update()) == [(1, None, 20)]

    original_write = KeyedTable.write

    def write_then_crash(*args):
        original_write(*args)
        raise OSError("made-up crash between the two tables of a batch")

    write_stream_input(
        tmp_path / "views",
        "video_views",
        [
            make_view_event(2, 3, 1800),
            make_view_event(2, 2, 0),
            make_view_event(9, 4, 1800),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "write", write_then_crash)
        update()
    assert rows(update()) == [(1, 2, 9)]


def test_keyed_table_commits_one_row_per_key_after_each_batch(spark, tmp_path):
    def sum_by_key(counts_df):
        return counts_df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key int, n bigint"
    table = KeyedTable(spark, str(tmp_path), schema, F.col("key") % 3, sum_by_key)
    assert rows(table.read()) == []
    (tmp_path / "batch=000000000001").mkdir()
    (tmp_path / "batch=000000000001" / "part-0.parquet").write_text(
        "made-up remains of a failed write"
    )
    for batch_id in (0, 0, 1, 2, 2, 1, 3):
        table.write(create_local_df(spark, [(0, 1), (batch_id, 10)], schema), batch_id)
        committed_paths = max(tmp_path.glob(f"*/{MANIFEST}")).read_text().splitlines()
        assert pd.concat(
            pd.read_parquet(tmp_path / folder) for folder in committed_paths
        )["key"].is_unique
    table.write(create_local_df(spark, [], schema), 4)
    assert rows(table.read()) == [(0, 14), (1, 10), (2, 10), (3, 10)]
    assert [rows(table.rewritten_by(i).select("key")) for i in range(5)] == [
        [],
        [(1,)],
        [(2,)],
        [(0,), (3,)],
        [],
    ]


def test_early_duplicate_post_is_joined_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    post = {"id": 5, "user_id": 1, "create_time": SIGNUP + timedelta(days=1)}
    source_dirs = write_stream_input(
        tmp_path / "starts", "trial_starts", []
    ), write_stream_input(tmp_path / "posts", "discussions", [post])
    update = partial(
        posts.update_trial_posts, spark, *source_dirs, str(tmp_path / "target")
    )
    assert rows(update()) == []

    write_stream_input(tmp_path / "starts", "trial_starts", [start(9, 1, SIGNUP)])
    write_stream_input(tmp_path / "posts", "discussions", [post, post | {"id": 6}])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(posts, "_matches")
        update()
    assert rows(update().select("start_id", "post_id")) == [(9, 5), (9, 6)]
    assert (
        GrowingTable(spark, str(tmp_path / "target" / "starts"), "start_id bigint")
        .read()
        .count()
        == 1
    )


def test_hidden_files_are_ingested_exactly_once(spark, tmp_path):
    source = tmp_path / "drop"
    target = str(tmp_path / "target")
    source.mkdir()
    for names, force in (
        (["a.csv", "_b.csv", "_notes.txt"], False),
        ([".c.csv"], False),
        ([], True),
    ):
        for name in names:
            (source / name).write_text(f"head\n{name}\n")
        ingest.ingest_new_files(spark, str(source), target, force)
        line_counts = [
            row[:2]
            for row in rows(
                ingest.compute_file_stats(ingest.read_ingested_lines(spark, target))
            )
        ]
        assert line_counts == sorted((path.name, 2) for path in source.glob("*.csv"))


def test_files_are_ingested_once_unless_forced(spark, tmp_path):
    source = tmp_path / "drop"
    target = str(tmp_path / "target")
    source.mkdir()

    def ingest_and_collect(force=False):
        ingest.ingest_new_files(spark, str(source), target, force)
        lines_df = ingest.read_ingested_lines(spark, target).orderBy(
            "file_name", "split_start", "line_order"
        )
        return [(row.file_name, row.line_text) for row in lines_df.collect()]

    for name in ("a +%é.csv", "b.CSV", "c.csv.tmp"):
        (source / name).write_text("head\n\n 🙂 \n 🙂 \n")
    initial_lines = [("a +%é.csv", line) for line in ("head", "", " 🙂 ", " 🙂 ")]
    assert ingest_and_collect() == initial_lines
    assert rows(
        ingest.compute_file_stats(ingest.read_ingested_lines(spark, target))
    ) == [("a +%é.csv", 4, 1, 10)]

    (source / "a +%é.csv").write_text("corrected\n")
    (source / "d.csv").write_bytes(b"x\r\ny")
    assert ingest_and_collect() == [*initial_lines, ("d.csv", "x"), ("d.csv", "y")]
    assert (
        ingest_and_collect(force=True)
        == ingest_and_collect()
        == [("a +%é.csv", "corrected"), ("d.csv", "x"), ("d.csv", "y")]
    )

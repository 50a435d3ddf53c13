"""Tests for reading raw CSV exports. All file contents, including malformed lines, are synthetic."""

from datetime import datetime

import pytest

from tests.made_up_tables import EDGE_CASE_NAMES
from tests.support import get_executed_plan, rows
from trialtide.runtime import create_local_df
from trialtide.sources import exports, sinks
from trialtide.sources.csv_files import POSITION, read_shards
from trialtide.sources.inference import infer_exports
from trialtide.sources.spec import SpecError, TableSpec, load_specs
from trialtide.sources.warehouse import Warehouse

MARCH = datetime(2024, 3, 1)


def write_files(data_dir, files: dict[str, list[str]], line_end: str = "\n") -> str:
    for name, lines in files.items():
        (data_dir / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(data_dir)


def test_reads_each_shard_with_its_own_header(spark, tmp_path):
    header = ",uid,class_id,view_date,video_duration,sum"
    data_dir = write_files(
        tmp_path,
        {
            "b_vviews_0.csv": [
                header,
                "0,1.0,7,2024-03-01,10,5.5",
                "",
                "1,1,,2024-03-01,10,5",
                "2,2,7,2024-02-30",
            ],
            "b_vviews 1+%.csv": [
                "sum,video_duration,view_date,class_id,uid",
                "5.5,10,2024-03-01,7,1,surplus",
            ],
            "b_vviews_2.csv": [header],
            "b_vviews_3.csv.tmp": [header, "0,9,9,,,"],
            "other_vviews_0.csv": [header, "0,9,9,,,"],
        },
        line_end="\r\n",
    )
    assert rows(exports.read_views(spark, data_dir, "b")) == [
        (1, 7, 10.0, MARCH, 5.5)
    ] * 2 + [(2, 7, None, None, None)]
    assert rows(exports.read_views(spark, data_dir, "absent")) == []


def test_skips_only_visit_rows_with_extra_fields(spark, tmp_path):
    lines = [
        ",visit_date,platform,has_signup",
        '0,2024-03-01,"kiosk, ""lobby""",True',
        "1,2024-03-01,web,True,",
        "2,2024-03-01,web,True,2024-03-02,web",
        '3,2024-03-01,"a,b,c,d"',
        "4,never, web ,maybe",
        '5,,"",',
        "6",
        '7,,5" tablet,False',
        "#8,,back\\slash,False",
        " ",
        ",visit_date,platform,has_signup",
    ]
    visits_df = exports.read_visits(
        spark, write_files(tmp_path, {"site_visits_0.csv": lines})
    )
    expected = [
        (MARCH, "a,b,c,d", None),
        (MARCH, 'kiosk, "lobby"', True),
        (None, " web ", None),
        (None, '5" tablet', False),
        (None, "back\\slash", False),
        (None, "platform", None),
        *[(None, None, None)] * 3,
    ]
    assert rows(visits_df) == expected
    assert visits_df.count() == len(expected)
    assert (
        rows(visits_df.select("platform"))
        == sorted([(p,) for _, p, _ in expected if p]) + [(None,)] * 3
    )


def test_spec_file_sets_columns_types_and_filters(spark, tmp_path):
    spec_file = tmp_path / "spec.yml"
    spec_file.write_text("""
        trial_starts:
          user: {type: bigint, source: a.id}
          days: {type: int, keep: [7, 31]}
          team: {type: boolean, keep: false}
        """)
    lines = [
        "a.id,days,team",
        "1,7,False",
        "1,7,False",
        "2,263,False",
        "3,31,True",
        "4,31,",
        ",31.0,False",
    ]
    data_dir = write_files(tmp_path, {"b_starts_0.csv": lines})
    starts_df = exports.read_starts(spark, data_dir, "b", str(spec_file))
    assert rows(starts_df) == [(1, 7, False), (1, 7, False), (None, 31, False)]


def test_rejects_invalid_specs_and_headers(spark, tmp_path):
    with pytest.raises(SpecError, match="needs a type"):
        TableSpec.from_settings({"id": {"type": "i32"}})
    with pytest.raises(SpecError, match="unknown settings"):
        TableSpec.from_settings({"id": {"type": "int", "filter": 3}})
    valid_header = [",visit_date,platform,has_signup"]
    invalid_header = [",visit_date,platform"]
    with pytest.raises(SpecError, match="has_signup"):
        exports.read_visits(
            spark,
            write_files(
                tmp_path,
                {
                    "site_visits_0.csv": valid_header,
                    "site_visits_1.csv": invalid_header,
                },
            ),
        )
    assert "trial_starts" in load_specs()


def test_position_preserves_row_order_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    data_dir = write_files(tmp_path, {"n_0.csv": ["n", *map(str, range(2000))]})
    df = read_shards(
        session,
        data_dir,
        "n",
        TableSpec.from_settings({"n": {"type": "int"}}),
        with_position=True,
    )
    records = df.orderBy(POSITION).collect()
    assert [row.n for row in records] == list(range(2000))
    assert len({row[POSITION].split_start for row in records}) > 5


def test_reads_multiline_text_fields(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"classes.csv": [",class_id,description", '0,5,"<p>one', 'two</p>"']}
    )
    spec = TableSpec.from_settings(
        {"class_id": {"type": "bigint"}, "description": {"type": "string"}}
    )
    assert rows(read_shards(spark, data_dir, "classes", spec, multiline=True)) == [
        (5, "<p>one\ntwo</p>")
    ]


def test_imports_export_as_warehouse_table(spark, tmp_path):
    lines = [
        ",id,user_id,likes,comment",
        '0,5,7.0,3,"<p>one',
        "",
        'two</p>"',
        "1,6,,0,",
    ]
    data_dir = write_files(tmp_path, {"2024_comments.csv": lines})
    exports.import_table(
        spark, data_dir, "2024_comments", "user_comments", f"{tmp_path}/warehouse"
    )
    comments_df = Warehouse(spark, f"{tmp_path}/warehouse")["user_comments"]
    assert rows(comments_df) == [
        (5, 7, None, None, "<p>one\n\ntwo</p>"),
        (6, None, None, None, None),
    ]


def test_single_value_in_any_shard_widens_inferred_type(spark, tmp_path):
    header = ",whole,mixed,word,yes,blank,end_time"
    files = {
        "log_0.csv": [header, "0,-1,1,1,True,,2024-03-01", "1,x,x,x,x,x,x,too long"],
        "log_12.csv": [header, "0,2,2.5,1e3,False,,soon", "1,3"],
        "log.csv": [header, "0,x,x,x,x,x,x"],
        "bare_export_0.csv": [",a.b"],
    }
    inferred = infer_exports(spark, write_files(tmp_path, files))
    assert rows(inferred.types) == [
        ("bare_export", "a.b", "empty", 0, 0),
        ("log", "blank", "empty", 0, 0),
        ("log", "end_time", "timestamp", 2, 1),
        ("log", "mixed", "double", 2, 0),
        ("log", "whole", "integer", 3, 0),
        ("log", "word", "string", 2, 0),
        ("log", "yes", "boolean", 2, 0),
    ]
    assert rows(inferred.table("log"))[:2] == [
        (-1, 1.0, "1", True, None, MARCH),
        (2, 2.5, "1e3", False, None, None),
    ]


def test_csv_export_round_trips_exactly(spark, tmp_path):
    values = [*EDGE_CASE_NAMES, None, "end ", '""', "a\r\nb", "back\\", "#x"]
    data = [
        (value, 0.1 + 0.2, datetime(2024, 3, 10, 2, 30, 0, 1)) for value in values
    ] + [(None, None, None)]
    df = create_local_df(spark, data, "text string, x double, time timestamp_ntz")
    sinks.write_csv(df, str(tmp_path / "out"))
    assert rows(sinks.read_csv(spark, str(tmp_path / "out"), df.schema)) == rows(df)


def test_read_stage_requires_success_marker(spark, tmp_path):
    spark.range(3).write.option(sinks.SUCCESS_MARKER_SETTING, False).parquet(
        str(tmp_path / "stage")
    )
    with pytest.raises(FileNotFoundError):
        sinks.read_stage(spark, str(tmp_path / "stage"))


def test_overwrite_stage_replaces_only_previously_written_tables(spark, tmp_path):
    sinks.overwrite_stage(spark.range(3), str(tmp_path / "stage"))
    assert sinks.overwrite_stage(spark.range(2), str(tmp_path / "stage")).count() == 2
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            sinks.overwrite_stage(spark.range(1), str(path))


def test_view_shards_are_scanned_once_regardless_of_file_names(spark, tmp_path):
    lines = [
        "",
        ",uid,class_id,view_date,video_duration,sum",
        "0,1,2,2024-03-01,3.0,4.0",
        " ",
    ]
    data_dir = write_files(
        tmp_path,
        {name: lines for name in ("_b_vviews_0.csv", "_b_vviews [1] {a} 5%.csv")},
    )
    views_df = exports.read_views(spark, data_dir, "_b")
    assert get_executed_plan(views_df).count("FileScan") == 1 and rows(
        views_df.select("uid")
    ) == [(1,), (1,)]

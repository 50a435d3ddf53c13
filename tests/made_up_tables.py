"""Builders for small synthetic test warehouses: one with edge-case data and one with empty tables."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trialtide.sources.warehouse import SCHEMAS, column_types

HOT_USER = 2**40
NAN = float("nan")
# Names that differ only in case or whitespace, or that contain characters special to SQL, CSV or paths.
EDGE_CASE_NAMES = [
    "Other",
    "other",
    " Other",
    "",
    "a.b",
    "back`tick",
    'say "hi", ok',
    "50%2F",
    "*",
    "Ünï\ncode",
]
TEXTS = [
    None,
    "",
    "<p></p>",
    "not very good",
    "VERY bad, isn't it <b>fine</b>?",
    "never ever so truly good",
    "good bad",
    "go<i>od</i> a < b &amp; c_d 42",
    "didn’t like the 🙂 ΚΑΛΟ 雲窓",
    "barely meh very plain",
    "the the",
]
LEXICON = [
    ("good", "sentiment", 2.0, False),
    ("bad", "sentiment", -2.0, False),
    ("fine", "sentiment", 0.8, False),
    ("meh", "sentiment", -0.4, False),
    ("plain", "sentiment", None, False),
    ("very", "booster", 0.3, True),
    ("barely", "booster", -0.4, False),
    ("truly", "booster", None, False),
    ("not", "negator", None, True),
    ("never", "negator", None, False),
    ("isn't", "negator", None, False),
    ("the", None, None, True),
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the warehouse table's schema, filling missing columns with null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type])
        for column, sql_type in column_types(table_name).items()
    )
    return pa.Table.from_pylist(rows, schema)


def write_warehouse(data_dir: Path, **tables: list[dict]) -> str:
    """Write every warehouse table as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def start(
    start_id: int, user_id: int | None, start_time: datetime, days: int = 7, **overrides
) -> dict:
    """Build a trial start row that is eligible and unpaid by default."""
    return {
        "id": start_id,
        "user_uid": user_id,
        "create_time": start_time,
        "plan_length": 12,
        "had_trial": True,
        **dict.fromkeys(
            ["is_team", "is_scholarship", "is_direct_to_paid", "was_upgraded"], False
        ),
        "trial_length_days": days,
        "trial_length_offer": {7: "One Week", 31: "One Month"}.get(days, "Custom"),
        "original_trial_end": start_time + timedelta(days=days),
        **overrides,
    }


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate tables with nulls, NaNs, duplicates, ties, boundary timestamps and key skew.

    One user accounts for a third of the rows. Signups span the US transition to daylight saving time.
    """
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [-8, 0, *range(1, 150)]

    def drop_random_fields(
        row: dict, *required_columns: str, drop_rate: float = 0.05
    ) -> dict:
        return {
            name: value
            for name, value in row.items()
            if name in required_columns or rng.random() > drop_rate
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 5)

    def sample_user_id() -> int:
        return HOT_USER if rng.random() < 1 / 3 else choice([*user_ids, 999])

    def make_trial_start(start_id: int, user_id: int) -> dict:
        start_time = datetime(2024, 2, 24) + timedelta(
            days=rng.randrange(24), hours=choice([0, 0, 2.5, 10, 23.99])
        )
        days = choice([7, 7, 7, 31, 31, 31, 263])
        row = start(start_id, user_id, start_time, days)
        row |= {
            "is_active": choice([True, False]),
            "was_upgraded": rng.random() < 0.05,
            "trial_length_offer": choice(
                [row["trial_length_offer"]] * 12 + ["One Week", "one week"]
            ),
            "first_payment_time": choice([None, row["original_trial_end"]]),
            "is_refunded": choice([False, False, False, None, True]),
            "cancellation_time": choice(
                [None] * 4
                + [start_time + timedelta(days=d) for d in (-0.04, 2, days, 40)]
            ),
            "payment_provider": choice(EDGE_CASE_NAMES[:5]),
            "payment_ux": choice(EDGE_CASE_NAMES[3:7]),
            "sub_utm_channel": choice([*EDGE_CASE_NAMES, "Direct"]),
            "sub_utm_source": choice(EDGE_CASE_NAMES),
            "referral_source": choice([*EDGE_CASE_NAMES, *"abcdefghijklmno"]),
        }
        return drop_random_fields(row, "id", drop_rate=0.015)

    starts = [
        make_trial_start(i, user_id)
        for i, user_id in enumerate(user_ids + [sample_user_id() for _ in range(150)])
    ]
    start_times_by_user = {}
    for row in starts:
        start_times_by_user.setdefault(row.get("user_uid"), []).append(
            row.get("create_time", datetime(2024, 3, 1))
        )

    def make_events(
        count: int, user_column: str, time_column: str, make_fields
    ) -> list[dict]:
        rows = []
        for i in range(count):
            user_id = sample_user_id()
            offset_days = choice(
                [0, 7, 31, -0.5, 0.5, 1, 1.5, 2, 3, 4, 5, 6, 29, rng.uniform(-2, 40)]
            )
            event_time = max(
                start_times_by_user.get(user_id, [datetime(2024, 3, 1)])
            ) + timedelta(days=offset_days)
            event_time = choice(
                [event_time, datetime.combine(event_time.date(), datetime.min.time())]
            )
            rows.append(
                drop_random_fields(
                    {user_column: user_id, time_column: event_time, **make_fields(i)},
                    "id",
                    "review_id",
                )
            )
        return add_duplicates(rows)

    def make_view_fields(_: int) -> dict:
        return {
            "class_id": choice([1] * 10 + list(range(32))),
            "lesson_id": rng.randrange(6),
            "is_trailer": choice([True, False]),
            "video_duration": choice([0.0, 60.0, 300.0, 300.0, NAN]),
            "seconds_watched": choice(
                [
                    0.0,
                    0.0,
                    59.0,
                    60.0,
                    300.0,
                    300.0,
                    900.0,
                    1800.0,
                    3600.0,
                    0.5,
                    -10.0,
                    NAN,
                ]
            ),
        }

    def make_course(class_id: int) -> dict:
        row = {
            "class_id": class_id,
            "category": choice(EDGE_CASE_NAMES[:4]),
            "subcategory": choice(EDGE_CASE_NAMES),
            "is_top_teacher": rng.random() < 0.2,
            "has_non_english_content": choice([True, False]),
            "create_time": datetime(2015 + class_id % 9, 12, 31, 23, 30),
            "n_lessons": choice([0, -1, 2, 10]),
            "level_id": rng.randint(1, 4),
            "review_avg": choice([NAN, 3.5, 4.25]),
            "quality_grade": rng.uniform(0, 10),
            "trailer_duration": 60.0,
            "description": choice(TEXTS),
        }
        return drop_random_fields(row, "class_id", drop_rate=0.1)

    def make_signup(user_id: int) -> dict:
        countries = [
            "United States",
            "united states",
            "India",
            "Spain",
            "Western Europe",
            "Côte d'Ivoire",
            "",
        ]
        row = {
            "user_uid": user_id,
            "signup_country_name": choice(countries),
            "signup_geo_region": choice(EDGE_CASE_NAMES),
            "signup_platform": choice(EDGE_CASE_NAMES[:3]),
        }
        return drop_random_fields(row, "user_uid")

    def make_visit(_: int) -> dict:
        day = choice([day for day in range(20) if day not in (6, 7)])
        visit_time = datetime(2024, 3, 1) + timedelta(
            days=day, hours=choice([0, 2.5, 23.9])
        )
        has_signup = None if day == 12 else rng.random() < 0.3
        return drop_random_fields(
            {
                "visit_date": visit_time,
                "platform": choice(EDGE_CASE_NAMES[:4]),
                "has_signup": has_signup,
            }
        )

    def make_post_fields(post_id: int) -> dict:
        return {"id": post_id, "score": rng.randint(-2, 5)}

    return {
        "trial_starts": starts,
        "subs_meta": add_duplicates(
            [make_signup(user_id) for user_id in [HOT_USER, *user_ids[:-10]]]
        ),
        "video_views": make_events(2500, "uid", "view_date", make_view_fields),
        "classes": [make_course(class_id) for class_id in range(30)],
        "user_comments": make_events(
            200,
            "user_id",
            "create_time",
            lambda i: make_post_fields(i) | {"comment_text": choice(TEXTS)},
        ),
        "discussions": make_events(120, "user_id", "create_time", make_post_fields),
        "projects": make_events(
            80,
            "uid",
            "create_time",
            lambda i: {"id": i, "num_up": choice([None, 0, 3])},
        ),
        "reviews": make_events(
            80,
            "uid",
            "create_time",
            lambda i: {"review_id": i, "rating": choice([NAN, 1.0, 4.0])},
        ),
        "user_follows": make_events(
            300,
            "follower_uid",
            "follow_time",
            lambda _: {"target_uid": sample_user_id()},
        ),
        "visits": add_duplicates([make_visit(i) for i in range(250)]),
        "lexicon": [
            dict(zip(["word", "word_kind", "valence", "is_stop_word"], entry))
            for entry in LEXICON
        ],
    }

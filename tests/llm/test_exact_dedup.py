import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, get_executed_plan, run_sql
from trialtide.llm import exact_dedup, jobs, jobs_sql
from trialtide.llm.exact_dedup import find_exact_duplicates


def make_corpus():
    rng = random.Random(1)
    texts = [generate_text(rng, 5) for _ in range(60)] + [
        "the same long beginning of a text, " + suffix for suffix in "abc"
    ]
    rows = [
        (i, rng.choice(texts).replace(" ", rng.choice([" ", "\t", " \r\n"])))
        for i in range(300)
    ]
    return [
        *rows,
        *((i, "one hot text") for i in range(300, 600)),
        (600, " one hot text"),
        *make_edge_case_rows(),
    ]


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("ranges", [1, 23])
def test_groups_match_reference_regardless_of_range_count(spark, ranges):
    actual = find_exact_duplicates(
        with_conflicting_columns(documents(spark, make_corpus())), ranges
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_exact_duplicates(make_corpus())
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGEST_DIGITS", 0)
    monkeypatch.setattr(exact_dedup, "SPLITTER_BYTES", 1)
    actual = find_exact_duplicates(documents(spark, make_corpus()), 16).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_exact_duplicates(make_corpus())
    )


def test_skewed_key_is_split_across_ranges_in_one_shuffle(spark):
    ranged_df = exact_dedup._assign_ranges(documents(spark, make_corpus()), 10)
    assert (
        max(row["count"] for row in ranged_df.groupBy("range").count().collect()) < 100
    )
    plan = get_executed_plan(exact_dedup._assign_duplicate_runs(ranged_df))
    assert (
        len(re.findall(r"Exchange (?!RoundRobin)", plan)) == 1 and "Python" not in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        jobs.exact_dedup(spark, sample_dir).toArrow(),
        run_sql(sample_dir, jobs_sql.EXACT_DUPLICATES),
    )

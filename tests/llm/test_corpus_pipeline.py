import random
from collections import Counter

import pytest

from corpus_pipeline import BOILERPLATE_MIN_TEXTS, STAGES, dedup_lines, run
from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import run_concurrently
from trialtide.llm.corpus import read_table
from trialtide.runtime import stored


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    def run_stages_in_sequence(docs):
        dfs = [docs]
        for _, stage in STAGES:
            dfs.append(stored(stage(spark, dfs[-1], sample_dir)))
        assert all(df.dtypes == docs.dtypes for df in dfs[:-1])
        return [df.collect() for df in dfs]

    def run_stages_in_isolation(docs):
        return [stage(spark, docs, sample_dir).collect() for _, stage in STAGES]

    return run_concurrently(
        {
            "sample": lambda: run_stages_in_sequence(
                with_conflicting_columns(read_table(spark, sample_dir, "documents"))
            ),
            "run": lambda: run(spark, sample_dir).collect(),
            "awkward": lambda: run_stages_in_isolation(
                with_conflicting_columns(documents(spark, make_edge_case_rows()))
            ),
            "empty": lambda: run_stages_in_sequence(documents(spark, [])),
        }
    )


def test_every_stage_takes_effect(spark, sample_dir, results):
    _, filtered, cleaned, deduped, mixed, packed = results["sample"].result()
    labels = read_table(spark, sample_dir, "labels").collect()
    accepted_ids = {row.doc_id for row in filtered}
    assert sum(
        (label.doc_id in accepted_ids) == label.quality for label in labels
    ) > 0.98 * len(labels)

    def max_line_frequency(docs):
        return max(
            Counter(
                line
                for text in {row.text for row in docs}
                for line in set(text.split("\n"))
            ).values()
        )

    assert max_line_frequency(cleaned) < BOILERPLATE_MIN_TEXTS < max_line_frequency(
        filtered
    ) and len(cleaned) > 0.95 * len(filtered)
    assert all(
        row.n_chars == len(row.text) and row.dropped_lines == "mine" for row in cleaned
    )
    assert (
        0.85 * len(cleaned)
        < len(deduped)
        == len({row.text for row in deduped})
        < len(cleaned)
    )
    assert set(mixed) < set(deduped) and set(Counter(mixed).values()) == {1, 2, 3}

    packed_words = Counter(
        word for row in packed for text in row.texts for word in words(text)
    )
    assert packed_words == Counter(word for row in mixed for word in words(row.text))
    assert all(
        len(set(row.doc_ids)) == len(row.doc_ids) and row.words <= 2048
        for row in packed
    )


def test_dedup_lines_keeps_shared_passage_in_first_document_only(spark, sample_dir):
    rng, texts, expected = random.Random(5), [], []
    # Groups of 2, 3, 4 and 5 synthetic documents, each sharing one passage and nothing else.
    for group_size in range(2, 6):
        passage, bodies = generate_text(rng, 66), [
            generate_text(rng, 150) for _ in range(group_size)
        ]
        texts += [f"{text}\n{passage}" for text in bodies]
        expected += [f"{bodies[0]}\n{passage}", *bodies[1:]]
    cleaned = dedup_lines(spark, documents(spark, enumerate(texts)), sample_dir)
    assert [row.text for row in cleaned.orderBy("doc_id").collect()] == expected


def test_run_applies_stages_in_order(results):
    assert sorted(results["run"].result()) == sorted(results["sample"].result()[-1])


def test_each_stage_handles_edge_case_rows(results):
    filtered, cleaned, deduped, mixed, packed = results["awkward"].result()
    rows_with_words = [row for row in make_edge_case_rows() if words(row[1])]
    assert {row[:4] for row in filtered + deduped + mixed} <= set(make_edge_case_rows())
    assert Counter(row[:4] for row in cleaned) == Counter(rows_with_words)
    assert Counter(row.doc_id for row in deduped) == Counter(
        [1000, *range(1003, 1009), 1050, None]
    )
    assert max(Counter(mixed).values()) == 3 and all(words(row.text) for row in mixed)
    assert sum(row.words for row in packed) == sum(
        len(words(row[1])) for row in rows_with_words
    )


def test_empty_input_returns_no_rows(results):
    assert not any(results["empty"].result())

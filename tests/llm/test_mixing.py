import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import rows
from trialtide.llm import jobs
from trialtide.llm.apportionment import allocate_capped_targets, sainte_lague
from trialtide.llm.mixing import MixConfig, plan_mix
from trialtide.llm.spans import with_span_texts

WEIGHTS = {"large": 1, "medium": 2, "tiny": 3, None: 1}


def make_corpus():
    """Build a corpus where each word encodes its document ID and position, so it can be traced through the mix."""
    rng = random.Random(0)
    sources = (
        ["large"] * 100
        + ["medium"] * 40
        + ["tiny"] * 3
        + [None] * 30
        + ["unwanted"] * 5
    )
    return [
        (i, "\n".join(f"{i}:{pos}" for pos in range(rng.randint(0, 60))), "en", s)
        for i, s in enumerate(sources)
    ]


def test_sainte_lague_matches_textbook_example():
    assert sainte_lague(np.array([53e3, 24e3, 23e3]), 7, np.full(3, 7)).tolist() == [
        3,
        2,
        2,
    ]


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 60)), min_size=1, max_size=6),
    st.integers(0, 150),
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(parties, seats):
    votes, limits = map(np.array, zip(*parties))
    allocated = np.zeros(len(votes), int)
    for _ in range(seats):
        quotients = np.where(allocated < limits, votes / (2 * allocated + 1), 0)
        allocated[quotients.argmax()] += quotients.any()
    assert (
        sainte_lague(votes.astype(float), seats, limits).tolist() == allocated.tolist()
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    assert allocate_capped_targets(
        np.array([1.0, 2, 3]), np.array([300, 50, 12]), 100
    ).tolist() == [38, 50, 12]
    assert allocate_capped_targets(
        np.array([1.0, 0]), np.array([30, 500]), 100
    ).tolist() == [30, 0]


def test_shards_meet_quotas_and_words_are_sampled_evenly(spark):
    docs = documents(spark, make_corpus())
    config = MixConfig(block_words=4, shard_blocks=100)
    mix = plan_mix(docs, WEIGHTS, config)
    allocations = mix.taken().collect()
    spans = with_span_texts(mix.spans, docs).collect()
    targets = {row.source: row.target for row in allocations}
    total = sum(row.size for row in allocations)
    assert all(len(words(span.text)) == span.words for span in spans)
    word_counts = Counter(word for span in spans for word in words(span.text))
    assert {row.document.doc_id: row.taken for row in allocations} == {
        doc_id: sum(word_counts[word] for word in words(text))
        for doc_id, text, *_ in make_corpus()
    }
    for source, target in targets.items():
        counts = [
            word_counts[word]
            for _, text, _, doc_source in make_corpus()
            if doc_source == source
            for word in words(text)
        ]
        assert (
            abs(sum(counts) - target) <= 4
            and max(counts) - min(counts) <= 1
            and max(counts) <= 3
        )
        for shard in range(total // 400):
            quota = sum(
                span.words
                for span in spans
                if (span.shard, span.source) == (shard, source)
            )
            assert quota % 4 == 0 and abs(quota - 400 * target / total) <= 8
    assert targets["unwanted"] == 0 and targets["medium"] == pytest.approx(
        2 * targets[None]
    )

    copies = Counter(row.doc_id for row in mix.whole_documents(docs).collect())
    assert all(
        copies[row.document.doc_id] == int(row.taken / max(row.size, 1) + 0.5)
        for row in allocations
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, cluster_like):
    def get_allocations(session, partitions, seed):
        mix = plan_mix(
            documents(session, make_corpus(), partitions),
            WEIGHTS,
            MixConfig(shard_blocks=20, seed=seed),
        )
        return rows(mix.taken().select("document.doc_id", "taken"))

    assert (
        get_allocations(cluster_like, 5, 0)
        == get_allocations(spark, 1, 0)
        != get_allocations(spark, 1, 1)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mix = plan_mix(docs, jobs.rotating_weights)
    allocations = mix.taken().collect()
    sizes = Counter(
        (doc_id, len(words(text)))
        for doc_id, text in {row[:2] for row in make_edge_case_rows()}
    )
    assert Counter((row.document.doc_id, row.size) for row in allocations) == sizes
    assert (
        all(0 <= row.taken <= 3 * row.size for row in allocations)
        and mix.whole_documents(docs).dtypes == docs.dtypes
    )
    assert plan_mix(documents(spark, []), jobs.rotating_weights).taken().collect() == []


def test_job_meets_source_targets(spark, sample_dir):
    sources = jobs.source_mix(spark, sample_dir).toPandas().groupby("source")
    targets = sources["target"].first().sort_index()
    assert targets.sum() == pytest.approx(sources["size"].sum().sum())
    assert (sources["taken"].sum() - targets).abs().max() <= 16
    uncapped = targets < 3 * sources["source_size"].first()
    assert np.ptp((targets / jobs.rotating_weights(targets.index))[uncapped]) < 1e-6

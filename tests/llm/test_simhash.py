import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    documents,
    mutate_text,
    lowercase_words,
    generate_text,
    reference_component_min_ids,
    reference_components,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows, run_sql
from trialtide.llm import anchor_points, jobs
from trialtide.llm.anchor_points import anchor_masks_by_syndrome, find_hamming_edges
from trialtide.llm.simhash import drop_near_duplicates, simhash_groups
from trialtide.runtime import create_local_df


def reference_simhash(text):
    words = lowercase_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(corpus):
    fingerprints = [reference_simhash(row[1]) for row in corpus]
    min_ids = reference_component_min_ids(
        corpus, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return list(zip((row[0] for row in corpus), fingerprints, min_ids))


def make_clustered_fingerprints(rng, num_centres, points_per_centre, max_flips):
    """Generate distinct signed 64-bit fingerprints clustered around random centres."""
    points = set()
    for centre in (rng.getrandbits(64) for _ in range(num_centres)):
        points |= {
            centre
            ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_flips)))
            for _ in range(points_per_centre)
        }
    return sorted(point - (point >> 63 << 64) for point in points)


def test_every_fingerprint_half_is_within_one_bit_of_an_anchor():
    masks_by_syndrome = anchor_masks_by_syndrome(2)
    assert (
        all(masks[0].bit_count() <= 1 for masks in masks_by_syndrome)
        and max(map(len, masks_by_syndrome)) == 17
    )


@pytest.mark.parametrize(
    "distance, cell_size, centres, each",
    [(3, 5000, 300, 3), (5, 5000, 100, 3), (3, 60, 1, 500)],
)
def test_hamming_edges_preserve_connected_components(
    spark, distance, cell_size, centres, each
):
    points = make_clustered_fingerprints(
        random.Random(distance), centres, each, distance + 3 * (centres == 1)
    )
    df = create_local_df(spark, zip(points), "fingerprint bigint")
    expected_edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    expected = reference_components(points, expected_edges)
    assert 1 < len(set(expected.values())) < len(points)
    assert (
        reference_components(points, rows(find_hamming_edges(df, distance, cell_size)))
        == expected
    )


def test_oversized_anchor_cells_are_split(spark):
    df = create_local_df(
        spark,
        zip(make_clustered_fingerprints(random.Random(0), 1, 1000, 8)),
        "fingerprint bigint",
    )
    members = anchor_points._assign_to_anchors(df, 1)
    split = anchor_points._split_oversized_cells(members, 3, 300)
    before, after = (
        max(size for _, size in rows(cells.groupBy("cell").count()))
        for cells in (members, split)
    )
    assert before > 300 >= after


def test_groups_match_brute_force_reference(spark):
    rng = random.Random(1)
    texts = [
        mutate_text(rng, base, rng.randint(0, 3))
        for base in (generate_text(rng, 300) for _ in range(8))
        for _ in range(12)
    ]
    corpus = [*enumerate(texts), (500, texts[0].upper()), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, corpus))
    expected = reference_simhash_groups(corpus)
    actual = [
        (row.document.doc_id, row.fingerprint % 2**64, row.first.doc_id)
        for row in simhash_groups(docs).collect()
    ]
    assert Counter(actual) == Counter(expected)

    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        {min_id for _, _, min_id in expected}
    )


def test_drop_near_duplicates_shuffles_texts_once(cluster_like):
    plan = get_executed_plan(
        drop_near_duplicates(documents(cluster_like, [(1, "some text")]))
    )
    downstream_plan, _ = plan.split("Exchange RoundRobin")
    assert downstream_plan.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_job_matches_brute_force_reference(spark, sample_dir):
    corpus = list(
        zip(
            *run_sql(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
            .to_pydict()
            .values()
        )
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_simhash_groups(corpus)
    ]
    assert rows(jobs.simhash_dedup(spark, sample_dir)) == expected

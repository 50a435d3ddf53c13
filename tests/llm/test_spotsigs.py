import random
from collections import Counter
from itertools import groupby

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    mutate_text,
    generate_text,
    reference_component_min_ids,
    with_conflicting_columns,
)
from tests.support import get_executed_plan
from trialtide.llm.spot_matching import cluster_by_signatures
from trialtide.llm.spotsigs import SpotSigsConfig, compare_versions
from trialtide.runtime import create_local_df


def reference_spot_signatures(text, config=SpotSigsConfig()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    if not words:
        return {text or ""}
    start_positions = []
    for is_anchor, positions in groupby(
        range(len(words)), lambda pos: words[pos] in config.anchors
    ):
        run = list(positions)
        if is_anchor or len(run) >= config.stretch or len(run) == len(words):
            start_positions += run

    def build_chain(pos):
        content_words = [
            word for word in words[pos + 1 : pos + 200] if word not in config.anchors
        ]
        return (
            "" if pos < 0 else words[pos],
            *content_words[config.distance - 1 :: config.distance][: config.chain],
        )

    return {build_chain(pos) for pos in (-1, *start_positions)}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def test_signatures_match_hand_computed_chains(spark):
    config = SpotSigsConfig(anchors=("a", "the", "to"), distance=1, chain=2)
    chains = [
        ("<start>", "at", "rally"),
        ("a", "rally", "kick"),
        ("to", "kick", "off"),
        ("the", "campaign"),
    ]
    expected = F.sort_array(
        F.array(*(F.xxhash64(*map(F.lit, chain)) for chain in chains))
    )
    actual = config.signatures(F.lit("At a rally, to kick off THE campaign."))
    assert spark.range(1).select(actual == expected).first()[0]


@pytest.mark.parametrize(
    "spots, threshold",
    [(SpotSigsConfig(), 0.01), (SpotSigsConfig(distance=2, chain=2), 0.6)],
)
def test_pruning_preserves_similarities_at_or_above_threshold(spark, spots, threshold):
    rng = random.Random(0)
    texts = [generate_text(rng, 100) for _ in range(40)]
    pairs = [
        (text, mutate_text(rng, text, i % 9)[: len(text) - 12 * i])
        for i, text in enumerate(texts)
    ]
    pairs += [
        (left, right)
        for left in [*EDGE_CASE_TEXTS, "the of a", "no anchor here"]
        for right in (left, None, "x")
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, pairs, "text string, second string").repartition(2)
    )
    comparison_df = compare_versions(docs_df, {"other": "second"}, threshold, spots)
    assert "Python" not in get_executed_plan(comparison_df)
    for row in comparison_df.collect():
        left, right = reference_spot_signatures(
            row.text, spots
        ), reference_spot_signatures(row.second, spots)
        assert row.near_other == (
            jaccard(left, right) if jaccard(left, right) >= threshold else 0
        )
        assert len(row.fingerprint) == 16 * len(left) and (
            row.fingerprint == row.other_fingerprint
        ) == (left == right)


def test_isolated_anchor_preserves_signatures_of_long_anchorless_runs(spark):
    rng = random.Random(2)
    # Insert one anchor into a synthetic list with no stop words: at either end, near either end or in the middle.
    words = ["".join(rng.choices("bcdfghk", k=8)) for _ in range(250)]
    pairs = [
        (" ".join([*words[:pos], "the", *words[pos:]]), " ".join(words))
        for pos in (0, 19, 20, 125, 230, 231, 250)
    ]
    comparison_df = compare_versions(
        create_local_df(spark, pairs, "text string, plain string"),
        {"plain": "plain"},
        0.01,
    )
    for row in comparison_df.collect():
        assert len(row.fingerprint) // 16 > 230
        assert (
            row.near_plain
            == jaccard(
                reference_spot_signatures(row.text),
                reference_spot_signatures(row.plain),
            )
            > 0.9
        )


def test_clusters_match_all_pairs_reference(spark):
    rng = random.Random(1)
    base_texts = [generate_text(rng, rng.randint(40, 200)) for _ in range(12)]
    texts = [
        mutate_text(rng, base, rng.randint(0, 3))[rng.randint(0, len(base) // 3) :]
        for base in base_texts * 14
    ]
    corpus = [*enumerate(texts), *make_edge_case_rows()]
    signature_sets = [reference_spot_signatures(row[1]) for row in corpus]
    expected = reference_component_min_ids(
        corpus, lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= 0.8
    )
    assert 25 < len(set(expected)) < 120
    actual = cluster_by_signatures(
        with_conflicting_columns(documents(spark, corpus))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        zip((row[0] for row in corpus), expected)
    )


def test_empty_corpus_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        cluster_by_signatures(docs_df).collect()
        == compare_versions(docs_df, {"same": "text"}, 0.5).collect()
        == []
    )

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas, run_sql
from trialtide.llm import jobs, quality
from trialtide.llm.additive_model import BoostingParams, fit_additive_model
from trialtide.llm.quality import fit_quality_model, filter_by_quality, score_quality
from trialtide.llm.text_features import FEATURES, text_features
from trialtide.runtime import create_local_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_features_match_hand_computed_values():
    actual = dict(zip(FEATURES, text_features(pa.array(["Go go GO now 42!!\n#"]))[0]))
    expected = {
        "capital_share": 3 / 19,
        "digit_share": 2 / 19,
        "exclamation_share": 2 / 19,
        "symbol_share": 1 / 19,
    }
    expected |= {
        "words": 6,
        "mean_word_length": 14 / 6,
        "distinct_word_share": 4 / 6,
        "top_word_share": 3 / 6,
    }
    expected |= {"doubled_word_share": 2 / 6, "repeated_pair_share": 1 / 6}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "x x", "x y x y"]
    unbatched = [text_features(pa.array([text], pa.string()))[0] for text in texts]
    np.testing.assert_array_equal(text_features(pa.array(texts)), unbatched)
    assert not unbatched[0].any() and not unbatched[1].any()


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return ((model.probability(features[3000:]) > 0.5) == labels[3000:]).mean()

    pairwise_model = fit_additive_model(
        features[:3000], labels[:3000], BoostingParams(pairs=1)
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3) and accuracy(pairwise_model) > 0.93
    )
    assert (
        accuracy(
            fit_additive_model(features[:3000], labels[:3000], BoostingParams(pairs=0))
        )
        < 0.6
    )


def test_handles_edge_case_rows_and_labels(spark, monkeypatch):
    rng, train_sizes = random.Random(2), []
    texts = [
        generate_text(rng, 80) if i % 3 else generate_text(rng, 30) + " buy" * 60
        for i in range(150)
    ]
    trailing_spam_row = (200, generate_text(rng, 3000) + " buy" * 6000)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(texts),
                (0, texts[0]),
                trailing_spam_row,
                *make_edge_case_rows(),
            ],
        )
    )
    labels = [
        *((i, int(i % 3 > 0)) for i in range(120)),
        (1, 1),
        (None, 0),
        (121, None),
        (999, 0),
    ]
    monkeypatch.setattr(
        quality,
        "fit_additive_model",
        lambda *args: train_sizes.append(len(args[0])) or fit_additive_model(*args),
    )
    model = fit_quality_model(
        docs, create_local_df(spark, labels, LABEL_SCHEMA), max_rows=90
    )
    assert 85 <= train_sizes[0] <= 90

    scored = score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == docs.count() and all(
        row.predicted == (row.score >= 0.3) for row in scored
    )
    assert [scores[i] >= 0.3 for i in range(120, 150)] == [
        i % 3 > 0 for i in range(120, 150)
    ]
    assert scores[200] < 0.3 and 0 < scores[1000] == scores[1001] < 1
    filtered = filter_by_quality(docs, model)
    assert filtered.schema == docs.schema and filtered.count() == sum(
        row.predicted for row in scored
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_quality(documents(spark, [(1, "some text")]), model).first().score == 0.5
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labels = to_sorted_pandas(run_sql(sample_dir, "FROM labels"), "doc_id")
    held_out = (
        to_sorted_pandas(jobs.quality_scores(spark, sample_dir), "doc_id")
        .join(labels, how="inner")
        .query("held_out")
    )
    assert (
        len(held_out) > 50
        and (held_out["predicted"] == held_out["quality"]).mean() > 0.97
    )

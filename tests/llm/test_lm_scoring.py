import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from trialtide.learning.arrays import FAN_IN, few_tasks
from trialtide.llm.attention import (
    Adam,
    Architecture,
    ForwardPass,
    Windows,
    exponential,
)
from trialtide.llm.batches import Words
from trialtide.llm.language_model import TrainingSchedule, fit_language_model
from trialtide.llm.lm_scoring import score_texts
from trialtide.llm.subwords import Encoder, Vocabulary, unpack_ids
from trialtide.runtime import create_local_df

TINY_ARCHITECTURE = Architecture(
    symbols=8, classes=4, width=6, key_width=2, value_width=3, window=6, overlap=2
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture
def exact_exponential(monkeypatch):
    monkeypatch.setattr("trialtide.llm.attention.exponential", np.exp)


def random_weights(rng):
    return {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in TINY_ARCHITECTURE.initial_weights(np.ones(4), 0).items()
    }


def reference_log_probability(weights, token_ids):
    """Compute a sequence's log probability, conditioning each token only on the preceding tokens in its window."""
    padded = [0] * (TINY_ARCHITECTURE.overlap + 1) + list(token_ids)
    total = 0.0
    for i, target in enumerate(token_ids):
        context = weights["embedding"][
            :,
            padded[
                i - i % TINY_ARCHITECTURE.stride : i + TINY_ARCHITECTURE.overlap + 1
            ],
        ]
        queries, keys, values = np.split(weights["query_key_value"] @ context, [2, 4])
        attention = np.exp(
            queries[:, -1] @ keys + weights["distance_bias"][: context.shape[1]][::-1]
        )
        features = np.concatenate(
            [context[:, -1], values @ attention / attention.sum()]
        )
        logits = weights["output"] @ features + weights["output_bias"][:, 0]
        total += logits[target % TINY_ARCHITECTURE.classes] - np.log(
            np.exp(logits).sum()
        )
        # Each class contains two tokens, so a single binary branch selects between them.
        odds = np.exp(
            weights["branches"][:, target % TINY_ARCHITECTURE.classes]
            @ [*weights["branch_input"] @ features, 1]
        )
        total += np.log(
            (odds if target >= TINY_ARCHITECTURE.classes else 1) / (1 + odds)
        )
    return total


def test_windows_score_each_token_once_with_causal_context(exact_exponential):
    rng = np.random.default_rng(0)
    lengths = np.array([1, 4, 5, 23])
    weights = random_weights(rng)
    texts = [rng.integers(8, size=n) for n in lengths]
    windows = Windows.over(np.concatenate(texts), lengths, 0, TINY_ARCHITECTURE)
    actual = np.bincount(
        windows.text_no,
        ForwardPass(weights, TINY_ARCHITECTURE, windows).log_probabilities(),
    )
    np.testing.assert_allclose(
        actual, [reference_log_probability(weights, text) for text in texts]
    )


def test_gradients_match_finite_differences(exact_exponential):
    rng = np.random.default_rng(1)
    weights = random_weights(rng)
    windows = Windows.over(
        rng.integers(8, size=30), np.array([9, 21]), 0, TINY_ARCHITECTURE
    )
    for name, gradient in (
        ForwardPass(weights, TINY_ARCHITECTURE, windows).gradients().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            ForwardPass(weights | {name: weights[name] + s}, TINY_ARCHITECTURE, windows)
            for s in (step, -step)
        )
        loss_delta = (
            minus.log_probabilities().sum() - plus.log_probabilities().sum()
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_fast_exponential_approximates_exp_without_overflow():
    logits = np.linspace(-100, 100, 5001, dtype=np.float32)
    np.testing.assert_allclose(
        exponential(logits.copy()), np.exp(logits.clip(-30, 30)), rtol=0.04
    )


def test_attention_learns_lag_three_dependency():
    rng = np.random.default_rng(2)
    arch = Architecture(symbols=4, classes=4)
    texts = np.tile(rng.integers(4, size=(400, 3)), 13)
    windows = Windows.over(texts.ravel(), np.full(400, 39), 0, arch)
    optimizer = Adam(arch.initial_weights(np.ones(4), 0), arch)
    for _ in range(400):
        optimizer.step(windows[rng.integers(900, size=32)], 0.03)
    assert (
        ForwardPass(optimizer.weights, arch, windows[900:]).log_probabilities().mean()
        / 13
        > -0.3
    )


def test_forward_pass_yields_distribution_over_vocabulary():
    rng = np.random.default_rng(3)
    arch = replace(TINY_ARCHITECTURE, symbols=203)
    initial_weights = arch.initial_weights(np.ones(4), 0)
    weights = {
        name: rng.normal(0, 0.5, values.shape).astype(np.float32)
        for name, values in initial_weights.items()
    }
    windows = Windows.over(np.arange(203), np.ones(203, int), 0, arch)
    probabilities = np.exp(ForwardPass(weights, arch, windows).log_probabilities())
    assert (
        probabilities.sum() == pytest.approx(1, rel=1e-5)
        and len(set(probabilities)) == 203
    )


def test_gradients_match_finite_differences_for_deep_trees_and_unused_tokens(
    exact_exponential,
):
    rng = np.random.default_rng(4)
    arch = replace(TINY_ARCHITECTURE, symbols=203)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in arch.initial_weights(np.ones(4), 0).items()
    }
    windows = Windows.over(rng.integers(203, size=30), np.array([9, 21]), 0, arch)
    for name, gradient in ForwardPass(weights, arch, windows).gradients().items():
        step = 1e-6 * rng.normal(size=weights[name].shape)
        plus, minus = (
            ForwardPass(weights | {name: weights[name] + s}, arch, windows)
            for s in (step, -step)
        )
        loss_delta = (
            minus.log_probabilities().sum() - plus.log_probabilities().sum()
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_attention_distinguishes_tokens_in_same_class():
    rng = np.random.default_rng(2)
    arch = Architecture(symbols=16, classes=4)
    texts = np.tile(4 * rng.integers(4, size=(400, 3)), 13)
    windows = Windows.over(texts.ravel(), np.full(400, 39), 0, arch)
    optimizer = Adam(arch.initial_weights(np.ones(4), 0), arch)
    for _ in range(400):
        optimizer.step(windows[rng.integers(900, size=32)], 0.03)
    shuffled = Windows.over(rng.permutation(texts.ravel()), np.full(400, 39), 0, arch)
    assert (
        ForwardPass(optimizer.weights, arch, windows[900:]).log_probabilities().mean()
        / 13
        > -0.3
    )
    assert (
        ForwardPass(optimizer.weights, arch, shuffled[900:]).log_probabilities().mean()
        / 13
        < -1
    )


def test_subword_encoding_round_trips(vocabulary):
    texts = pa.array(
        [*EDGE_CASE_TEXTS, "It's THE the <|endoftext|> x\u3000y"]
    ).fill_null("")
    encoder = Encoder(vocabulary)
    words = Words.of(texts)
    ids, lengths = unpack_ids(
        encoder.encode(words, encoder.spell(words.distinct)), vocabulary.end
    )
    for text, token_ids in zip(
        texts.to_pylist(), np.split(ids, np.cumsum(lengths)[:-1])
    ):
        decoded = b"".join(
            vocabulary.subwords[token_id] for token_id in token_ids[:-1]
        ).decode()
        assert token_ids[-1] == vocabulary.end and decoded == "".join(
            f" {word}" for word in lowercase_words(text)
        )


def test_model_averaging_learns_distribution_over_texts(spark):
    rng, eos_id = random.Random(0), 11
    texts = [
        bytes([first, first + 5, eos_id]) for first in rng.choices(range(5), k=6000)
    ]
    rows = [(text, len(text), rng.random()) for text in texts]
    encoded = create_local_df(
        spark, rows, "ids binary, bytes int, draw double"
    ).repartition(3)
    model = fit_language_model(
        encoded,
        eos_id,
        replace(TINY_ARCHITECTURE, symbols=12),
        TrainingSchedule(6000, 4, 16, growth=2, rate=0.05),
    )
    candidates = [
        [],
        *([a] for a in range(eos_id)),
        *([a, b] for a in range(eos_id) for b in range(eos_id)),
    ]
    probabilities = 10 ** model.log10_probabilities(
        pa.array([bytes([*text, eos_id]) for text in candidates])
    )
    assert 0.97 < probabilities.sum() <= 1 + 1e-6
    assert (10 ** model.log10_probabilities(pa.array(sorted(set(texts))))).sum() > 0.9


def test_training_round_sends_one_replica_per_task_without_changing_results(
    spark, monkeypatch
):
    sc = spark.sparkContext
    partitions = 2 * max(FAN_IN, spark.sparkContext.defaultParallelism)
    encoded = spark.range(3200, numPartitions=partitions).selectExpr(
        "unhex(format_string('%02x%02x0b', id % 5, id % 5 + 5)) AS ids",
        "3 AS bytes",
        "id * 37 % 3200 / 3200 AS draw",
    )

    def fit_weights():
        return fit_language_model(
            encoded, 11, TINY_ARCHITECTURE, TrainingSchedule(4800, 1, 16, growth=2)
        ).weights

    actual = fit_weights()
    tracker = sc.statusTracker()
    last_round_stages = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    task_counts = [tracker.getStageInfo(stage).numTasks for stage in last_round_stages]
    assert (
        max(task_counts)
        == few_tasks(partitions, sc.defaultParallelism)
        <= partitions / 2
    )

    monkeypatch.setattr(
        "trialtide.llm.language_model.few_tasks", lambda partitions, _: partitions
    )
    for name, values in fit_weights().items():
        np.testing.assert_allclose(actual[name], values, atol=1e-5)


def test_unigram_scores_are_exact_and_held_out_texts_do_not_leak(spark, vocabulary):
    rng = random.Random(4)
    rows = [
        *((i, generate_text(rng, 60, "bd").title()) for i in range(150)),
        (151, "y" * 70_000 + " z"),
        *make_edge_case_rows(),
    ]
    train_texts = [
        text for doc_id, text, *_ in rows if doc_id is None or doc_id % 5 != 1
    ]
    counts = Counter(
        token for text in train_texts for token in [*lowercase_words(text), None]
    )
    total = counts.total()

    def expected_metrics(doc_id, text, *_):
        tokens = [*lowercase_words(text), None]
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        return (
            doc_id or 0,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            base_score,
        )

    def score_corpus(corpus):
        docs = with_conflicting_columns(documents(spark, corpus))
        return score_texts(
            docs, F.col("doc_id") % 5 == 1, vocabulary, max_common_words=20
        ).collect()

    scored = score_corpus(rows)
    metrics = [
        (row.doc_id or 0, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored
    ]
    np.testing.assert_allclose(
        sorted(metrics), sorted(expected_metrics(*row) for row in rows), rtol=1e-10
    )
    assert all(-math.inf < row.score < 0 for row in scored)

    scored_reversed = score_corpus(
        [(row[0], row[1][::-1]) if row[0] in range(1, 150, 5) else row for row in rows]
    )
    before, after = (
        {row.doc_id: row.score for row in result}
        for result in (scored, scored_reversed)
    )
    for i in range(150):
        assert (
            after[i] < 1.5 * before[i]
            if i % 5 == 1
            else after[i] == pytest.approx(before[i], rel=1e-5)
        )


def test_handles_empty_training_set_and_empty_input(spark, vocabulary):
    (row,) = score_texts(
        documents(spark, [(1, "the")]), F.lit(True), vocabulary
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.score == pytest.approx(-2 * math.log10(vocabulary.end + 1), rel=1e-5)
    assert score_texts(documents(spark, []), F.lit(False), vocabulary).collect() == []

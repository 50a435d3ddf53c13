import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas, run_sql
from trialtide.llm import jobs
from trialtide.llm.language_id import (
    LanguageFilterConfig,
    Letters,
    fit_language_filters,
    identify_language,
)

# Ten synthetic languages with distinct consonants, enough to need more than one byte of the bitmask.
CONSONANTS = dict(
    zip("abcdefghij", ["bc", "df", "gh", "kl", "mn", "pr", "st", "vw", "жш", "語文"])
)


def make_corpus(seed, docs_per_lang=8, num_words=60):
    rng = random.Random(seed)
    return [
        (i, generate_text(rng, num_words, letters), lang)
        for i in range(docs_per_lang)
        for lang, letters in CONSONANTS.items()
    ]


def grams(text, order):
    padded = f" {text} "
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def test_classifies_unseen_texts_and_edge_case_rows(spark):
    filters = fit_language_filters(
        with_conflicting_columns(
            documents(spark, [*make_corpus(0), (None, None, "a"), (9, "12 !", "z")])
        )
    )
    assert filters.languages == tuple(CONSONANTS)
    rng = random.Random(3)
    mixed_language_row = (
        99,
        generate_text(rng, 2000, "bc") + " " + generate_text(rng, 6000, "st").upper(),
        "g",
    )
    rows = [*make_corpus(1, 2, 12), mixed_language_row, *make_edge_case_rows()]
    predictions = identify_language(
        with_conflicting_columns(documents(spark, rows)), filters
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert row.lang_pred in CONSONANTS and 0 <= row.score <= 1
            assert row.lang not in CONSONANTS or row.lang_pred == row.lang


@pytest.mark.parametrize("slot_bits, tolerance", [(22, 0.002), (10, 0.2)])
def test_corrected_hits_approximate_true_hit_rates(spark, slot_bits, tolerance):
    train_rows = make_corpus(0)
    text = generate_text(random.Random(5), 2000, "bcdfqxz")
    filters = fit_language_filters(
        documents(spark, train_rows),
        design=LanguageFilterConfig((6,), slot_bits, 1, 0.0),
    )
    vocabs = [
        {
            gram
            for _, doc_text, doc_lang in train_rows
            if doc_lang == lang
            for gram in grams(doc_text, 6)
        }
        for lang in CONSONANTS
    ]
    true_hit_rates = [
        np.mean([gram in vocab for gram in grams(text, 6)]) for vocab in vocabs
    ]
    estimates = filters.corrected_hits(Letters.of(pa.array([text])))[0] / len(
        grams(text, 6)
    )
    np.testing.assert_allclose(estimates, true_hit_rates, atol=tolerance)
    assert slot_bits > 10 or filters.false_positive_rates.min() > 0.6


def test_empty_training_set_predicts_undetermined(spark):
    filters = fit_language_filters(documents(spark, []))
    assert (
        identify_language(documents(spark, [(1, "some text")]), filters)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), filters).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    languages = to_sorted_pandas(
        run_sql(sample_dir, "SELECT doc_id, lang FROM documents"), "doc_id"
    )
    held_out = (
        to_sorted_pandas(jobs.document_languages(spark, sample_dir), "doc_id")
        .join(languages)
        .query("held_out")
    )
    assert (
        len(held_out) > 200
        and (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97
    )

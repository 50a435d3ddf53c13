import numpy as np
import pandas as pd
import pytest

from tests.support import to_sorted_pandas, get_executed_plan, run_sql, to_spark_df
from trialtide.learning import factorization
from trialtide.learning.arrays import FAN_IN
from trialtide.learning.factorization import factorize
from trialtide.operators.text import compute_tfidf
from trialtide.plans import topics
from trialtide.plans.topics_sql import COURSE_TFIDF


def solve_term_weights(matrix, course_weights):
    weights = np.ones((course_weights.shape[1], matrix.shape[1]))
    numerator = course_weights.T @ matrix
    gram = course_weights.T @ course_weights
    for _ in range(200):
        weights *= numerator / np.maximum(gram @ weights, 1e-300)
    return weights


def test_topic_model_is_close_to_optimal_rank_20_approximation(
    spark, sample_dir, tmp_path
):
    courses = to_sorted_pandas(
        topics.course_topics(spark, sample_dir, str(tmp_path)), "class_id"
    )
    tfidf = to_sorted_pandas(run_sql(sample_dir, COURSE_TFIDF), ["class_id", "term"])[
        "weight"
    ].unstack()
    matrix = tfidf.reindex(courses.index).fillna(0).to_numpy()
    weights = np.stack(courses["topic_weights"])
    assert weights.shape == (len(courses), 20) and weights.min() >= 0
    assert not weights[~matrix.any(axis=1)].any()
    np.testing.assert_array_equal(courses["my_topic"], weights.argmax(axis=1))

    term_weights = solve_term_weights(matrix, weights)
    reconstruction_error = np.square(matrix - weights @ term_weights).sum()
    optimal_error = np.square(np.linalg.svd(matrix, compute_uv=False)[20:]).sum()
    assert reconstruction_error - optimal_error <= 0.02 * np.square(matrix).sum()

    saved_topics = (
        pd.read_parquet(tmp_path / "course_topics.parquet")
        .set_index("class_id")
        .sort_index()
    )
    flags = (
        pd.read_parquet(tmp_path / "course_topic_flags.parquet")
        .set_index("class_id")
        .sort_index()
    )
    assert saved_topics["my_topic"].equals(courses["my_topic"])
    np.testing.assert_array_equal(
        flags.filter(like="topic_"), np.eye(20)[courses["my_topic"]]
    )

    top_terms = to_sorted_pandas(
        topics.topic_top_terms(spark, sample_dir), ["topic_no", "term_rank"]
    )
    assert len(top_terms) == 200
    for topic, expected in enumerate(term_weights):
        assert (
            top_terms.loc[(topic, 1), "term"]
            in tfidf.columns[np.argsort(-expected)[:3]]
        )


def test_join_solver_matches_broadcast_solver(cluster_like):
    rng = np.random.default_rng(4)
    matrix = np.kron(np.eye(2), np.ones((6, 4))) * rng.uniform(1, 2, (12, 1))
    entries = [
        (int(row), f"t{column}", matrix[row, column])
        for row, column in zip(*matrix.nonzero())
    ]
    entries_df = to_spark_df(
        cluster_like, pd.DataFrame(entries, columns=["document", "term", "value"])
    )

    def compute_factors(**options):
        factors = factorize(entries_df, 2, **options)
        return [
            np.stack(to_sorted_pandas(f, f.columns[0])["weights"])
            for f in (factors.documents, factors.terms)
        ]

    broadcast_factors = compute_factors()
    join_factors = compute_factors(max_shared_weights=0)
    np.testing.assert_allclose(
        np.vstack(join_factors), np.vstack(broadcast_factors), atol=1e-9
    )
    np.testing.assert_allclose(
        broadcast_factors[0] @ broadcast_factors[1].T, matrix, atol=0.01
    )


def test_solvers_match_after_three_iterations_on_sample_data(spark, sample_dir):
    entries_df = topics.course_tfidf(spark, sample_dir).selectExpr(
        "class_id AS document", "term", "weight AS value"
    )
    broadcast_factors, join_factors = (
        factorize(entries_df, 20, max_iterations=3, max_shared_weights=limit)
        for limit in (10**9, 0)
    )
    for pair in (
        (broadcast_factors.documents, join_factors.documents),
        (broadcast_factors.terms, join_factors.terms),
    ):
        np.testing.assert_allclose(
            *(np.stack(to_sorted_pandas(f, f.columns[0])["weights"]) for f in pair),
            atol=1e-9,
        )


def test_joins_only_entries_for_terms_beyond_broadcast_limit(cluster_like, monkeypatch):
    rng = np.random.default_rng(5)
    join_row_counts = []
    original_lookup_join = factorization.lookup_join
    entries = [(row, f"common{term}") for row in range(40) for term in range(6)]
    entries += [(row, f"rare{row // 2}") for row in range(34, 42)]
    matrix = pd.DataFrame(entries, columns=["document", "term"]).assign(
        value=rng.uniform(1, 2, len(entries))
    )
    entries_df = to_spark_df(cluster_like, matrix)

    def lookup_join_spy(facts_df, *args):
        join_row_counts.append(facts_df.count())
        return original_lookup_join(facts_df, *args)

    broadcast_factors = factorize(entries_df, 2, max_iterations=2)
    monkeypatch.setattr(factorization, "lookup_join", lookup_join_spy)
    hybrid_factors = factorize(entries_df, 2, max_iterations=2, max_shared_weights=14)
    assert join_row_counts == [len(entries), 8, 8, 8]
    for pair in (
        (broadcast_factors.documents, hybrid_factors.documents),
        (broadcast_factors.terms, hybrid_factors.terms),
    ):
        np.testing.assert_allclose(
            *(np.stack(to_sorted_pandas(f, f.columns[0])["weights"]) for f in pair),
            atol=1e-9,
        )


def test_matrix_with_joined_terms_is_not_rewritten_or_reshuffled(spark, monkeypatch):
    entries_df = spark.range(60).selectExpr(
        "id div 3 AS document", "string(if(id % 3 = 0, id, id % 3)) AS term", "1D value"
    )
    written_columns = []
    original_stored = factorization.stored

    def stored_spy(df):
        written_columns.extend(df.columns)
        return original_stored(df)

    monkeypatch.setattr(factorization, "stored", stored_spy)
    documents_df = factorize(
        entries_df, 2, max_iterations=1, max_shared_weights=4
    ).documents
    assert (
        "cells" not in written_columns
        and "Exchange" not in get_executed_plan(documents_df)
        and documents_df.count() == 20
    )


def test_partition_count_exceeds_fan_in_only_for_large_matrices():
    assert [factorization._partitions_for_cells(10**n) for n in (5, 7, 9)] == [
        3,
        FAN_IN,
        250,
    ]


def test_small_vocabulary_is_broadcast_regardless_of_input_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    counts_df = session.range(50_000).selectExpr(
        "xxhash64(id) AS key", "string(id % 7) AS term", "1L AS term_count"
    )
    counts_df.write.parquet(path := str(tmp_path / "counts"))
    assert "_slices" not in get_executed_plan(
        compute_tfidf(session.read.parquet(path), "key", counts_df)
    )


@pytest.mark.parametrize(("folder", "courses"), [("awkward_dir", 30), ("empty_dir", 0)])
def test_handles_corpus_too_small_for_topic_count(spark, request, folder, courses):
    result = topics.course_topics(spark, request.getfixturevalue(folder)).collect()
    assert len(result) == courses
    assert all(
        len(row.topic_weights) == 20 and np.isfinite(row.topic_weights).all()
        for row in result
    )

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from trialtide.llm import jobs
from trialtide.llm.packing import (
    PackingConstraints,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)


@given(
    st.lists(
        st.tuples(
            st.integers(1, 10),
            st.sampled_from(["a", "b", "c", None]),
            st.integers(0, 5),
        ),
        min_size=1,
    )
)
def test_best_fit_assigns_each_item_to_fullest_compatible_bin(items):
    bins, expected = [], []
    for item in items:

        def is_valid_bin(bin_items):
            sizes, sources, clusters = zip(*bin_items)
            conflict_free = len(set(clusters)) == len(clusters) and not {
                "a",
                None,
            } <= set(sources)
            return sum(sizes) <= 10 and len(set(sources)) <= 2 and conflict_free

        candidates = {
            i: contents
            for i, contents in enumerate([*bins, []])
            if is_valid_bin([*contents, item])
        }
        neg_load, best_bin = min(
            (-sum(size for size, _, _ in contents), i)
            for i, contents in candidates.items()
        )
        bins += [[]] * (best_bin == len(bins))
        bins[best_bin].append(item)
        expected.append((best_bin, -neg_load))
    assert (
        pack_best_fit(
            *zip(*items),
            PackingConstraints(capacity=10, max_sources=2, apart=(("a", None),)),
        )
        == expected
    )


def test_sequences_contain_every_word_once_and_satisfy_constraints(spark):
    rng = random.Random(0)
    corpus = [
        (i, generate_text(rng, rng.randint(1, 250)), "en", rng.choice("aabcd"))
        for i in range(200)
    ]
    corpus += [(300, "one hot text", "en", "a")] * 50 + [
        (301, " one\thot text\n", "en", "b"),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, corpus))
    constraints = PackingConstraints(capacity=100, max_sources=2, pool_pieces=150)
    pieces = pack_documents(docs, constraints)
    placements = pieces.orderBy("offset").toPandas()
    assert (placements["sequence_id"] // 2**32).value_counts().max() < 200

    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, docs).collect()
    }
    parts_by_doc = {}
    for sequence_id, group in placements.groupby("sequence_id"):
        sequence = sequences[sequence_id]
        assert (
            sequence.words == group["words"].sum() <= 100
            and group["source"].nunique(dropna=False) <= 2
        )
        assert list(group["offset"]) == list(group["words"].cumsum() - group["words"])
        assert (
            [len(words(text)) for text in sequence.texts]
            == sequence.lengths
            == list(group["words"])
        )
        assert sum(doc_id in (300, 301) for doc_id in sequence.doc_ids) <= 1
        for piece, text in zip(group.itertuples(), sequence.texts):
            parts_by_doc.setdefault((str(piece.document), piece.copy_no), {})[
                piece.first_word
            ] = text
    reassembled = Counter(
        "".join(text for _, text in sorted(parts.items()))
        for parts in parts_by_doc.values()
    )
    assert reassembled == Counter(row[1] for row in corpus if words(row[1]))
    assert set(pack_documents(docs.repartition(7), constraints).collect()) == set(
        pieces.collect()
    )


def test_documents_in_same_custom_cluster_never_share_a_sequence(spark):
    docs = documents(spark, [(i, f"text {i}", "en", "a") for i in range(12)])
    pieces = pack_documents(
        docs, cluster=F.when(F.col("doc_id") < 9, F.col("doc_id") % 3)
    )
    assert sorted(Counter(row.sequence_id for row in pieces.collect()).values()) == [
        3,
        3,
        6,
    ]


def test_empty_input_returns_no_sequences(spark):
    docs = documents(spark, [])
    assert assemble_sequences(pack_documents(docs), docs).collect() == []


def test_job_achieves_high_packing_efficiency(spark, sample_dir):
    lengths = (
        jobs.sequence_packing(spark, sample_dir)
        .toPandas()
        .groupby("sequence_id")["words"]
        .sum()
    )
    assert lengths.max() <= 2048 and lengths.mean() > 0.96 * 2048

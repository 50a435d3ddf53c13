"""Cluster near duplicates with an exact SpotSigs similarity search, using only DataFrame operations.

Signature sets are partitioned by length. Each partition's inverted index uses prefix filtering: it holds just enough
of each set's rarest signatures that similar sets must share one. The first pass compares each posting list against
one representative, merging groups of near duplicates in linear time. The second compares only sets that are still
in different clusters.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialtide.llm.components import connected_components, min_per_component
from trialtide.llm.spotsigs import SpotSigsConfig, length_partition, pruned_jaccard
from trialtide.operators.joins import find_hot_keys, lookup_join, salted_join
from trialtide.runtime import stored

THRESHOLD = 0.8
_FLOAT_TOLERANCE = 1e-9


def cluster_by_signatures(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    config: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Return each input row's `doc_id` and `class_id`, the smallest id in its connected component of similar texts.

    Texts are similar if the Jaccard similarity of their signatures is at least `threshold`. Null and empty texts
    form one cluster, a cluster with only null ids has a null `class_id`, and other columns are ignored.
    """
    doc_signatures = docs.select(
        "doc_id", config.signatures(F.col("text")).alias("signatures")
    )
    doc_signatures = stored(doc_signatures.withColumn("node", F.xxhash64("signatures")))
    sets = stored(
        doc_signatures.groupBy("node", "signatures").agg(
            F.min("doc_id").alias("class_id")
        )
    )
    index = stored(_build_inverted_index(sets, threshold))

    initial = connected_components(
        _filter_similar_pairs(_pair_with_representatives(index), sets, threshold),
        in_numpy=False,
    )
    cross_edges = _filter_similar_pairs(
        _cross_cluster_candidates(index, initial, threshold), sets, threshold
    )
    components = connected_components(initial.union(cross_edges), in_numpy=False)
    clusters = min_per_component(
        sets.select("node", "class_id"), components, "class_id"
    )
    return lookup_join(
        doc_signatures.select("doc_id", "node"), clusters, ["node"]
    ).select("doc_id", "class_id")


def _build_inverted_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per set and posting `list`. `remain` counts the signatures from that one onward, rarest first.

    The smaller set of a similar pair is `indexed` in a posting list that the larger one probes. Each set therefore
    probes its own length partition and the one below, and is indexed in its own under a shorter prefix.
    """
    postings = sets.select(
        "node",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    shared = stored(
        postings.groupBy("signature").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("uses"), "signature")
    ranked = lookup_join(postings, shared, ["signature"]).withColumn(
        "remain", F.row_number().over(frequency_window)
    )

    remaining_ratio = F.col("remain") / F.col("size") + _FLOAT_TOLERANCE
    probes = ranked.filter(remaining_ratio >= threshold).withColumn(
        "below", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    return probes.select(
        F.xxhash64(
            "signature", length_partition(F.col("size"), threshold) - F.col("below")
        ).alias("list"),
        "node",
        "size",
        "remain",
        (
            (F.col("below") == 0) & (remaining_ratio >= 2 * threshold / (1 + threshold))
        ).alias("indexed"),
    )


def _pair_with_representatives(index: DataFrame) -> DataFrame:
    """Pair each set with one indexed representative from each of its posting lists."""
    representative = F.min_by("node", F.xxhash64("list", "node")).alias("other")
    return lookup_join(
        index,
        stored(index.filter("indexed").groupBy("list").agg(representative)),
        ["list"],
    )


def _cross_cluster_candidates(
    index: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return cross-cluster pairs that share a posting list and have enough remaining signatures to be similar.

    Pairs within a posting list's largest cluster are never generated, even as intermediate rows.
    """
    clustered = index.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    largest = (
        clustered.groupBy("list", "root")
        .count()
        .groupBy("list")
        .agg(F.max_by("root", "count").alias("largest"))
    )
    flagged = lookup_join(clustered, stored(largest), ["list"], origin=index)
    flagged = stored(flagged.withColumn("outsider", F.col("root") != F.col("largest")))

    def generate_pairs(probe_filter: Column, index_filter: Column) -> DataFrame:
        left = flagged.filter(probe_filter).select(
            "list", "node", "root", "size", "remain"
        )
        right = flagged.filter(index_filter & F.col("indexed")).select(*left.columns)
        right = right.toDF("list", "other", "other_root", "other_size", "other_remain")
        return salted_join(left, right, find_hot_keys(left, ["list"]))

    outside_largest = F.col("outsider")
    min_overlap = (F.col("size") + F.col("other_size")) * (
        threshold / (1 + threshold) - _FLOAT_TOLERANCE
    )
    candidates = generate_pairs(outside_largest, F.lit(True)).union(
        generate_pairs(~outside_largest, outside_largest)
    )
    positional_filter = F.least("remain", "other_remain") >= min_overlap
    return candidates.filter("root != other_root AND size >= other_size").filter(
        positional_filter
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = stored(pairs.filter("node != other").select("node", "other").distinct())
    sets = sets.select("node", "signatures")
    joined = lookup_join(
        lookup_join(pairs, sets, ["node"]),
        sets.toDF("other", "others"),
        ["other"],
        origin=pairs,
    )
    return joined.filter(
        pruned_jaccard(F.col("signatures"), F.col("others"), threshold) > 0
    ).select("node", "other")

"""Centrality scores for the follow graph. Every follow is an edge, including duplicates and self-loops."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialtide.domain import USER
from trialtide.operators.frames import union_all
from trialtide.operators.joins import ROWS_PER_SALT_BUCKET, explode_salts, find_hot_keys
from trialtide.runtime import checkpoint_df, choose_partition_count, stored

log = logging.getLogger(__name__)


def _build_edges(follows_df: DataFrame) -> DataFrame:
    edges_df = follows_df.select(
        F.col("follower_uid").alias("source"), F.col("target_uid").alias("target")
    )
    return edges_df.filter(F.isnotnull("source") & F.isnotnull("target"))


def compute_degree_centrality(follows_df: DataFrame) -> DataFrame:
    """Compute each node's out- and in-degree and centrality: degree / (n - 1), or 1 in a single-node graph."""
    endpoints_df = _build_edges(follows_df).select(
        F.posexplode(F.array("source", "target")).alias("end", USER)
    )
    degrees_df = stored(
        endpoints_df.groupBy(USER).agg(
            F.count_if(F.col("end") == 0).alias("out_degree"),
            F.count_if(F.col("end") == 1).alias("in_degree"),
        )
    )
    other_node_count = degrees_df.agg(F.count("*") - 1).scalar()
    return degrees_df.withColumns(
        {
            f"{direction}_centrality": F.coalesce(
                F.try_divide(f"{direction}_degree", other_node_count), F.lit(1.0)
            )
            for direction in ("out", "in")
        }
    )


def compute_hits_scores(
    follows_df: DataFrame,
    max_iterations: int = 100,
    tolerance: float = 1e-8,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute HITS `hub` and `authority` scores per node (Kleinberg 1999), each normalized to sum to 1.

    Iterates until the L1 change in hub scores is below `tolerance`, and logs a warning if they do not
    converge. Edges are partitioned once per direction, so iterations shuffle only the scores.
    """
    edges_df = _build_salted_edges(follows_df, rows_per_slice)
    # Use at least two partitions, as Spark would reshuffle a single partition for every join.
    partitions = max(2, choose_partition_count(edges_df.count()))
    forward_edges = _DirectedEdges(edges_df, "source", "target", partitions)
    reverse_edges = _DirectedEdges(edges_df, "target", "source", partitions)
    try:
        hubs_df = authorities_df = nodes_df = _init_hub_scores(edges_df)
        delta = math.inf
        for _ in range(max_iterations):
            authorities_df = _sum_per_node(forward_edges.pass_on(hubs_df))
            hubs_df, delta = _update_hub_scores(
                reverse_edges.pass_on(authorities_df), hubs_df
            )
            if delta < tolerance:
                break
        else:
            log.warning(
                "hub scores still moved by %g after %d iterations",
                delta,
                max_iterations,
            )
        score_dfs = [
            nodes_df.select("node"),
            hubs_df.select("node", F.col("score").alias("hub")),
            authorities_df.select("node", F.col("score").alias("authority")),
        ]
        sum_exprs = (
            F.zeroifnull(F.sum(name)).alias(name) for name in ("hub", "authority")
        )
        scores_df = stored(
            union_all(score_dfs).groupBy(F.col("node").alias(USER)).agg(*sum_exprs)
        )
    finally:
        forward_edges.release()
        reverse_edges.release()
    total = scores_df.agg(F.sum("authority")).scalar()
    return scores_df.withColumn("authority", F.col("authority") / total)


def _build_salted_edges(follows_df: DataFrame, rows_per_slice: int) -> DataFrame:
    """Build weighted edges annotated with the salt bucket count of each endpoint."""
    edges_df = stored(
        _build_edges(follows_df)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    salted_df = edges_df
    for endpoint in ("source", "target"):
        hot_keys_df = find_hot_keys(edges_df, [endpoint], rows_per_slice).toDF(
            endpoint, f"{endpoint}_slices"
        )
        salted_df = salted_df.join(F.broadcast(hot_keys_df), endpoint, "left").fillna(
            {f"{endpoint}_slices": 1}
        )
    return stored(salted_df)


def _init_hub_scores(edges_df: DataFrame) -> DataFrame:
    """Initialize uniform hub scores, with the salt bucket count (`slices`) of each node's outgoing edges."""
    endpoints = F.expr("stack(2, source, source_slices, target, 1)").alias(
        "node", "slices"
    )
    nodes_df = checkpoint_df(
        edges_df.select(endpoints).groupBy("node").agg(F.max("slices").alias("slices"))
    )
    return nodes_df.withColumn("score", F.lit(1 / max(nodes_df.count(), 1)))


class _DirectedEdges:
    """Cached edges for one direction, partitioned by start node and salt to spread high-degree nodes across tasks."""

    def __init__(self, edges_df: DataFrame, start: str, end: str, partitions: int):
        links_df = edges_df.select(
            F.col(start).alias("node"),
            F.pmod(F.xxhash64(end), f"{start}_slices").cast("int").alias("slice"),
            F.col(end).alias("neighbour"),
            F.col(f"{end}_slices").alias("slices"),
            "weight",
        )
        self._partitions = partitions
        self._links = (
            self._by_slice(links_df).sortWithinPartitions("node", "slice").persist()
        )

    def _by_slice(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._partitions, "node", "slice")

    def pass_on(self, scores_df: DataFrame) -> DataFrame:
        """Propagate scores from start nodes to end nodes, returning one weighted contribution per edge."""
        replicated_df = scores_df.select(
            "node", explode_salts(F.col("slices")).alias("slice"), "score"
        )
        joined_df = self._links.join(
            self._by_slice(replicated_df).hint("merge"), ["node", "slice"]
        )
        return joined_df.selectExpr(
            "neighbour AS node", "slices", "score * weight AS score"
        )

    def release(self) -> None:
        """Unpersist the cached edges."""
        self._links.unpersist()


def _sum_per_node(df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in df.columns[2:]
    )
    return df.groupBy("node", "slices").agg(*sum_exprs)


def _update_hub_scores(
    contributions_df: DataFrame, hubs_df: DataFrame
) -> tuple[DataFrame, float]:
    """Return the new hub scores, normalized to sum to 1, and their L1 distance from the previous scores."""
    previous_df = hubs_df.withColumnRenamed("score", "previous")
    combined_df = checkpoint_df(
        _sum_per_node(union_all([contributions_df, previous_df]))
    )
    total = combined_df.agg(F.sum("score")).first()[0] or 1.0
    normalized_df = combined_df.withColumn("score", F.col("score") / total)
    delta = normalized_df.agg(F.expr("sum(abs(score - previous))")).first()[0] or 0.0
    return normalized_df.drop("previous"), delta

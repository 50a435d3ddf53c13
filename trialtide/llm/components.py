"""Connected components of an edge list, without loading a whole component into any task or the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialtide.llm.batches import rebatch_by_group
from trialtide.operators.joins import lookup_join
from trialtide.runtime import stored

EDGE_SCHEMA = "node bigint, root bigint"


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a minimal equivalent set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def connected_components(links: DataFrame, in_numpy: bool = True) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `links` is an edge list with two bigint columns. Each iteration merges the edges of every node and then applies
    pointer jumping, so the iteration count is logarithmic in the component diameter. With `in_numpy`, all edges
    that connect within a batch are also merged, which takes fewer iterations; otherwise only DataFrame operations run.
    """
    merge_edges = _merge_batches if in_numpy else _merge_per_node
    columns = links.columns
    oriented = links.select(
        F.greatest(*columns).alias("node"), F.least(*columns).alias("root")
    ).filter("node != root")
    links = stored(merge_edges(oriented.withColumn("changed", F.lit(True))))
    while not links.filter("changed").isEmpty():
        parents = links.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        shortcut_edges = lookup_join(
            links.drop("changed"), parents, ["root"], "left"
        ).select(
            "node",
            F.coalesce("onward", "root").alias("root"),
            F.isnotnull("onward").alias("changed"),
        )
        links = stored(merge_edges(shortcut_edges))
    return links.drop("changed")


def _merge_per_node(links: DataFrame) -> DataFrame:
    """Connect each node and its out-neighbours to the smallest of those neighbours."""
    links = stored(links)
    joined = lookup_join(
        links, links.groupBy("node").agg(F.min("root").alias("least")), ["node"]
    )
    relink = F.col("root") != F.col("least")
    merged = joined.select(
        F.when(relink, F.col("root")).otherwise(F.col("node")),
        "least",
        F.col("changed") | relink,
    )
    return (
        merged.toDF("node", "root", "changed")
        .groupBy("node", "root")
        .agg(F.max("changed").alias("changed"))
    )


def _merge_batches(links: DataFrame) -> DataFrame:
    """Reduce each batch to star edges. Partitioning by the larger endpoint avoids skew from hub nodes."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "node"):
            input_nodes = batch["node"].to_numpy()
            node, root = to_star_edges(input_nodes, batch["root"].to_numpy())
            changed = batch["changed"].true_count > 0 or not np.array_equal(
                node, input_nodes
            )
            yield pa.record_batch(
                {"node": node, "root": root, "changed": np.full(len(node), changed)}
            )

    return (
        links.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge_partition, f"{EDGE_SCHEMA}, changed boolean")
    )


def min_per_component(
    nodes: DataFrame, components: DataFrame, value_col: str
) -> DataFrame:
    """Return each node with the minimum of `value_col` in its component. `nodes` must have one row per `node`."""
    roots = components.select(F.col("root").alias("node"), "root").distinct()
    members = stored(nodes.join(components.unionByName(roots), "node"))
    min_by_root = members.groupBy("root").agg(F.min(value_col).alias("least"))
    min_by_node = lookup_join(members.select("node", "root"), min_by_root, ["root"])
    return nodes.join(min_by_node, "node", "left").select(
        "node", F.coalesce("least", value_col).alias(value_col)
    )

"""K-prototypes (Huang 1998): clustering on mixed numeric and categorical features.

The distance is squared Euclidean on numeric features plus a fixed cost per categorical mismatch. Encoding
categories as scaled one-hot vectors makes the whole distance squared Euclidean, so this runs k-means
with each centroid's categorical features set to the cluster mode.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialtide.domain import DEFAULT_SEED
from trialtide.learning.kmeans import RESTARTS, cluster_ids, fit_kmeans
from trialtide.learning.training_set import TrainingSet
from trialtide.operators.encoding import one_hot_encode
from trialtide.operators.frames import collect_vocabularies
from trialtide.runtime import create_local_df


@dataclass(frozen=True)
class PrototypeClusters:
    """Clustering result: `members` holds users with `cluster_id` and `distance`; `prototypes` has a row per cluster."""

    members: DataFrame
    prototypes: DataFrame


def fit_k_prototypes(
    users: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    k: int,
    mismatch_cost: float = 0.5,
    restarts: int = RESTARTS,
    seed: int = DEFAULT_SEED,
) -> PrototypeClusters:
    """Fit k-prototypes on a DataFrame without nulls. Ties for the mode go to the value that sorts first."""
    vocabularies = collect_vocabularies(users, categorical_cols)
    one_hot_scale = math.sqrt(mismatch_cost / 2)
    one_hot_cols = {
        n: flag * one_hot_scale
        for c in categorical_cols
        for n, flag in one_hot_encode(c, vocabularies[c]).items()
    }
    offsets = np.cumsum(
        [len(numeric_cols), *(len(vocabularies[name]) for name in categorical_cols)]
    )

    def get_mode_indices(centroids: np.ndarray) -> list[np.ndarray]:
        return [
            frequencies.argmax(axis=1)
            for frequencies in np.split(centroids, offsets[:-1], axis=1)[1:]
        ]

    def to_prototypes(means: np.ndarray) -> np.ndarray:
        prototypes = np.where(np.arange(offsets[-1]) < len(numeric_cols), means, 0.0)
        for offset, mode_indices in zip(offsets, get_mode_indices(means)):
            prototypes[np.arange(len(means)), offset + mode_indices] = one_hot_scale
        return prototypes

    encoded = users.withColumns(one_hot_cols)
    training_set = TrainingSet.of(encoded, [*numeric_cols, *one_hot_cols], scaling=None)
    clustering = fit_kmeans(training_set, [k], restarts, seed, centre_of=to_prototypes)[
        k
    ]

    centroids = clustering.centres
    mode_values = (
        [vocabularies[name][i] for i in mode_indices]
        for name, mode_indices in zip(categorical_cols, get_mode_indices(centroids))
    )
    rows = zip(
        range(len(centroids)), *centroids.T[: len(numeric_cols)].tolist(), *mode_values
    )
    fields = [
        "cluster_id int",
        *(f"{n} double" for n in numeric_cols),
        *(f"{c} string" for c in categorical_cols),
    ]
    prototypes = create_local_df(users.sparkSession, rows, ", ".join(fields))

    assigned = training_set.vectorize(encoded).withColumn(
        "cluster_id", cluster_ids([clustering.anchors])[0]
    )
    prototype_lookup = prototypes.select("cluster_id", F.struct("*").alias("own"))
    sq_distance = sum((F.col(name) - F.col("own")[name]) ** 2 for name in numeric_cols)
    mismatches = sum(
        (F.col(name) != F.col("own")[name]).cast("int") for name in categorical_cols
    )
    distance = (sq_distance + mismatch_cost * mismatches).alias("distance")
    # The lookup has only `k` rows, so it is safe to broadcast.
    members = assigned.join(F.broadcast(prototype_lookup), "cluster_id", "left")
    return PrototypeClusters(
        members.select(*users.columns, "cluster_id", distance), prototypes
    )

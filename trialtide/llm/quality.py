"""Quality classification using an additive model over document-level text features, trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.learning.arrays import as_lists
from trialtide.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from trialtide.llm.corpus import uniform_hash
from trialtide.llm.text_features import FEATURES, text_features

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
    seed: int = 0,
) -> AdditiveModel:
    """Fit a model predicting `labels.quality` (0 or 1) on a seeded sample of at most `max_rows` labelled documents.

    Features are extracted on executors, so texts never reach the driver. Labels with a null id or value are ignored,
    multiple labels per id are averaged, and documents are deduplicated. Without labels, every text scores 0.5.
    """
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    id_hash = uniform_hash(seed, "doc_id")
    # Downsample first so the input to the limit stays on the order of `max_rows`, regardless of the task count.
    sampled = (
        mean_labels.filter(id_hash < 2 * max_rows / max(1, mean_labels.count()))
        .orderBy(id_hash)
        .limit(max_rows)
    )

    features_udf = F.arrow_udf(
        lambda texts: as_lists(text_features(texts)), "array<double>"
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    examples = labelled.select(
        "doc_id", "label", features_udf("text").alias("features")
    ).distinct()
    table = examples.orderBy(id_hash, "features").limit(max_rows).toArrow()
    features = np.asarray(table["features"].combine_chunks().flatten()).reshape(
        -1, len(FEATURES)
    )
    return fit_additive_model(features, table["label"].to_numpy(), params)


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that `text` is high quality. Reads no other column and treats null as empty text."""
    return F.arrow_udf(
        lambda texts: pa.array(model.probability(text_features(texts))), "double"
    )("text")


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace `score` and `predicted` (1 if `score` >= `threshold`). Keeps duplicates and does not shuffle."""
    scored = docs.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring at least `threshold`, including duplicates, with all columns unchanged."""
    return docs.filter(quality_score(model) >= threshold)

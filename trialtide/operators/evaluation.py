"""Evaluate scores and binary predictions against the `success` label, overall or per segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.domain import LABEL
from trialtide.functions.numeric import flag, ratio_or_zero
from trialtide.operators.conversion import (
    compute_conversion_rate,
    compute_conversion_by_condition,
)
from trialtide.operators.joins import join_group_aggregates
from trialtide.operators.ordered import with_running_totals

PREDICTION = "prediction"
CUTOFF_PERCENTS = range(5, 101, 5)
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
SUMMARY_SCHEMA = """
    tp bigint, fp bigint, fn bigint, tn bigint, roc_auc double, precision_score double,
    recall_score double, f1_score double, accuracy double"""


def with_prediction(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Add `prediction`: 1 if the conversion probability exceeds 0.5, otherwise 0."""
    return scored_df.withColumn(PREDICTION, flag(F.col(score_col) > 0.5))


def compute_confusion_counts(
    predictions_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` for the `prediction` column, with conversion as the positive class."""
    predicted = F.col(PREDICTION) == 1
    actual = F.col(LABEL) == 1
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return predictions_df.groupBy(*by).agg(
        *(F.count_if(c).alias(n) for n, c in zip(CONFUSION_COLUMNS, conditions))
    )


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and accuracy to confusion counts. Undefined ratios default to 0."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return counts_df.withColumns(
        {
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        }
    )


def build_classification_report(
    predictions_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return counts and metrics per segment and class, treating each of the two classes as positive in turn."""
    class_counts = F.expr("stack(2, 0, tn, fn, fp, tp, 1, tp, fp, fn, tn)").alias(
        "class_label", *CONFUSION_COLUMNS
    )
    counts_df = compute_confusion_counts(predictions_df, by).select(*by, class_counts)
    return with_metrics(
        counts_df.withColumn("class_support", F.col("tp") + F.col("fn"))
    )


def _compute_roc_points(
    scored_df: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    score_counts_df = scored_df.groupBy(*by, score_col).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
        F.lit(1).alias("points"),
    )
    return with_running_totals(
        score_counts_df, [F.desc(score_col)], ["points", "positives", "negatives"], by
    )


def _trapezoidal_auc() -> Column:
    """Return an aggregate expression for the AUC of `_compute_roc_points` rows, using the trapezoidal rule."""
    trapezoid_area = F.col("negatives") * (
        F.col("positives_running") - F.col("positives") / 2
    )
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(trapezoid_area), pair_count).alias("roc_auc")


def roc_auc(scored_df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as 0.5. The AUC is null if either class is absent."""
    return (
        _compute_roc_points(scored_df, score_col, by)
        .groupBy(*by)
        .agg(_trapezoidal_auc())
    )


def compute_roc_curve(
    scored_df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score with its curve's `roc_auc`, without binning or downsampling."""
    points_df = _compute_roc_points(scored_df, score_col, by)
    curve_df = points_df.select(
        *by,
        F.col("points_running").alias("point_no"),
        score_col,
        F.col("positives_running").alias("tp"),
        F.col("negatives_running").alias("fp"),
        F.try_divide("positives_running", "positives_total").alias("tpr"),
        F.try_divide("negatives_running", "negatives_total").alias("fpr"),
    )
    return join_group_aggregates(
        curve_df, points_df.groupBy(*by).agg(_trapezoidal_auc()), by
    )


def sweep_cutoffs(
    scored_df: DataFrame,
    score_col: str,
    by: Sequence[str] = (),
    percents: Sequence[int] = CUTOFF_PERCENTS,
) -> DataFrame:
    """Compute counts and metrics per cutoff, predicting conversion for scores of at least `cutoff_pct` percent."""
    conditions = {percent: f"{score_col} >= {percent / 100}D" for percent in percents}
    tp = F.col("conversions")
    positives = F.col("all_conversions")
    fp = F.col("trials") - tp
    negatives = F.col("all_trials") - positives
    counts_df = compute_conversion_by_condition(
        scored_df, conditions, "cutoff_pct", by
    ).select(
        *by,
        "cutoff_pct",
        tp.alias("tp"),
        fp.alias("fp"),
        (positives - tp).alias("fn"),
        (negatives - fp).alias("tn"),
        (
            (F.try_divide(tp, positives) + F.try_divide(negatives - fp, negatives)) / 2
        ).alias("hard_auc"),
    )
    metric_cols = (
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        "hard_auc",
    )
    return with_metrics(counts_df).select(
        *by, "cutoff_pct", *CONFUSION_COLUMNS, *metric_cols
    )


def compute_calibration(
    scored_df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the observed conversion rate by predicted probability, rounded to the nearest percent."""
    score_pct = F.rint(F.col(score_col) * 100).cast("int").alias("score_pct")
    return compute_conversion_rate(scored_df, [*by, score_pct]).select(
        *by,
        "score_pct",
        F.col("trials").alias("trial_count"),
        F.col("conversions").alias("trial_success"),
        F.col("conversion_rate").alias("yes_share"),
        ((F.col("trials") - F.col("conversions")) / F.col("trials")).alias("no_share"),
    )


def summarize_model(
    scored_df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per segment with confusion counts, classification metrics and the exact ROC AUC."""
    points_df = _compute_roc_points(scored_df, score_col, by)
    predicted = F.col(score_col) > 0.5
    cells = (
        (predicted, "positives"),
        (predicted, "negatives"),
        (~predicted, "positives"),
        (~predicted, "negatives"),
    )
    count_exprs = (
        F.zeroifnull(F.sum(F.when(condition, F.col(column)))).alias(name)
        for name, (condition, column) in zip(CONFUSION_COLUMNS, cells)
    )
    return with_metrics(points_df.groupBy(*by).agg(*count_exprs, _trapezoidal_auc()))

import random

import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_pandas, rank_auc, read_export, rows
from trialtide.operators import decisions, evaluation
from trialtide.plans.outreach import export_outreach_list
from trialtide.runtime import create_local_df


def scored(spark, records):
    return create_local_df(spark, records, "segment string, success int, score double")


# Confusion counts (tn, fp, fn, tp) with their known accuracy and per-class F1, recall and precision.
@pytest.mark.parametrize(
    ("counts", "accuracy", "f1", "recall", "precision"),
    [
        ((6331, 0, 3713, 0), 0.6303, (0.7733, 0), (1, 0), (0.6303, 0)),
        (
            (27419, 1879, 7971, 914),
            0.7420,
            (0.8477, 0.1565),
            (0.9359, 0.1029),
            (0.7748, 0.3272),
        ),
        (
            (6316, 15, 3706, 7),
            0.6295,
            (0.7725, 0.0037),
            (0.9976, 0.0019),
            (0.6302, 0.3182),
        ),
        (
            (29292, 6, 8884, 1),
            0.7672,
            (0.8682, 0.0002),
            (0.9998, 0.0001),
            (0.7673, 0.1429),
        ),
    ],
)
def test_classification_report_on_known_confusion_counts(
    spark, counts, accuracy, f1, recall, precision
):
    confusion_df = create_local_df(
        spark,
        zip((0, 0, 1, 1), (0, 1, 0, 1), counts),
        "success int, prediction int, n int",
    )
    predictions_df = confusion_df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("n")))
    )
    report = to_sorted_pandas(
        evaluation.build_classification_report(predictions_df), "class_label"
    )
    expected = {
        "accuracy": (accuracy,) * 2,
        "f1_score": f1,
        "recall_score": recall,
        "precision_score": precision,
    }
    for metric, values in expected.items():
        assert tuple(report[metric]) == pytest.approx(values, abs=6e-5)


def test_roc_auc_counts_ties_as_half_and_requires_both_classes(cluster_like):
    rng = random.Random(1)
    records = [
        (None, label, rng.randint(0, 30 + 10 * label) / 40)
        for label in rng.choices([0, 1], k=400)
    ]
    roc_df = evaluation.compute_roc_curve(
        scored(cluster_like, [*records, ("one class", 1, 0.3)]), "score", ["segment"]
    )
    points = to_sorted_pandas(roc_df, "point_no")
    both_classes = points[points["segment"].isna()]
    single_class = points[points["segment"].notna()]
    _, labels, scores = zip(*records)
    assert both_classes["score"].tolist() == sorted(set(scores), reverse=True)
    assert both_classes["roc_auc"].tolist() == pytest.approx(
        [rank_auc(labels, scores)] * len(both_classes)
    )
    assert both_classes.iloc[-1][["tpr", "fpr"]].tolist() == [1, 1]
    assert single_class[["fpr", "roc_auc"]].isna().all().all() and single_class[
        "tpr"
    ].tolist() == [1]


def test_summary_predicts_conversion_only_above_one_half(spark):
    scored_df = scored(
        spark, [("a", 1, 0.9), ("a", 1, 0.5), ("a", 0, 0.5), ("a", 0, 0.1)]
    )
    summary = evaluation.summarize_model(scored_df, "score").first()
    assert (summary.tp, summary.fp, summary.fn, summary.tn) == (1, 0, 1, 2)
    assert (summary.roc_auc, summary.accuracy) == (0.875, 0.75)


def test_score_equal_to_cutoff_predicts_conversion(spark):
    sweep_df = evaluation.sweep_cutoffs(
        scored(spark, [("a", 1, 0.15), ("a", 0, 0.6)]), "score"
    )
    counts = to_sorted_pandas(sweep_df, "cutoff_pct")[["tp", "fp"]]
    assert counts.loc[[15, 20, 60, 65]].values.tolist() == [
        [1, 1],
        [0, 1],
        [0, 1],
        [0, 0],
    ]


def test_calibration_rounds_percentages_half_to_even(spark):
    scored_df = scored(spark, [("a", 1, 0.625), ("a", 0, 0.62), ("a", 0, 0.375)])
    assert rows(evaluation.compute_calibration(scored_df, "score")) == [
        (38, 1, 0, 0.0, 1.0),
        (62, 2, 1, 0.5, 0.5),
    ]


def test_churn_prediction_uses_unrounded_probability(spark):
    schema = (
        "user_uid bigint, `channel=A%2EB` int, `channel=Other` int, churn_prob double"
    )
    report_df = decisions.build_churn_report(
        create_local_df(spark, [(1, 1, 0, 0.649), (2, 0, 0, 0.65)], schema)
    )
    assert rows(report_df) == [(1, "A.B", 0.65, "Convert"), (2, None, 0.65, "Churn")]


def test_outreach_list_supports_custom_score_column_and_bounds(spark, tmp_path):
    users = [
        (1, 0, 0.19, 10.0),
        (2, 0, 0.2, 20.0),
        (3, 0, 0.49, 40.0),
        (4, 0, 0.5, 5.0),
        (5, 1, 0.9, 7.0),
    ]
    users_df = create_local_df(
        spark, users, "user_uid bigint, cancelled int, p double, watch_seconds double"
    )
    export_outreach_list(users_df, str(tmp_path), score="p", bounds=(0.2, 0.5))
    exported = read_export(tmp_path / "outreach.csv").sort_values("user_uid")
    assert exported["tier"].tolist() == [
        "Low",
        "Medium",
        "Medium",
        "High",
        "Immediate Cancel",
    ]
    assert exported["segment_mean_seconds"].tolist() == [10, 30, 30, 5, 7]
    with pytest.raises(ValueError, match="ascending"):
        decisions.assign_tiers(users_df, "p", bounds=(0.6, 0.25))

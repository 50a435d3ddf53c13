"""Convert predicted probabilities into a churn report and outreach segments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialtide.domain import CHANNEL, TRIAL_LENGTH, USER
from trialtide.functions.names import columns_by_value, display_name
from trialtide.functions.numeric import argmax_label, round_half_even
from trialtide.operators.watch import EDGE_WATCH_COLUMNS

# Minimum churn probability for a user to be labelled "Churn".
CHURN_THRESHOLD = 0.65
# Minimum conversion probabilities for the Medium and High tiers.
TIER_BOUNDS = (0.25, 0.6)
# Outreach segment for each tier. P1 is the first payment.
OUTREACH_SEGMENTS = {
    "Immediate Cancel": "No Usage",
    "Low": "Low Probability P1: Dormant",
    "Medium": "Medium Probability P1",
    "High": "High Probability P1: 60 Min Usage",
}


def build_churn_report(
    scored_df: DataFrame, threshold: float = CHURN_THRESHOLD
) -> DataFrame:
    """Build a report with one Churn/Convert prediction per user from a scoring run.

    The channel is decoded from its one-hot columns. Run time and watch columns are included if
    present. The threshold is applied before the probability is rounded to two decimals.
    """
    probability = F.col("churn_prob")
    return scored_df.select(
        *(
            name
            for name in (USER, "run_time", TRIAL_LENGTH)
            if name in scored_df.columns
        ),
        argmax_label(columns_by_value("channel", scored_df.columns)).alias(CHANNEL),
        *(name for name in EDGE_WATCH_COLUMNS if name in scored_df.columns),
        round_half_even(probability).alias("churn_prob"),
        F.when(probability < threshold, "Convert")
        .otherwise("Churn")
        .alias("predicted"),
    )


def with_display_titles(report_df: DataFrame) -> DataFrame:
    """Rename all columns to their human-readable display names."""
    return report_df.toDF(*map(display_name, report_df.columns))


def assign_tiers(
    scored_df: DataFrame,
    score_col: str = "convert_prob",
    bounds: tuple[float, float] = TIER_BOUNDS,
    segments: Mapping[str, str] = OUTREACH_SEGMENTS,
) -> DataFrame:
    """Add `tier` and `outreach_segment`. The `cancelled` flag takes precedence over the score."""
    medium_threshold, high_threshold = bounds
    if medium_threshold > high_threshold:
        raise ValueError(f"tier bounds must be in ascending order, not {bounds}")
    tier = (
        F.when(F.col("cancelled") == 1, "Immediate Cancel")
        .when(F.col(score_col) < medium_threshold, "Low")
        .when(F.col(score_col) < high_threshold, "Medium")
        .when(F.col(score_col) >= high_threshold, "High")
    )
    segment_by_tier = F.map_from_arrays(
        F.lit(list(segments)), F.lit(list(segments.values()))
    )
    return scored_df.withColumns(
        {"tier": tier, "outreach_segment": segment_by_tier[tier]}
    )

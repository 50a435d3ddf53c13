"""Time-series jobs for signups, visits and conversion."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import LABEL
from trialtide.operators import timeseries
from trialtide.plans.inputs import load_cohort
from trialtide.runtime import checkpoint_df
from trialtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rolling_conversion_bands(
    spark: SparkSession, data_dir: str, days: int = 5
) -> DataFrame:
    """Compute the rolling conversion rate by signup date, with standard deviation bands."""
    cohort = load_cohort(Warehouse(spark, data_dir))
    rates = timeseries.rolling_rate(cohort, "create_time", LABEL, "signup_date", days)
    rates_with_bands = timeseries.with_bands(rates, "rolling_rate", "rolling_std")
    return rates_with_bands.withColumnRenamed("events", "signups")


def rolling_signup_volume(
    spark: SparkSession, data_dir: str, days: int = 5
) -> DataFrame:
    """Count daily trial signups, with a moving average and standard deviation bands."""
    cohort = load_cohort(Warehouse(spark, data_dir))
    daily = timeseries.resample_daily(
        cohort, "create_time", "signup_date", {"signups": F.count("*")}
    )
    window = timeseries.trailing_window("signup_date", days)
    smoothed = daily.withColumns(
        {
            "volume_mean": timeseries.moving_mean("signups", window, days),
            "volume_std": timeseries.moving_stddev("signups", window, days),
        }
    )
    return timeseries.with_bands(smoothed, "volume_mean", "volume_std")


def rolling_visit_signup_rate(
    spark: SparkSession, data_dir: str, days: int = 4
) -> DataFrame:
    """Compute the daily visit-to-signup rate and its moving average."""
    visits = Warehouse(spark, data_dir)["visits"]
    count_aggs = timeseries.visit_counts()
    rate_aggs = {"signup_rate": timeseries.signup_rate()}
    daily = timeseries.resample_daily(
        visits, "visit_date", "visit_day", count_aggs, rate_aggs
    )
    window = timeseries.trailing_window("visit_day", days)
    return daily.withColumn(
        "moving_rate", timeseries.moving_mean("signup_rate", window, days)
    )


def rolling_signups_by_platform(
    spark: SparkSession, data_dir: str, days: int = 5
) -> DataFrame:
    """Count daily signups per platform, with a moving average over the dates that platform had visits."""
    visits = Warehouse(spark, data_dir)["visits"]
    daily = (
        visits.filter(F.isnotnull("visit_date") & F.isnotnull("platform"))
        .groupBy("platform", F.col("visit_date").cast("date").alias("visit_day"))
        .agg(F.count_if("has_signup").alias("signups"))
    )
    window = timeseries.trailing_window("visit_day", days, by=["platform"])
    return daily.withColumn(
        "moving_signups", timeseries.moving_mean("signups", window, days)
    )


def conversion_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the daily conversion rate into trend, weekly seasonality and residual.

    Logs a warning for dates with no signups, since they make the trend null on surrounding dates.
    """
    cohort = load_cohort(Warehouse(spark, data_dir))
    rate_aggs = {"observed": F.avg(LABEL)}
    daily = checkpoint_df(
        timeseries.resample_daily(cohort, "create_time", "signup_date", {}, rate_aggs)
    )
    if gaps := daily.filter(F.isnull("observed")).collect():
        log.warning(
            "no signups on %s", ", ".join(sorted(str(gap.signup_date) for gap in gaps))
        )
    return timeseries.decompose_weekly(daily, "signup_date", "observed")

"""Daily resampling, rolling statistics and weekly seasonal decomposition.

Events are aggregated to one row per date before any window function runs, so partition size is
bounded by the date range. Only `rolling_rate` needs event-level data; it uses running totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trialtide.functions.numeric import sum_or_zero
from trialtide.operators.ordered import with_running_totals


def resample_daily(
    events: DataFrame,
    time_col: str,
    date_col: str,
    counts: Mapping[str, Column],
    measures: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events by date, filling in missing dates between each series' first and last date.

    On dates with no events, the aggregates in `counts` are 0 and those in `measures` are null.
    """
    aggregates = {**counts, **(measures or {})}
    daily = (
        events.filter(F.isnotnull(time_col))
        .groupBy(*by, F.col(time_col).cast("date").alias("_date"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    next_date = F.lead("_date").over(Window.partitionBy(*by).orderBy("_date"))
    date_ranges = daily.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), "_date")
    )
    dates = date_ranges.withColumn(
        "_gap", F.explode(F.sequence(F.lit(0), F.datediff("_until", "_date")))
    )
    values = (
        F.when(F.col("_gap") == 0, F.col(name)).alias(name) for name in aggregates
    )
    filled = dates.select(*by, F.date_add("_date", "_gap").alias(date_col), *values)
    return filled.withColumns({name: F.zeroifnull(name) for name in counts})


def trailing_window(date_col: str, size: int, by: Sequence[str] = ()) -> WindowSpec:
    """Return a date-ordered window over the current row and the preceding `size` - 1 rows."""
    return (
        Window.partitionBy(*by)
        .orderBy(date_col)
        .rowsBetween(1 - size, Window.currentRow)
    )


def moving_mean(value_col: str, window: WindowSpec, size: int) -> Column:
    """Return the mean over `window`, or null unless it has exactly `size` non-null values."""
    return F.when(
        F.count(value_col).over(window) == size, F.avg(value_col).over(window)
    )


def moving_stddev(value_col: str, window: WindowSpec, size: int) -> Column:
    """Return the population standard deviation over `window`, or null unless it has `size` non-null values."""
    return F.when(
        F.count(value_col).over(window) == size, F.stddev_pop(value_col).over(window)
    )


def with_bands(series: DataFrame, centre_col: str, stddev_col: str) -> DataFrame:
    """Add `band_low` and `band_high` at one standard deviation from the centre, without clipping."""
    centre = F.col(centre_col)
    stddev = F.col(stddev_col)
    return series.withColumns(
        {"band_low": centre - stddev, "band_high": centre + stddev}
    )


def rolling_rate(
    events: DataFrame, time_col: str, outcome_col: str, date_col: str, window_days: int
) -> DataFrame:
    """Compute a binary outcome's rolling mean and standard deviation at each event, then average by date.

    An event enters the window at its timestamp and exits `window_days` later, so the window aggregates
    are running totals of entries and exits. Events with the same timestamp are in each other's windows.
    """
    signed_events = events.filter(F.isnotnull(time_col)).withColumn(
        "sign", F.explode(F.lit([1, -1]))
    )
    is_entry = F.col("sign") == 1
    change_time = F.when(is_entry, F.col(time_col)).otherwise(
        F.col(time_col) + F.make_dt_interval(F.lit(window_days))
    )
    deltas = signed_events.groupBy(change_time.alias("moment")).agg(
        F.count_if(is_entry).alias("entries"),
        F.sum("sign").alias("size"),
        F.sum(F.col("sign") * F.col(outcome_col)).alias("hits"),
    )
    window_totals = with_running_totals(deltas, ["moment"], ["size", "hits"]).filter(
        F.col("entries") > 0
    )

    def event_weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("entries")) / F.sum("entries")

    rate = F.col("hits_running") / F.col("size_running")
    measures = {
        "rolling_rate": event_weighted_mean(rate),
        "rolling_std": event_weighted_mean(F.sqrt(rate * (1 - rate))),
    }
    return resample_daily(
        window_totals, "moment", date_col, {"events": sum_or_zero("entries")}, measures
    )


def decompose_weekly(
    series: DataFrame, date_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Decompose a daily series into `trend`, `seasonal` and `residual`. Requires a row for every date.

    The trend is a centred seven-day moving average. The seasonal component is the mean detrended value
    per weekday, centred on 0. Missing values are not imputed; the affected components are null.
    """
    trend_window = Window.partitionBy(*by).orderBy(date_col).rowsBetween(-3, 3)
    weekday_window = Window.partitionBy(*by, F.dayofweek(date_col))
    series_window = Window.partitionBy(*by)
    detrended = F.col(value_col) - F.col("trend")
    effects = series.withColumn(
        "trend", moving_mean(value_col, trend_window, 7)
    ).withColumns(
        {
            "_effect": F.avg(detrended).over(weekday_window),
            "_in_first_week": F.datediff(date_col, F.min(date_col).over(series_window))
            < 7,
        }
    )
    # Centre using only the first week, which contains each weekday's effect exactly once.
    effects = effects.withColumn(
        "_once", F.when(F.col("_in_first_week"), F.col("_effect"))
    )
    return (
        effects.withColumn(
            "seasonal", F.col("_effect") - moving_mean("_once", series_window, 7)
        )
        .withColumn("residual", detrended - F.col("seasonal"))
        .drop("_effect", "_in_first_week", "_once")
    )


def visit_counts() -> dict[str, Column]:
    """Return aggregate expressions that count all site visits and those with a signup."""
    return {"visit_count": F.count("*"), "signups": F.count_if("has_signup")}


def signup_rate() -> Column:
    """Return an aggregate expression for the signup rate of site visits, ignoring null outcomes."""
    return F.avg(F.col("has_signup").cast("int"))

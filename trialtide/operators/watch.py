"""Watch time aggregations by user and trial day.

Reports use calendar days, with the signup date as day 1. Production features use elapsed days:
complete 24-hour periods since signup, excluding day 0 (the first 24 hours).
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.domain import DAY_COLUMNS, TRIAL_DAYS, USER
from trialtide.functions.dates import calendar_day, elapsed_days
from trialtide.functions.numeric import sum_or_zero
from trialtide.operators.frames import to_long
from trialtide.operators.joins import lookup_join

LAST_ELAPSED_DAY = 30
# Calendar-day span that covers any trial in full, for `aggregate_watch_by_span`.
WHOLE_TRIAL = {"total_watch": (TRIAL_DAYS[0], TRIAL_DAYS[-1])}

# SQL expressions for a trial's first three days and, relative to `last_day`, its last three ("m" for minus).
_EDGE_DAYS = {
    "1": "1",
    "2": "2",
    "3": "3",
    "m3": "last_day - 2",
    "m2": "last_day - 1",
    "m1": "last_day",
}
EDGE_WATCH_COLUMNS = tuple(f"watch_day_{day}" for day in _EDGE_DAYS)
EDGE_LENGTH_COLUMNS = tuple(f"length_day_{day}" for day in _EDGE_DAYS)


def _sum_where(measure: str, condition: str, alias: str) -> Column:
    return F.expr(
        f"coalesce(sum(CASE WHEN {condition} THEN {measure} END), 0D) AS {alias}"
    )


def aggregate_watch_by_calendar_day(
    cohort: DataFrame,
    views: DataFrame,
    keep: Sequence[str] = (),
    viewers_only: bool = True,
) -> DataFrame:
    """Compute `view_count` and `watch_seconds` per user and calendar `trial_day` before the trial end date.

    Views are pre-aggregated by user and date, so even a heavily skewed user ID contributes one row per
    date to the join. If `viewers_only` is false, users with no views get one row with null day and metrics.
    """
    daily_views = views.groupBy(
        "uid", F.col("view_date").cast("date").alias("view_day")
    ).agg(
        F.count("*").alias("view_count"),
        sum_or_zero("seconds_watched").alias("watch_seconds"),
    )
    trial_day = calendar_day("view_day", "create_time")
    join_condition = (
        (F.col(USER) == F.col("uid"))
        & trial_day.between(TRIAL_DAYS[0], TRIAL_DAYS[-1])
        & (F.col("view_day") < F.col("original_trial_end").cast("date"))
    )
    joined = cohort.join(
        daily_views, join_condition, "inner" if viewers_only else "left"
    )
    return joined.select(
        USER, *keep, trial_day.alias("trial_day"), "view_count", "watch_seconds"
    )


def aggregate_watch_by_span(
    cohort: DataFrame,
    views: DataFrame,
    spans: Mapping[str, tuple[int, int]],
    keep: Sequence[str] = (),
    viewers_only: bool = False,
) -> DataFrame:
    """Return one row per user with the cohort's `keep` columns and the seconds watched in each span.

    `spans` maps output column names to inclusive (first, last) calendar days. Spans with no views are 0.
    """
    sums = [
        _sum_where(
            "watch_seconds", f"trial_day >= {first} AND trial_day <= {last}", name
        )
        for name, (first, last) in spans.items()
    ]
    return (
        aggregate_watch_by_calendar_day(cohort, views, keep, viewers_only)
        .groupBy(USER, *keep)
        .agg(*sums)
    )


def single_day_spans() -> dict[str, tuple[int, int]]:
    """Return the single-day spans `day_1` to `day_31`."""
    return {name: (day, day) for name, day in zip(DAY_COLUMNS, TRIAL_DAYS)}


def cumulative_day_spans(horizons: Iterable[int]) -> dict[str, tuple[int, int]]:
    """Return a `through_<n>` span from day 1 to each horizon."""
    return {f"through_{horizon}": (1, horizon) for horizon in horizons}


def compute_total_watch(
    cohort: DataFrame, views: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per user with `total_watch`, the seconds watched over the whole trial."""
    return aggregate_watch_by_span(cohort, views, WHOLE_TRIAL, keep)


def watch_matrix(
    cohort: DataFrame,
    views: DataFrame,
    keep: Sequence[str] = (),
    viewers_only: bool = False,
) -> DataFrame:
    """Return one row per user with daily seconds watched in columns `day_1` to `day_31`."""
    return aggregate_watch_by_span(
        cohort, views, single_day_spans(), keep, viewers_only
    )


def aggregate_watch_by_horizon(
    cohort: DataFrame,
    views: DataFrame,
    horizons: Sequence[int],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per user and `horizon_days` with the `cumulative_seconds` watched through that day."""
    spans = cumulative_day_spans(horizons)
    wide = aggregate_watch_by_span(cohort, views, spans, keep)
    horizon_cols = dict(zip(horizons, spans))
    return to_long(
        wide, [USER, *keep], horizon_cols, "horizon_days", "cumulative_seconds"
    )


def compute_cumulative_watch(cohort: DataFrame, views: DataFrame) -> DataFrame:
    """Compute daily and cumulative watch time per user and calendar day."""
    cumulative_spans = cumulative_day_spans(TRIAL_DAYS)
    wide = aggregate_watch_by_span(cohort, views, single_day_spans() | cumulative_spans)
    day_structs = F.arrays_zip(
        F.lit(list(TRIAL_DAYS)), F.array(*DAY_COLUMNS), F.array(*cumulative_spans)
    )
    return wide.select(
        USER,
        F.inline(day_structs).alias("trial_day", "watch_seconds", "cumulative_seconds"),
    )


def with_elapsed_day(views: DataFrame, trials: DataFrame) -> DataFrame:
    """Join views to their user's trial and add the elapsed `trial_day`, null outside days 1 to 30.

    Elapsed-day boundaries depend on the signup time, so views cannot be pre-aggregated before this join.
    """
    joined = lookup_join(views, trials.withColumnRenamed(USER, "uid"), ["uid"])
    day = F.col("trial_day")
    return (
        joined.withColumnRenamed("uid", USER)
        .withColumn("trial_day", elapsed_days("view_date", "create_time"))
        .withColumn("trial_day", F.when(day.between(1, LAST_ELAPSED_DAY), day))
    )


def _filter_views_by_elapsed_day(trials: DataFrame, views: DataFrame) -> DataFrame:
    projected_views = views.select(
        "uid", "view_date", "seconds_watched", "video_duration"
    )
    return with_elapsed_day(projected_views, trials).filter(F.isnotnull("trial_day"))


def aggregate_watch_by_elapsed_day(cohort: DataFrame, views: DataFrame) -> DataFrame:
    """Sum seconds watched and video duration per user and elapsed day, for days 1 to 30."""
    trial_views = _filter_views_by_elapsed_day(
        cohort.select(USER, "create_time"), views
    )
    return trial_views.groupBy(USER, "trial_day").agg(
        sum_or_zero("seconds_watched").alias("watch_seconds"),
        sum_or_zero("video_duration").alias("video_seconds"),
    )


def edge_day_sums() -> list[Column]:
    """Return aggregate expressions for `with_elapsed_day` output that has a `last_day` column.

    They compute both `aggregate_watch_by_elapsed_day` measures for each of the first and last three
    days, which makes trials of different lengths comparable.
    """
    measures = {
        "seconds_watched": EDGE_WATCH_COLUMNS,
        "video_duration": EDGE_LENGTH_COLUMNS,
    }
    return [
        _sum_where(measure, f"trial_day = {day}", name)
        for measure, names in measures.items()
        for name, day in zip(names, _EDGE_DAYS.values())
    ]


def aggregate_edge_day_watch(
    cohort: DataFrame, views: DataFrame, last_day: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute `edge_day_sums` for each user with at least one view on elapsed days 1 to 30."""
    trials = cohort.select(USER, "create_time", *keep, last_day.alias("last_day"))
    return (
        _filter_views_by_elapsed_day(trials, views)
        .groupBy(USER, *keep)
        .agg(*edge_day_sums())
    )


def with_edge_means(df: DataFrame) -> DataFrame:
    """Add the mean watch time for the first three and the last three days, including zeros."""
    source_cols = {
        "mean_first_3_days": EDGE_WATCH_COLUMNS[:3],
        "mean_last_3_days": EDGE_WATCH_COLUMNS[3:],
    }
    return df.withColumns(
        {name: sum(map(F.col, day_cols)) / 3 for name, day_cols in source_cols.items()}
    )

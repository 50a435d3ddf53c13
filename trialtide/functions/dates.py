"""Trial day numbering by calendar date or elapsed time. Neither depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def calendar_day(timestamp_col: str, start_col: str) -> Column:
    """Return the calendar day number of `timestamp_col`, counting the date of `start_col` as day 1."""
    return F.datediff(timestamp_col, start_col) + 1


def elapsed_days(timestamp_col: str, start_col: str) -> Column:
    """Count 24-hour periods from `start_col` to `timestamp_col`, floored: an hour before the start is -1."""
    seconds = F.to_unix_timestamp(timestamp_col) - F.to_unix_timestamp(start_col)
    days = F.floor((seconds + 1) / SECONDS_PER_DAY).cast("int")
    # Epoch seconds are much cheaper than interval arithmetic, which is only needed near a 24-hour boundary.
    is_near_boundary = F.pmod(seconds + 1, SECONDS_PER_DAY) <= 2
    is_overcounted = is_near_boundary & (
        F.col(start_col) + F.make_dt_interval(days) > F.col(timestamp_col)
    )
    return days - is_overcounted.cast("int")


def start_of_day(timestamp_col: str) -> Column:
    """Truncate `timestamp_col` to midnight."""
    return F.col(timestamp_col).cast("date").cast("timestamp_ntz")

"""Watch-time buckets shared by reports and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each bucket label to its lower bound in minutes. Zero watch time has its own bucket.
WATCH_BUCKETS = {
    "0": 0,
    "0-1": 0,
    "1-5": 1,
    "5-15": 5,
    "15-30": 15,
    "30-60": 30,
    "60-120": 60,
    "120+": 120,
}


def bucket_index(seconds_col: str) -> Column:
    """Return the `WATCH_BUCKETS` index for a watch time. Lower bounds are inclusive."""
    watch_seconds = F.col(seconds_col)
    index = F.when(watch_seconds == 0, 0)
    upper_bounds = list(WATCH_BUCKETS.values())[2:]
    for i, minutes in enumerate(upper_bounds, start=1):
        index = index.when(watch_seconds < minutes * 60, i)
    return index.when(watch_seconds.isNotNull(), len(WATCH_BUCKETS) - 1)


def bucket_label(index: Column | str) -> Column:
    """Return the label of the bucket at `index`."""
    return F.get(F.lit(list(WATCH_BUCKETS)), index)


def bucket_lower_bound(index: Column | str) -> Column:
    """Return the lower bound, in minutes, of the bucket at `index`."""
    return F.get(F.lit(list(WATCH_BUCKETS.values())), index)


def bucket_flags(seconds_col: str, prefix: str = "minutes") -> dict[str, Column]:
    """One-hot encode the watch-time bucket as 0/1 columns, from `minutes_0` to `minutes_120_up`."""
    index = bucket_index(seconds_col)
    suffixes = (label.replace("-", "_").replace("+", "_up") for label in WATCH_BUCKETS)
    return {
        f"{prefix}_{suffix}": (index == i).cast("int")
        for i, suffix in enumerate(suffixes)
    }

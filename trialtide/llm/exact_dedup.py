"""Sort-based exact deduplication using only DataFrame operations.

The normalised bytes are range-partitioned on sampled bounds, Spark's external sort makes duplicates adjacent, and
each row is compared in full with the previous one. Equality never relies on a hash. The texts are shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialtide.llm.corpus import (
    get_shuffle_partitions,
    normalize_whitespace,
    text_or_empty,
)
from trialtide.llm.expressions import constant_array
from trialtide.llm.ranges import range_partition_id, sample_range_bounds
from trialtide.runtime import stored

SPLITTER_BYTES = 16
DIGEST_DIGITS = 16


def find_exact_duplicates(
    docs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they are identical after collapsing whitespace; null and empty texts form one group.
    Exactly one row per group is `kept`, even among identical rows: one with the smallest id, with nulls last.
    `keep_id` is that row's id. A large group is spread over multiple range partitions. `num_partitions` defaults
    to the number of shuffle partitions.
    """
    runs = stored(
        _assign_duplicate_runs(
            _assign_ranges(docs, num_partitions or get_shuffle_partitions(docs))
        )
    )
    first_run = F.coalesce("group_first", "run")
    # The lookup holds only runs at a range boundary, two per partition, so it is small enough to broadcast.
    return runs.join(F.broadcast(_merge_boundary_runs(runs)), ["run"], "left").select(
        "doc_id",
        first_run["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("opens_run") & (first_run == F.col("run"))).alias("kept"),
        "text_sha256",
    )


def _place(content: Column, digest: Column) -> Column:
    """Build a bounded-length range partitioning key from a text's leading bytes and a digest of the full text."""
    return F.concat_ws(
        " ",
        F.hex(F.substring(content, 1, SPLITTER_BYTES)),
        F.substring(digest, 1, DIGEST_DIGITS),
    )


def _salted_sort_key(sort_key: Column) -> Column:
    """Salt the key so that range bounds can split a group that is too large for one partition."""
    return F.concat(sort_key, F.hex(F.xxhash64("doc_id", F.spark_partition_id())))


def _assign_ranges(docs: DataFrame, num_partitions: int) -> DataFrame:
    """Partition the normalised `content` by `range`. Rows flagged `at_edge` may have duplicates in other ranges."""
    content = normalize_whitespace(text_or_empty()).cast("binary")
    bounds = sample_range_bounds(
        docs, _salted_sort_key(_place(content, F.sha2(content, 256))), num_partitions
    )

    rows = docs.select("doc_id", content.alias("content")).withColumn(
        "text_sha256", F.sha2("content", 256)
    )
    rows = rows.withColumn("place", _place(F.col("content"), F.col("text_sha256")))
    rows = rows.withColumn("key", _salted_sort_key(F.col("place")))
    rows = rows.withColumn("range", range_partition_id(F.col("key"), bounds, "string"))
    lower_bound, upper_bound = (
        F.get(constant_array(bounds, "string"), F.col("range") + offset)
        for offset in (-1, 0)
    )
    at_boundary = lower_bound.startswith(F.col("place")) | upper_bound.startswith(
        F.col("place")
    )
    rows = rows.select(
        "range", "content", "doc_id", "text_sha256", at_boundary.alias("at_edge")
    )
    return rows.repartitionById(len(bounds) + 1, "range")


def _assign_duplicate_runs(rows: DataFrame) -> DataFrame:
    """Sort each range and assign each row to a `run` of consecutive duplicates. Runs order by their smallest id."""
    sort_window = Window.partitionBy("range").orderBy(
        "content", F.asc_nulls_last("doc_id")
    )
    running_window = sort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = rows.select(
        "*",
        (~F.col("content").eqNullSafe(F.lag("content").over(sort_window))).alias(
            "opens_run"
        ),
        F.row_number().over(sort_window).alias("row_no"),
    )
    run_start = F.when(
        F.col("opens_run"),
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "range", "row_no"),
    )
    with_runs = flagged.select(
        "range",
        "doc_id",
        "text_sha256",
        "opens_run",
        F.last(run_start, ignorenulls=True).over(running_window).alias("run"),
        F.when(F.col("opens_run") & F.col("at_edge"), F.col("content")).alias(
            "edge_content"
        ),
    )
    return with_runs.withColumn(
        "run_size", F.count("*").over(Window.partitionBy("range", "run"))
    ).drop("range")


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """For each run at a range boundary, return the first run and total size of all runs with identical content."""
    content_window = Window.partitionBy("edge_content")
    return runs.filter(F.isnotnull("edge_content")).select(
        "run",
        F.min("run").over(content_window).alias("group_first"),
        F.sum("run_size").over(content_window).alias("group_size"),
    )

"""Hadoop FileSystem helpers for directory listings, completion markers and small text files."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_SUCCESS"
HIDDEN_COPY_PREFIX = "copy-of-"
_BLANKS = "".join(map(chr, range(ord(" ") + 1)))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_paths(spark: SparkSession, path: str) -> list[str]:
    """List the paths in a directory. A file returns its own path; a missing path returns an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [status.getPath().toString() for status in statuses]


def copy_hidden_files(
    spark: SparkSession, paths: Sequence[str], target_dir: str
) -> list[str]:
    """Copy files that Spark treats as hidden to `<target_dir>/<HIDDEN_COPY_PREFIX><name>`, unless already copied."""
    target_fs, target_path = _get_fs_and_path(spark, target_dir)
    target_fs.mkdirs(target_path)
    copy_paths = [
        f"{target_dir}/{HIDDEN_COPY_PREFIX}{path.rpartition('/')[2]}" for path in paths
    ]
    for path, copy_path in zip(paths, copy_paths):
        final_path, temp_path = (
            _get_fs_and_path(spark, copy_path + suffix)[1] for suffix in ("", ".part")
        )
        if not target_fs.exists(final_path):
            copy_file = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
            copy_file(
                *_get_fs_and_path(spark, path),
                target_fs,
                temp_path,
                False,
                spark._jsc.hadoopConfiguration(),
            )
            target_fs.rename(temp_path, final_path)
    return copy_paths


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line without reading further, or None if there is none or `path` is not a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        lines = (
            line.removeprefix("\N{BYTE ORDER MARK}")
            for line in iter(reader.readLine, None)
        )
        return next((line for line in lines if line.strip(_BLANKS)), None)
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file, such as a schema or a feature list."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a file written by `write_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write the completion marker to signal that `directory` is fully written."""
    write_text(spark, f"{directory}/{COMPLETION_MARKER}", "")


def is_complete(
    spark: SparkSession, directory: str, upstream_dir: str | None = None
) -> bool:
    """Check that `directory` has a completion marker, no older than that of `upstream_dir` if given."""
    mtime = _get_completion_time(spark, directory)
    return mtime is not None and (
        upstream_dir is None
        or mtime >= (_get_completion_time(spark, upstream_dir) or 0)
    )


def _get_completion_time(spark: SparkSession, directory: str) -> int | None:
    fs, marker = _get_fs_and_path(spark, f"{directory}/{COMPLETION_MARKER}")
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


def list_complete_partitions(
    spark: SparkSession, directory: str, partition_key: str
) -> list[str]:
    """Return the sorted values of the `<partition_key>=<value>` partitions that have a completion marker."""
    markers = glob_paths(spark, f"{directory}/{partition_key}=*/{COMPLETION_MARKER}")
    return [
        marker.split("/")[-2].removeprefix(f"{partition_key}=") for marker in markers
    ]

"""Read sharded raw CSV exports, which come from manually run scripts and may be malformed.

Fields are read as strings and resolved by name against each file's header, so column order can
differ between shards. Types are applied later, from a spec or by schema inference.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.operators.frames import union_all
from trialtide.runtime import run_concurrently, new_shared_path
from trialtide.sources import files
from trialtide.sources.spec import TableSpec

POSITION = "_position"
_CORRUPT_RECORD = "_damaged_line"
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"?'
# A whitespace-only line is a single-field record, but Spark's CSV reader skips it.
_ONLY_SPACES = r"\A[\x00-\x20]++\z"
_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{}]")

Header = tuple[str, ...]


def file_name() -> Column:
    """Return each row's source file name, decoding Spark's percent-encoding."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def _row_position() -> Column:
    """Build a sort key that orders scanned rows by file name, then by position within the file."""
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    row_id = F.monotonically_increasing_id().alias("row")
    return F.struct(file_name().alias("file"), split_start, row_id).alias(POSITION)


def _has_extra_fields(num_columns: int) -> Column:
    """Check whether a record has more fields than its header.

    Spark populates the corrupt record column for records with too few or too many fields, provided
    that all columns are parsed. Counting the unquoted commas distinguishes the two cases.
    """
    # Spark rejects scans of only the corrupt record column (e.g. a count), so add a dummy field reference.
    raw_line = F.coalesce(_CORRUPT_RECORD, F.left("field_0", F.lit(0)))
    unquoted = F.regexp_replace(raw_line, _QUOTED_FIELD, "$1")
    return F.coalesce(F.regexp_count(unquoted, F.lit(",")) >= num_columns, F.lit(False))


@dataclass(frozen=True)
class Shards:
    """CSV files in a directory that match a glob pattern, with headers and read paths keyed by file name."""

    spark: SparkSession
    headers: Mapping[str, Header]
    paths: Mapping[str, str]

    @classmethod
    def find(cls, spark: SparkSession, directory: str, pattern: str) -> "Shards":
        """List the shards and read their headers. Files that Spark treats as hidden are read from a copy."""
        paths = {
            path.rpartition("/")[2]: path
            for path in files.glob_paths(spark, f"{directory}/{pattern}")
        }
        if not paths and not files.glob_paths(spark, directory):
            raise FileNotFoundError(f"there is no folder {directory}")
        if hidden := {
            name: path for name, path in paths.items() if name.startswith((".", "_"))
        }:
            paths |= zip(
                hidden,
                files.copy_hidden_files(
                    spark, list(hidden.values()), new_shared_path(spark, "revealed")
                ),
            )
        lines = zip(
            paths,
            run_concurrently(
                spark, lambda path: files.read_first_line(spark, path), paths.values()
            ),
        )
        return cls(
            spark,
            {name: tuple(next(csv.reader([line]))) for name, line in lines if line},
            paths,
        )

    def fields(
        self,
        columns: Sequence[str],
        skip_overlong: bool = False,
        multiline: bool = False,
        space_lines: bool = True,
    ) -> DataFrame:
        """Return one row per record, with `columns` as strings plus the record's `POSITION`.

        Empty and missing fields become null. Extra fields are ignored, unless `skip_overlong` is set to
        drop those records. `multiline` allows quoted line breaks, but makes the files non-splittable.
        `space_lines` keeps whitespace-only records, at the cost of a second scan.
        """
        paths_by_header = defaultdict(list)
        for name, header in sorted(self.headers.items()):
            paths_by_header[header].append(
                _GLOB_SYNTAX.sub(r"\\\g<0>", self.paths[name])
            )

        def read_group(header: Header, paths: list[str]) -> DataFrame:
            raw_cols = (
                F.col(f"field_{header.index(name)}") if name in header else F.lit("")
                for name in columns
            )
            output_cols = (
                F.nullif(col, F.lit("")).alias(name)
                for name, col in zip(columns, raw_cols)
            )
            records = self._records(len(header), paths, skip_overlong, multiline)
            if space_lines and not multiline:
                blank_lines = self.spark.read.text(paths).filter(
                    F.col("value").rlike(_ONLY_SPACES)
                )
                records = union_all(
                    [
                        records,
                        blank_lines.select(
                            F.col("value").alias("field_0"), _row_position()
                        ),
                    ]
                )
            return records.select(*output_cols, POSITION)

        return union_all(
            read_group(*group)
            for group in (paths_by_header or {tuple(columns): []}).items()
        )

    def _records(
        self, num_columns: int, paths: list[str], skip_overlong: bool, multiline: bool
    ) -> DataFrame:
        field_names = [f"field_{i}" for i in range(num_columns)]
        reader = self.spark.read.option(
            "columnPruning", not (skip_overlong or multiline)
        )
        records = reader.csv(
            paths,
            schema=", ".join(
                f"{name} string" for name in [*field_names, _CORRUPT_RECORD]
            ),
            header=True,
            escape='"',
            multiLine=multiline,
            columnNameOfCorruptRecord=_CORRUPT_RECORD,
        )
        if skip_overlong:
            records = records.filter(~_has_extra_fields(num_columns))
        return records.select(*field_names, _row_position())


def read_shards(
    spark: SparkSession,
    directory: str,
    prefix: str,
    spec: TableSpec,
    skip_overlong: bool = False,
    multiline: bool = False,
    with_position: bool = False,
) -> DataFrame:
    """Read every `<prefix>*.csv` in a directory into one DataFrame, cast and filtered by `spec`.

    Records are not deduplicated. Raises `SpecError` if a shard's header is missing a column of the spec.
    """
    shards = Shards.find(spark, directory, f"{prefix}*.csv")
    for header in set(shards.headers.values()):
        spec.check_present(header)
    raw_df = shards.fields(
        spec.sources, skip_overlong, multiline, space_lines=not spec.needs_typed_value
    )
    return spec.apply(raw_df, carry=[POSITION] if with_position else [])

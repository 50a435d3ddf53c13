"""Schema inference for CSV exports without a spec, based on a full scan of every shard."""

import re
from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.functions.parsing import is_full_match, parse_boolean, parse_time
from trialtide.operators.frames import filter_by, to_long, union_all
from trialtide.runtime import run_concurrently, create_local_df, stored
from trialtide.sources.csv_files import Shards
from trialtide.sources.sinks import write_table
from trialtide.sources.spec import TableSpec

_SHARD_NAME = re.compile(r"(?P<export>.*)_[0-9]+\.csv")

# Maps each inferred type to its Spark SQL output type.
_SQL_TYPES = {
    "timestamp": "timestamp_ntz",
    "empty": "string",
    "boolean": "boolean",
    "integer": "bigint",
    "double": "double",
    "string": "string",
}


@dataclass(frozen=True)
class InferredExports:
    """A directory's exports, each sharded as `<export>_<number>.csv`, and their inferred column `types`."""

    exports: dict[str, Shards]
    types: DataFrame

    def table(self, export: str) -> DataFrame:
        """Read an export with its inferred schema, dropping the unnamed index column."""
        shards = self.exports[export]
        types_df = filter_by(self.types, "export_name", export).select(
            "field_name", "inferred_type"
        )
        types = dict(types_df.collect())
        columns = {
            name: {"type": _SQL_TYPES[types[name]]}
            for name in _get_column_names(shards)
        }
        spec = TableSpec.from_settings(columns)
        return spec.apply(shards.fields(spec.sources, skip_overlong=True))


def infer_exports(spark: SparkSession, drop_dir: str) -> InferredExports:
    """Infer the narrowest type that fits all values of each column; a single mismatch widens the type.

    Columns with "time" in their name are always timestamps, and `bad_times` counts their unparseable values.
    Records with more fields than their header are skipped.
    """
    exports = _group_by_export(Shards.find(spark, drop_dir, "*.csv"))
    export_columns = [
        (export, name)
        for export, shards in exports.items()
        for name in _get_column_names(shards)
    ]
    # Add a null placeholder per column so that exports with no records keep their columns.
    columns_df = create_local_df(
        spark, export_columns, "export_name string, field_name string"
    )
    placeholders = columns_df.withColumn("text", F.lit(None).cast("string"))
    unpivoted_df = union_all(
        [placeholders, *(_unpivot_fields(*export) for export in exports.items())]
    )
    return InferredExports(exports, stored(_infer_column_types(unpivoted_df)))


def convert_exports(spark: SparkSession, drop_dir: str, output_dir: str) -> DataFrame:
    """Write each export as `<export>.parquet` using an inferred schema, and return the inferred types."""
    inferred = infer_exports(spark, drop_dir)

    def convert(export: str) -> None:
        write_table(inferred.table(export), f"{output_dir}/{export}.parquet")

    run_concurrently(spark, convert, inferred.exports)
    return inferred.types


def _group_by_export(all_shards: Shards) -> dict[str, Shards]:
    headers_by_export = defaultdict(dict)
    for name, header in sorted(all_shards.headers.items()):
        if any(header) and (match := _SHARD_NAME.fullmatch(name)):
            headers_by_export[match["export"]][name] = header
    return {
        export: replace(all_shards, headers=headers)
        for export, headers in headers_by_export.items()
    }


def _get_column_names(shards: Shards) -> list[str]:
    return list(
        dict.fromkeys(
            name for header in shards.headers.values() for name in header if name
        )
    )


def _unpivot_fields(export: str, shards: Shards) -> DataFrame:
    columns = _get_column_names(shards)
    raw_df = shards.fields(columns, skip_overlong=True)
    return to_long(
        raw_df, [F.lit(export).alias("export_name")], columns, "field_name", "text"
    )


def _infer_column_types(unpivoted_df: DataFrame) -> DataFrame:
    text = F.col("text")
    is_time_column = F.col("field_name").contains("time")
    non_null_count = F.count(text)
    inferred_type = (
        F.when(is_time_column, "timestamp")
        .when(non_null_count == 0, "empty")
        .when(F.count(parse_boolean(text)) == non_null_count, "boolean")
        .when(F.bool_and(is_full_match(text, r"-?\d+")), "integer")
        .when(F.bool_and(is_full_match(text, r"-?\d+(\.\d+)?")), "double")
        .otherwise("string")
    )
    time_text = F.when(is_time_column, text)
    return unpivoted_df.groupBy("export_name", "field_name").agg(
        inferred_type.alias("inferred_type"),
        non_null_count.alias("filled_count"),
        (F.count(time_text) - F.count(parse_time(time_text))).alias("bad_times"),
    )

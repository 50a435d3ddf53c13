"""Read and import CSV exports from the drop directory."""

from pyspark.sql import DataFrame, SparkSession

from trialtide.sources.csv_files import Shards, read_shards
from trialtide.sources.sinks import write_table
from trialtide.sources.spec import TableSpec, load_specs
from trialtide.sources.warehouse import column_types

# Maps warehouse column names to export column names where the two differ.
EXPORT_NAMES = {"seconds_watched": "sum", "comment_text": "comment"}
_FREE_TEXT_TABLES = ("classes", "user_comments")


def read_starts(
    spark: SparkSession,
    drop_dir: str,
    batch: str,
    spec_file: str | None = None,
    with_position: bool = False,
) -> DataFrame:
    """Read a batch's eligible subscription starts from `<batch>_starts*.csv`."""
    spec = load_specs(spec_file)["trial_starts"]
    return read_shards(
        spark, drop_dir, f"{batch}_starts", spec, with_position=with_position
    )


def read_views(
    spark: SparkSession, drop_dir: str, batch: str, spec_file: str | None = None
) -> DataFrame:
    """Read a batch's video views from all `<batch>_vviews*.csv` shards."""
    return read_shards(
        spark, drop_dir, f"{batch}_vviews", load_specs(spec_file)["view_shards"]
    )


def read_visits(
    spark: SparkSession,
    drop_dir: str,
    prefix: str = "site_visits",
    spec_file: str | None = None,
) -> DataFrame:
    """Read site visits. The export sometimes concatenates two records on one line; these lines are skipped."""
    return read_shards(
        spark, drop_dir, prefix, load_specs(spec_file)["visits"], skip_overlong=True
    )


def read_table_export(
    spark: SparkSession, drop_dir: str, prefix: str, table: str
) -> DataFrame:
    """Read the `<prefix>*.csv` exports with a warehouse table's schema, keeping every record.

    Missing columns are filled with null, and columns outside the warehouse schema are dropped.
    """
    shards = Shards.find(spark, drop_dir, f"{prefix}*.csv")
    if not shards.headers:
        raise FileNotFoundError(f"no {prefix}*.csv in {drop_dir}")
    export_columns = {name for header in shards.headers.values() for name in header}
    types = column_types(table)
    sources = {
        name: name if name in export_columns else EXPORT_NAMES.get(name, name)
        for name in types
    }
    spec = TableSpec.from_settings(
        {n: {"type": types[n], "source": sources[n], "fractions": True} for n in types}
    )
    raw_df = shards.fields(spec.sources, multiline=table in _FREE_TEXT_TABLES)
    return spec.apply(raw_df)


def import_table(
    spark: SparkSession, drop_dir: str, prefix: str, table: str, data_dir: str
) -> DataFrame:
    """Create a warehouse table from the `<prefix>*.csv` exports, using `read_table_export`."""
    return write_table(
        read_table_export(spark, drop_dir, prefix, table), f"{data_dir}/{table}.parquet"
    )


def import_catalogue(spark: SparkSession, drop_dir: str, data_dir: str) -> DataFrame:
    """Import signups (`subs_meta*.csv`) and courses (`classes*.csv`), and return the courses."""
    import_table(spark, drop_dir, "subs_meta", "subs_meta", data_dir)
    return import_table(spark, drop_dir, "classes", "classes", data_dir)

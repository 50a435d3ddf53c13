"""Column expressions and helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# In the JVM, \s matches only the space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"
_IRREGULAR_WHITESPACE_PATTERN = r"\s{2,}|[\x09-\x0D]"
_UNIFORM_HASH_BITS = 52


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace in `text` to a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def extract_words(text: Column) -> Column:
    """Split `text` on whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in `text`."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def document_key() -> Column:
    """Build a composite key of id and text hash, which identifies documents even with null or duplicate ids.

    Keys sort by id with nulls last and are null-safe in joins.
    """
    # A materialised key has nullable fields. Match that schema, or joins would cast the key and add a shuffle.
    fields = F.struct(F.isnull("doc_id"), F.col("doc_id"), F.xxhash64(text_or_empty()))
    return fields.cast("struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>")


def deduplicate_by_document_key(docs: DataFrame) -> DataFrame:
    """Return one row per document key, with the key in `document` and all input columns in the `row` struct.

    The result is partitioned by `document`, so later joins on that key do not shuffle the texts again.
    """
    return docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    ).dropDuplicates(["document"])


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(
        F.xxhash64(F.lit(seed), *keys), F.lit(1 << _UNIFORM_HASH_BITS)
    ) / float(1 << _UNIFORM_HASH_BITS)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

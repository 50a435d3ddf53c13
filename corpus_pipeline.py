"""Build packed training sequences from raw documents: filter, remove boilerplate, deduplicate, mix and pack.

Each stage takes the Spark session, the output of the previous stage and the corpus directory. All but the last
preserve the input schema, including extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.llm.corpus import WORD_PATTERN, read_table
from trialtide.llm.jobs import quality_model, rotating_weights
from trialtide.llm.line_dedup import drop_recurring_lines
from trialtide.llm.mixing import plan_mix
from trialtide.llm.packing import assemble_sequences, pack_documents
from trialtide.llm.quality import filter_by_quality
from trialtide.llm.simhash import drop_near_duplicates
from trialtide.runtime import stored

# Near-deduplication only matches whole documents, so line deduplication must remove passages shared by even two texts.
BOILERPLATE_MIN_TEXTS = 2


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from all but the first text containing them, and recompute `n_chars`.

    Documents with no remaining words are dropped, including null and empty ones. Duplicate rows are preserved.
    """
    wrapped = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    cleaned = drop_recurring_lines(wrapped, BOILERPLATE_MIN_TEXTS).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return cleaned.select(row.alias("row")).select("row.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most three copies) to match source weights cycling through 1, 2 and 3.

    Null is treated as its own source, duplicate rows count once, and texts without words are never sampled.
    """
    return plan_mix(docs, rotating_weights).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every word of every row into sequences of up to 2,048 words. Duplicate texts never share a sequence."""
    return assemble_sequences(pack_documents(docs), docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared storage and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

"""Jobs that run each corpus operator with production settings on the full tables of a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.llm.additive_model import AdditiveModel
from trialtide.llm.corpus import in_fold, read_table
from trialtide.llm.exact_dedup import find_exact_duplicates
from trialtide.llm.expressions import to_hex64
from trialtide.llm.language_id import fit_language_filters, identify_language
from trialtide.llm.line_dedup import drop_recurring_lines
from trialtide.llm.lm_scoring import score_texts
from trialtide.llm.mixing import plan_mix
from trialtide.llm.packing import pack_documents
from trialtide.llm.quality import fit_quality_model, score_quality
from trialtide.llm.simhash import simhash_groups
from trialtide.llm.spot_matching import cluster_by_signatures
from trialtide.llm.subwords import Vocabulary
from trialtide.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from trialtide.runtime import create_local_df

# (number of folds, fold held out from training) for each model.
QUALITY_HOLDOUT = (5, 0)
LANGUAGE_MODEL_HOLDOUT = (5, 1)
LANGUAGE_ID_HOLDOUT = (4, 2)
# (host, path, verdict)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def rotating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [1 + i % 3 for i in range(len(sources))]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, and flag those held out from training."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates after whitespace normalisation."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with source weights of 1, 2 or 3."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), rotating_weights)
    return mix.taken().select(
        "document.doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under attention and unigram models trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(
        docs, in_fold(*LANGUAGE_MODEL_HOLDOUT), Vocabulary.read(rank_file)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template occurs in an earlier, different text, and report the dropped line numbers."""
    cleaned = drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_dropped", F.size("dropped_lines"))


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a SpotSigs similarity threshold of 0.8."""
    return cluster_by_signatures(read_table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word training sequences and return the position of each document chunk."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"))
    return chunks.select(
        "document.doc_id",
        "source",
        "cluster",
        "size",
        "first_word",
        "words",
        "sequence_id",
        "offset",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id, linking hashes within Hamming distance 3."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    fingerprint = to_hex64(F.col("fingerprint")).alias("fingerprint")
    return groups.select(
        "document.doc_id", fingerprint, F.col("first.doc_id").alias("component_id")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule. Pages that match no rule are allowed."""
    rules_df = create_local_df(spark, rules, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_ID_HOLDOUT)
    predictions = identify_language(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )

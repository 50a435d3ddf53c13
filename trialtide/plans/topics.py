"""Topic modelling of course descriptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialtide.domain import DEFAULT_SEED
from trialtide.functions.numeric import flag
from trialtide.learning.factorization import MAX_ITERATIONS, Factors, factorize
from trialtide.operators.text import count_terms, compute_tfidf
from trialtide.runtime import checkpoint_df, new_shared_path, stored
from trialtide.sources.sinks import overwrite_stage
from trialtide.sources.warehouse import Warehouse

TOPICS = 20


def course_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each course description over the full vocabulary."""
    tables = Warehouse(spark, data_dir)
    classes = tables["classes"]
    term_counts = stored(
        count_terms(classes, "class_id", "description", tables["lexicon"])
    )
    return compute_tfidf(term_counts, "class_id", classes)


def _fit_topic_factors(
    spark: SparkSession, data_dir: str, topics: int, seed: int, max_iterations: int
) -> Factors:
    matrix_entries = course_tfidf(spark, data_dir).selectExpr(
        "class_id AS document", "term", "weight AS value"
    )
    return factorize(matrix_entries, topics, seed, max_iterations)


def course_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: int = TOPICS,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each course's topic weights and dominant topic, all 0 for a course with no terms.

    Overwrites `course_topics.parquet` and its one-hot encoded version, `course_topic_flags.parquet`.
    """
    weights = _fit_topic_factors(
        spark, data_dir, topics, seed, max_iterations
    ).documents.toDF("class_id", "weights")
    topic_weights = F.coalesce("weights", F.array_repeat(F.lit(0.0), topics))
    courses = Warehouse(spark, data_dir)["classes"].join(weights, "class_id", "left")
    labelled = checkpoint_df(
        courses.select(
            "class_id",
            "is_top_teacher",
            F.year("create_time").alias("created_year"),
            (F.array_position(topic_weights, F.array_max(topic_weights)) - 1)
            .cast("int")
            .alias("my_topic"),
            topic_weights.alias("topic_weights"),
        )
    )
    output_dir = output_dir or new_shared_path(spark, "topics")
    dominant_topics = labelled.drop("topic_weights")
    flags = {
        f"topic_{topic}": flag(F.col("my_topic") == topic) for topic in range(topics)
    }
    overwrite_stage(dominant_topics, f"{output_dir}/course_topics.parquet")
    overwrite_stage(
        dominant_topics.withColumns(flags).drop("my_topic"),
        f"{output_dir}/course_topic_flags.parquet",
    )
    return labelled


def topic_top_terms(
    spark: SparkSession,
    data_dir: str,
    terms: int = 10,
    topics: int = TOPICS,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the highest-weighted terms of each topic in `course_topics`, for manual labelling."""
    term_factors = _fit_topic_factors(
        spark, data_dir, topics, seed, max_iterations
    ).terms
    weights = term_factors.select(
        "term", F.posexplode("weights").alias("topic_no", "weight")
    )
    # Spark applies the rank limit per task before the shuffle, so it avoids shuffling all of a topic's terms.
    rank = F.row_number().over(
        Window.partitionBy("topic_no").orderBy(F.desc("weight"), "term")
    )
    ranked = weights.select("topic_no", rank.alias("term_rank"), "term", "weight")
    return ranked.filter(F.col("term_rank") <= terms)

"""TF-IDF for course descriptions and sentiment scoring for comments, using a lexicon table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialtide.functions.numeric import ratio_or_zero, sum_or_zero
from trialtide.functions.text import TERM_PATTERN, WORD_PATTERN, tokens
from trialtide.operators.joins import lookup_join
from trialtide.runtime import stored

SENTIMENT_SCORES = ("neg", "neu", "pos", "compound")

# VADER sentiment rules (Hutto and Gilbert, 2014): a negator in the three preceding tokens inverts
# and dampens a word's valence, and a text's total valence s is normalised as s / sqrt(s * s + 15).
NEGATION_WINDOW = 3
NEGATION_FACTOR = -0.74
COMPOUND_ALPHA = 15
# Totals within this tolerance of 0 are floating-point error from valences that cancel out.
_EPSILON = 1e-9


def count_terms(
    documents: DataFrame, key_col: str, html_col: str, lexicon: DataFrame
) -> DataFrame:
    """Count occurrences of each `term` per document, excluding the lexicon's stop words."""
    terms = documents.select(
        key_col, F.explode(tokens(html_col, TERM_PATTERN)).alias("term")
    )
    stop_words = lexicon.filter("is_stop_word").select(
        F.col("word").alias("term"), "is_stop_word"
    )
    flagged = lookup_join(terms, stop_words, ["term"], "left")
    return (
        flagged.filter(F.isnull("is_stop_word"))
        .groupBy(key_col, "term")
        .agg(F.count("*").alias("term_count"))
    )


def compute_tfidf(
    term_counts: DataFrame, key_col: str, documents: DataFrame
) -> DataFrame:
    """Add `doc_count` and a smoothed TF-IDF `weight`, L2-normalised per document, to `count_terms` output.

    The vocabulary stays in a DataFrame, so it needs no size limit. It is materialised because Spark would
    otherwise estimate it to be as large as `term_counts` and shuffle `term_counts` for the join.
    `term_counts` is scanned twice.
    """
    doc_counts = stored(
        term_counts.groupBy("term").agg(F.count("*").alias("doc_count"))
    )
    corpus_size = documents.agg(F.count("*")).scalar()
    idf = F.log((1 + corpus_size) / (1 + F.col("doc_count"))) + 1
    tfidf = lookup_join(term_counts, doc_counts, ["term"]).withColumn(
        "raw", F.col("term_count") * idf
    )
    # Each window partition holds one document's distinct terms, bounded by text that already fit in one row.
    l2_norm = F.sqrt(F.sum(F.col("raw") ** 2).over(Window.partitionBy(key_col)))
    return tfidf.select(
        key_col,
        "term",
        "term_count",
        "doc_count",
        (F.col("raw") / l2_norm).alias("weight"),
    )


def score_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute `SENTIMENT_SCORES` for each distinct comment, with its occurrence count in `copies`.

    Comments are deduplicated before tokenisation. Tokens outside the lexicon are filtered out before the
    window that applies boosters and negators, and contribute only through the comment's token count.
    """
    deduplicated = comments.groupBy("id", "user_id", "comment_text").agg(
        F.count("*").alias("copies")
    )
    group_cols = ["id", "user_id", "copies", "length"]
    words = (
        deduplicated.withColumn("words", tokens("comment_text", WORD_PATTERN))
        .withColumn("length", F.size("words"))
        .select(*group_cols, F.posexplode_outer("words").alias("position", "word"))
    )
    word_lookup = lexicon.select(
        "word", "word_kind", F.zeroifnull("valence").alias("valence")
    )
    kind = F.col("word_kind")
    valence = F.col("valence")
    # Always keep the first token so that comments with no lexicon match still have a row.
    matched_words = lookup_join(words, word_lookup, ["word"], "left").filter(
        kind.isNotNull() | (F.zeroifnull("position") == 0)
    )

    comment_window = Window.partitionBy("id").orderBy("position")
    boost = F.max(F.when(kind == "booster", valence)).over(
        comment_window.rangeBetween(-1, -1)
    )
    is_negated = F.max(kind == "negator").over(
        comment_window.rangeBetween(-NEGATION_WINDOW, -1)
    )
    boosted_valence = valence + F.zeroifnull(boost) * F.signum(valence)
    adjusted_valence = boosted_valence * F.when(is_negated, NEGATION_FACTOR).otherwise(
        1.0
    )
    scored_words = matched_words.withColumn(
        "value", F.when(kind == "sentiment", adjusted_valence)
    )

    word_score = F.col("value")
    sums = scored_words.groupBy(*group_cols).agg(
        sum_or_zero(word_score).alias("total"),
        sum_or_zero(F.when(word_score < 0, 1 - word_score)).alias("neg"),
        (F.col("length") - F.count_if(word_score != 0)).alias("neu"),
        sum_or_zero(F.when(word_score > 0, word_score + 1)).alias("pos"),
    )
    denominator = F.col("neg") + F.col("neu") + F.col("pos")
    total = F.when(F.abs("total") > _EPSILON, F.col("total")).otherwise(0.0)
    return sums.select(
        "id",
        "user_id",
        "copies",
        *(
            ratio_or_zero(name, denominator).alias(name)
            for name in ("neg", "neu", "pos")
        ),
        (total / F.sqrt(total * total + COMPOUND_ALPHA)).alias("compound"),
    )


def compute_mean_sentiment(scores: DataFrame) -> DataFrame:
    """Compute `comment_count` and mean sentiment scores per user, including duplicate comments."""
    copies = F.col("copies")
    weighted_means = (
        (F.sum(F.col(name) * copies) / F.sum(copies)).alias(name)
        for name in SENTIMENT_SCORES
    )
    return scores.groupBy("user_id").agg(
        F.sum(copies).alias("comment_count"), *weighted_means
    )

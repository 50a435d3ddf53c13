"""Text likelihood scoring with a language model trained on the corpus and a unigram baseline."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.attention import Architecture
from trialtide.llm.batches import Words, release_memory, text_chunks
from trialtide.llm.corpus import uniform_hash
from trialtide.llm.language_model import TrainingSchedule, fit_language_model
from trialtide.llm.subwords import Encoder, Vocabulary
from trialtide.llm.word_counts import (
    LOOKUP_SCHEMA,
    MAX_COMMON_WORDS,
    CommonWords,
    UnigramModel,
    exceeds_max_word_length,
)
from trialtide.runtime import stored

CHUNK_BYTES = 4 << 20


def score_texts(
    docs: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on all rows that are not `held_out`, then score every row's full text after ASCII lowercasing.

    Returns one row per input row, including duplicates and null ids: `doc_id`, `held_out` (null becomes false),
    `n_tokens` (words plus one EOS token), `n_known` (tokens seen in training), `train_tokens`, and two log10
    probabilities: `base_score` from the unigram model and `score` from the attention model. A null or empty text
    is scored as a single EOS token. Without training data, both models are uniform. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        uniform_hash(schedule.seed, "doc_id", "text").alias("draw"),
        "text",
    )
    unigram_model = UnigramModel.fit(texts, ~F.col("held_out"), max_common_words)
    tokenized = stored(_tokenize_texts(texts, unigram_model.common, vocabulary))
    model = fit_language_model(
        tokenized.filter(~F.col("held_out")), vocabulary.end, architecture, schedule
    )

    score_udf = F.arrow_udf(
        lambda ids: pa.array(model.log10_probabilities(ids)), "double"
    )
    scored = tokenized.select(
        "row", "doc_id", "held_out", score_udf("ids").alias("score")
    )
    columns = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    return scored.join(unigram_model.scores(tokenized), "row").select(*columns)


def _tokenize_texts(
    texts: DataFrame, common_words: CommonWords, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize each text once for both models. The `row` ids are stable only after the result is materialised."""
    common_encodings = Encoder(vocabulary).spell(common_words.words)

    def build_token_columns(words: Words, encoder: Encoder) -> dict[str, pa.Array]:
        common_indices = common_words.positions(words.distinct)
        is_uncached = (common_indices < 0) | exceeds_max_word_length(
            words.distinct
        ).to_numpy(zero_copy_only=False)
        encodings = common_encodings.take(pa.array(common_indices, mask=is_uncached))
        encodings = pc.replace_with_mask(
            encodings, is_uncached, encoder.spell(words.distinct.filter(is_uncached))
        )
        return {
            "ids": encoder.encode(words, encodings),
            **common_words.look_up(words, common_indices),
        }

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary)
            remaining = batch.drop_columns("text")
            for chunk in text_chunks(batch["text"], CHUNK_BYTES):
                passthrough_columns = dict(
                    zip(remaining.column_names, remaining[: len(chunk)].columns)
                )
                yield pa.record_batch(
                    passthrough_columns | build_token_columns(Words.of(chunk), encoder)
                )
                remaining = remaining[len(chunk) :]
        release_memory()

    tokenized = texts.mapInArrow(
        tokenize,
        f"doc_id bigint, held_out boolean, draw double, ids binary, {LOOKUP_SCHEMA}",
    )
    return tokenized.withColumns(
        {"row": F.monotonically_increasing_id(), "bytes": F.octet_length("ids")}
    )

"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored
slot by slot, so ANDing an n-gram's slots gives a bitmask of all languages that contain it. The predicted language
is the one with the most hits after subtracting its filter's expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialtide.learning.arrays import as_lists
from trialtide.llm.batches import slices_by_weight, text_chunks
from trialtide.llm.corpus import uniform_hash
from trialtide.llm.expressions import constant_array
from trialtide.runtime import create_local_df, stored

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_TEXTS_PER_LANGUAGE = 5_000
CHUNK_BYTES = 1 << 18
COUNTING_CHUNK_BYTES = 1 << 21
# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilterConfig:
    """Settings for n-gram lengths, Bloom filter size and n-gram selection.

    An n-gram is typical of a language if its frequency there is at least `min_ratio` of its highest frequency in
    any language. This stops quotations and label noise from saturating the filters as the training set grows.
    """

    orders: tuple[int, ...] = (1, 3, 4, 6)
    slot_bits: int = 21
    hashes: int = 2
    min_ratio: float = 0.2

    def slots(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the slot indices of the hashed n-grams for each hash function."""
        for _ in range(self.hashes):
            ngrams = (ngrams ^ ngrams >> np.uint64(29)) * _HASH_MULTIPLIER
            yield (ngrams >> np.uint64(64 - self.slot_bits)).view(np.int64)


@dataclass(frozen=True)
class Letters:
    """A batch of texts as a flat array of lowercase code points, with one space around each run of letters."""

    points: np.ndarray
    text_no: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Letters":
        padded = [f" {text.lower()} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        counts = np.bincount(code_points)
        letter_lookup = np.zeros(len(counts), bool)
        letter_lookup[counts > 0] = [
            chr(code_point).isalpha() for code_point in np.flatnonzero(counts)
        ]

        is_letter = letter_lookup.take(code_points)
        lengths = np.array([len(text) for text in padded])
        offsets = np.cumsum(lengths) - lengths
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets] = True
        text_indices = np.repeat(
            np.arange(len(padded)), np.add.reduceat(keep_mask, offsets, dtype=np.int64)
        )
        return cls(
            np.where(is_letter, code_points, _SPACE)[keep_mask].astype(np.uint64),
            text_indices,
        )

    def grams(self, orders: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the n-gram hash at each position and a mask of the n-grams that lie within one text."""
        hashes = np.zeros(len(self.points) + 1, np.uint64)
        for order in range(1, max(orders) + 1):
            hashes = (hashes[:-1] + self.points[order - 1 :]) * _HASH_MULTIPLIER
            if order in orders:
                yield hashes, self.text_no[: len(hashes)] == self.text_no[order - 1 :]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit `i % 8` of `masks[i // 8, slot]` holds that slot for `languages[i]`."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    design: LanguageFilterConfig

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and score; see `identify_language`."""
        texts = texts.fill_null("")
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        # Include each text's 256-bin mask histogram when sizing chunks.
        weights = pc.binary_length(texts).to_numpy() + 256
        for rows in slices_by_weight(weights, CHUNK_BYTES) if self.languages else ():
            letters = Letters.of(texts[rows])
            hits = self.corrected_hits(letters)
            has_letter = np.bincount(letters.text_no) > 1
            lang_indices[rows] = np.where(
                has_letter, hits.argmax(axis=1), len(self.languages)
            )
            scores[rows] = (
                has_letter * hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1)
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def corrected_hits(self, letters: Letters) -> np.ndarray:
        """Estimate the number of matching n-grams for each text and language, corrected for false positives."""
        num_texts = letters.text_no[-1] + 1
        histograms = np.zeros((len(self.masks), num_texts * 256))
        bin_offsets = letters.text_no * 256
        for ngrams, is_valid in letters.grams(self.design.orders):
            slots = list(self.design.slots(ngrams))
            for histogram, masks in zip(histograms, self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                histogram += np.bincount(
                    bin_offsets[: len(hit_masks)] + hit_masks, is_valid, len(histogram)
                )

        histograms = histograms.reshape(-1, num_texts, 256)
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.hstack(list(histograms @ bits))[:, : len(self.languages)]
        expected_false_positives = (
            histograms[0].sum(axis=1, keepdims=True) * self.false_positive_rates
        )
        return np.maximum(hits - expected_false_positives, 0) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )


def fit_language_filters(
    docs: DataFrame,
    max_texts: int = MAX_TEXTS_PER_LANGUAGE,
    design: LanguageFilterConfig = LanguageFilterConfig(),
    max_languages: int = MAX_LANGUAGES,
    seed: int = 0,
) -> LanguageFilters:
    """Fit the filters on `text` and `lang`, using a seeded sample of up to about `max_texts` full texts per language.

    Rows with a null language or no letters are ignored. Spark counts the n-grams and sets the bits; the driver
    collects only the filters, whose size is bounded by `design` and `max_languages`.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = sorted(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"`lang` has over {max_languages} values; clean it or raise max_languages"
        )
    fractions = [
        (lang, i, max_texts / num_texts)
        for i, (lang, num_texts) in enumerate(lang_counts)
    ]
    fractions = F.broadcast(
        create_local_df(
            docs.sparkSession, fractions, "lang string, lang_no int, share double"
        )
    )
    sample = labelled.join(fractions, "lang").filter(
        uniform_hash(seed, "doc_id", "text") < F.col("share")
    )

    typical_ngrams = _select_typical_ngrams(
        sample.select("lang_no", "text"), len(lang_counts), design
    )
    filters = _build_bloom_filters(typical_ngrams, len(lang_counts), design)
    false_positive_rates = filters.mean(axis=1) ** design.hashes
    masks = np.packbits(filters, axis=0, bitorder="little")
    return LanguageFilters(
        tuple(lang for lang, _ in lang_counts), masks, false_positive_rates, design
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace `lang_pred` and `score` on every row, including duplicates, using only the full `text`.

    The score is the predicted language's fraction of all corrected hits, and ties are broken by language name.
    Null texts and texts without letters get `und` and 0, as do all texts if `filters` has no languages.
    No shuffle is required.
    """
    prediction = F.arrow_udf(
        lambda texts: filters.identify(texts), "lang_pred string, score double"
    )("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _select_typical_ngrams(
    sample: DataFrame, num_languages: int, design: LanguageFilterConfig
) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_no in batch["lang_no"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang_no"], lang_no))
                for chunk in text_chunks(texts, COUNTING_CHUNK_BYTES):
                    for ngrams, is_valid in Letters.of(chunk).grams(design.orders):
                        ngram, freqs = pc.value_counts(
                            ngrams[is_valid].view(np.int64)
                        ).flatten()
                        yield pa.record_batch(
                            {
                                "lang_no": pa.repeat(lang_no, len(freqs)),
                                "gram": ngram,
                                "uses": freqs,
                            }
                        )

    partial_counts = sample.mapInArrow(
        count_ngrams, "lang_no int, gram bigint, uses bigint"
    )
    counts = stored(
        partial_counts.groupBy("lang_no", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = dict(counts.groupBy("lang_no").sum("uses").collect())
    total = F.get(
        constant_array([totals.get(i, 1) for i in range(num_languages)], "bigint"),
        F.col("lang_no"),
    )
    frequency = F.col("uses") / total
    ratio = frequency / F.max(frequency).over(Window.partitionBy("gram"))
    return counts.withColumn("ratio", ratio).filter(F.col("ratio") >= design.min_ratio)


def _build_bloom_filters(
    ngrams_df: DataFrame, num_languages: int, design: LanguageFilterConfig
) -> np.ndarray:
    """Build a binary matrix with one Bloom filter per row. The slots are collected as packed 64-bit words."""

    def get_slots(ngrams):
        return as_lists(
            np.column_stack(list(design.slots(ngrams.to_numpy().view(np.uint64))))
        )

    slots = ngrams_df.select(
        "lang_no",
        F.explode(F.arrow_udf(get_slots, "array<bigint>")("gram")).alias("slot"),
    )
    word = F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("word")
    packed = (
        slots.groupBy("lang_no", F.expr("slot div 64").alias("word_no"))
        .agg(word)
        .toArrow()
    )
    words = np.zeros((num_languages, (1 << design.slot_bits) // 64), "<i8")
    words[packed["lang_no"].to_numpy(), packed["word_no"].to_numpy()] = packed[
        "word"
    ].to_numpy()
    return np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")

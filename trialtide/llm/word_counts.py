"""Exact corpus word counts and a smoothed unigram model built from them.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most frequent words
are sent to the tasks. All other words are looked up with a join, which therefore has no hot keys.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.batches import Words, release_memory, split_words, text_chunks
from trialtide.runtime import stored

SMOOTHING = 0.5
MAX_COMMON_WORDS = 800_000
MAX_KEY_BYTES = 64
CHUNK_BYTES = 2 << 20
LOOKUP_SCHEMA = (
    "n_words bigint, common_known bigint, common_sum double, rare_words array<string>"
)
_SPARK_SEED = 42


def exceeds_max_word_length(words: pa.Array) -> pa.Array:
    """Return a mask of the words longer than `MAX_KEY_BYTES`, which are keyed by digest."""
    return pc.greater(pc.binary_length(words), MAX_KEY_BYTES)


def _get_word_keys(words: pa.Array) -> pa.Array:
    """Replace oversized words with a digest. Its uppercase prefix prevents collisions with real words."""
    too_long = exceeds_max_word_length(words)
    digests = [
        "SHA" + hashlib.sha256(word.encode()).hexdigest()
        for word in words.filter(too_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, too_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash keys to the same values as Spark's `xxhash64`."""
    encoded = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_SPARK_SEED)), np.uint64, len(keys)
    ).view(np.int64)


@dataclass(frozen=True)
class CommonWords:
    """Lookup table of the most frequent words and their training counts, sorted by hash."""

    hashes: np.ndarray
    words: pa.Array
    counts: np.ndarray

    def positions(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the table, or -1 if absent. Hash collisions are resolved by comparing keys."""
        keys = _get_word_keys(words)
        indices = np.full(len(words), -1)
        hashes = _hash_keys(keys)
        pending = np.argsort(hashes)
        slots = np.searchsorted(self.hashes, hashes[pending])
        while len(pending):
            pending = pending[slots < len(self.hashes)]
            slots = slots[slots < len(self.hashes)]
            hash_matches = self.hashes[slots] == hashes[pending]
            pending = pending[hash_matches]
            slots = slots[hash_matches]
            key_matches = pc.equal(self.words.take(slots), keys.take(pending)).to_numpy(
                zero_copy_only=False
            )
            indices[pending[key_matches]] = slots[key_matches]
            pending = pending[~key_matches]
            slots = slots[~key_matches] + 1
        return indices

    def look_up(self, words: Words, indices: np.ndarray) -> dict[str, pa.Array]:
        """Return the `LOOKUP_SCHEMA` columns: each text's common-word statistics and its remaining words.

        `indices` is the result of calling `positions` on the distinct words.
        """
        counts = np.zeros(len(indices), np.int64)
        counts[indices >= 0] = self.counts[indices[indices >= 0]]
        is_known = counts > 0
        log_counts = np.where(indices >= 0, np.log10(counts + SMOOTHING), 0)
        is_rare = (indices < 0).take(words.codes)
        offsets = np.searchsorted(words.text_no[is_rare], np.arange(words.texts + 1))
        return {
            "n_words": pa.array(words.per_text(), pa.int64()),
            "common_known": pa.array(
                words.per_text(is_known.take(words.codes)), pa.int64()
            ),
            "common_sum": pa.array(
                words.per_text(log_counts.take(words.codes)), pa.float64()
            ),
            "rare_words": pa.ListArray.from_arrays(
                offsets, _get_word_keys(words.distinct).take(words.codes[is_rare])
            ),
        }


@dataclass(frozen=True)
class UnigramModel:
    """Token counts of the training texts, including one end-of-text token per text."""

    common: CommonWords
    rare: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, is_train: Column, max_common_words: int = MAX_COMMON_WORDS
    ) -> "UnigramModel":
        """Fit on the rows matching `is_train`. Common words are selected from all rows, since all will be scored."""
        partial = docs.select("text", is_train.alias("training")).mapInArrow(
            _count_words, "word string, uses long, n long"
        )
        counts = partial.groupBy("word").agg(
            F.sum("n").alias("n"), F.floor(8 * F.log2(F.sum("uses"))).alias("tier")
        )
        counts = stored(counts)
        tiers = counts.groupBy("tier").agg(
            F.count("*").alias("words"),
            F.count_if(F.col("n") > 0).alias("known"),
            F.sum("n").alias("n"),
        )
        tiers = sorted(tiers.collect(), reverse=True)
        cumulative_sizes = accumulate(tier.words for tier in tiers)
        max_rare_tier = next(
            (
                tier.tier
                for tier, size in zip(tiers, cumulative_sizes)
                if size > max_common_words
            ),
            -1,
        )

        common = counts.filter(F.col("tier") > max_rare_tier).select(
            F.xxhash64("word").alias("hash"), "word", "n"
        )
        common = common.toArrow().sort_by("hash")
        n_texts = docs.filter(is_train).count()
        return cls(
            common=CommonWords(
                common["hash"].to_numpy(),
                common["word"].combine_chunks(),
                common["n"].to_numpy(),
            ),
            rare=counts.filter(
                (F.col("tier") <= max_rare_tier) & (F.col("n") > 0)
            ).select("word", "n"),
            texts=n_texts,
            tokens=n_texts + sum(tier.n for tier in tiers),
            distinct_tokens=bool(n_texts) + sum(tier.known for tier in tiers),
        )

    def scores(self, lookups: DataFrame) -> DataFrame:
        """Compute `n_tokens`, `n_known` and `base_score` from the `look_up` columns and a unique `row` key."""
        matched = lookups.select("row", F.explode("rare_words").alias("word")).join(
            self.rare, "word"
        )
        rare = matched.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + SMOOTHING)).alias("rare_sum"),
        )
        common = lookups.select(
            "row",
            "n_words",
            "common_known",
            "common_sum",
            F.size("rare_words").alias("n_rare"),
        )
        joined = common.join(rare, "row", "left").fillna(0, ["rare_known", "rare_sum"])

        n_tokens = F.col("n_words") + 1
        oov_sum = (F.col("n_rare") - F.col("rare_known")) * math.log10(SMOOTHING)
        log_numerator = (
            F.col("common_sum")
            + F.col("rare_sum")
            + oov_sum
            + math.log10(self.texts + SMOOTHING)
        )
        log_denominator = math.log10(
            self.tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        return joined.select(
            "row",
            n_tokens.alias("n_tokens"),
            (F.col("common_known") + F.col("rare_known") + int(self.texts > 0)).alias(
                "n_known"
            ),
            F.lit(self.tokens).cast("bigint").alias("train_tokens"),
            (log_numerator - n_tokens * log_denominator).alias("base_score"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per batch: `uses` across all texts and `n` across training texts."""
    for batch in batches:
        by_word = (
            _explode_words(batch)
            .group_by("word", use_threads=False)
            .aggregate([([], "count_all"), ("n", "sum")])
        )
        for totals in by_word.to_batches():
            counts = {
                "uses": totals["count_all"],
                "n": totals["n_sum"].cast(pa.int64()),
            }
            yield pa.record_batch({"word": _get_word_keys(totals["word"]), **counts})
    release_memory()


def _explode_words(batch: pa.RecordBatch) -> pa.Table:
    is_train, tables = batch["training"], []
    for chunk in text_chunks(batch["text"], CHUNK_BYTES):
        words, text_no = split_words(chunk)
        tables.append(pa.table({"word": words, "n": is_train.take(text_no)}))
        is_train = is_train[len(chunk) :]
    return pa.concat_tables(tables)

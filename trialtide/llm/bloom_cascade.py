"""A Bloom filter cascade: exact set membership as a column expression, built with DataFrame operations only.

Level 0 holds the member keys, level 1 the non-members that pass level 0 (its false positives), level 2 the members
that pass level 1, and so on until a level has no false positives. The first level that rejects a key determines
its membership.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.expressions import constant_array
from trialtide.runtime import stored

WORD_BITS = 64
# Each level triggers Spark jobs, so deeper levels use a few extra bits per key to reduce the number of levels.
DEEP_LEVEL_ERROR_RATE = 1 / 32
MAX_BYTES = 32 << 20


def _bit_positions(key: Column, depth: int, num_hashes: int, num_words: int) -> Column:
    """Return the bit positions that `key` hashes to in the level at `depth`."""
    hash_indices = F.sequence(F.lit(1), F.lit(num_hashes))
    return F.transform(
        hash_indices,
        lambda i: F.pmod(
            F.xxhash64(F.lit(depth), i, key), F.lit(num_words * WORD_BITS)
        ),
    )


def _word_index(bit: Column) -> Column:
    return F.floor(bit / WORD_BITS).cast("int")


def _bit_offset(bit: Column) -> Column:
    return (bit % WORD_BITS).cast("int")


@dataclass(frozen=True)
class Level:
    """A single Bloom filter. Its `depth` seeds the hashes, so false positives are independent across levels."""

    depth: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def holding(
        cls,
        keys_df: DataFrame,
        num_keys: int,
        error_rate: float,
        depth: int,
        max_bytes: int,
    ) -> "Level":
        num_words = math.ceil(
            -num_keys * math.log(error_rate) / math.log(2) ** 2 / WORD_BITS
        )
        num_hashes = math.ceil(-math.log2(error_rate))
        if 8 * num_words > max_bytes:
            raise ValueError(
                f"a filter of {num_keys} keys needs {8 * num_words} bytes; raise max_bytes or split the list"
            )
        bits_df = keys_df.select(
            F.explode(_bit_positions(F.col("key"), depth, num_hashes, num_words)).alias(
                "bit"
            )
        )
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), _bit_offset(F.col("bit"))
        )
        words_by_index = dict(
            bits_df.groupBy(_word_index(F.col("bit"))).agg(F.bit_or(mask)).collect()
        )
        return cls(
            depth, num_hashes, tuple(words_by_index.get(i, 0) for i in range(num_words))
        )

    def passes(self, key: Column) -> Column:
        """Test whether the filter might contain `key`. False positives are possible; false negatives are not."""
        bitset = constant_array(self.words, "bigint")
        bits = _bit_positions(key, self.depth, self.hashes, len(self.words))
        return F.forall(
            bits,
            lambda bit: F.getbit(F.get(bitset, _word_index(bit)), _bit_offset(bit))
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys in the universe it was built from. Other keys may be false positives."""

    levels: tuple[Level, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
    ) -> "BloomCascade":
        """Build a cascade from the `key` columns of `members_df` and `universe_df`.

        Either input may be empty or contain duplicates. Level 0 is sized to produce about as many false positives
        as there are members, so the universe is only scanned, never shuffled, and the cascade grows linearly with
        the member count but only logarithmically with the universe. The cascade is embedded in the query plan;
        a `ValueError` is raised if it would exceed `max_bytes`.
        """
        members_df = members_df.select("key").dropna()
        num_keys = members_df.count()
        if not num_keys:
            return cls(())
        error_rate = min(DEEP_LEVEL_ERROR_RATE, num_keys / max(1, universe_df.count()))
        levels = [Level.holding(members_df, num_keys, error_rate, 0, max_bytes)]

        candidates_df = universe_df.filter(levels[0].passes(F.col("key"))).select(
            "key", F.lit(False).alias("listed")
        )
        combined_df = candidates_df.dropna().unionByName(
            members_df.withColumn("listed", F.lit(True))
        )
        unresolved_df = stored(
            combined_df.groupBy("key").agg(F.max("listed").alias("listed"))
        )
        while True:
            max_bytes -= 8 * len(levels[-1].words)
            false_positives_df = unresolved_df.filter(
                F.col("listed") == (len(levels) % 2 == 0)
            )
            num_keys = false_positives_df.count()
            if not num_keys:
                return cls(tuple(levels))
            levels.append(
                Level.holding(
                    false_positives_df,
                    num_keys,
                    DEEP_LEVEL_ERROR_RATE,
                    len(levels),
                    max_bytes,
                )
            )
            unresolved_df = unresolved_df.filter(levels[-1].passes(F.col("key")))

    def contains(self, key: Column) -> Column:
        """Return a boolean column indicating whether `key` is a member. Null keys evaluate to false."""
        is_member = F.when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)

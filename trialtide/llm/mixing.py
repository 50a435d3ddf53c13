"""Mix sources to target weights by allocating fixed-size blocks of words proportionally.

Each source's documents are shuffled with a seed and treated as a circular word sequence split into blocks. The
Sainte-Laguë method allocates a whole number of blocks from each source to every shard. The seed also selects each
source's starting block, from which shards read consecutively. As a result, every block is equally likely to be
sampled, none repeats until all have been used, and only documents at quota boundaries are split.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.llm.apportionment import allocate_capped_targets, sainte_lague
from trialtide.llm.corpus import (
    document_key,
    uniform_hash,
    deduplicate_by_document_key,
    text_or_empty,
    word_count,
)
from trialtide.operators.joins import lookup_join
from trialtide.operators.ordered import with_running_totals
from trialtide.runtime import create_local_df, stored

SourceWeights = (
    Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus word count, using each word at most `max_repeats` times.

    One row per source is collected to the driver, so more than `max_sources` sources is an error.
    """

    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 16
    shard_blocks: int = 1 << 16
    max_sources: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    `documents` has columns `document`, `source`, `size`, `source_size` and `target`. `spans` has one row per
    contiguous word range that a `shard` samples from a document; `spans.with_span_texts` resolves them to text.
    """

    documents: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with a `taken` column counting the words sampled from each, including repeats."""
        sampled_words = self.spans.groupBy("document").agg(
            F.sum("words").alias("taken")
        )
        return self.documents.join(sampled_words, "document", "left").fillna(
            0, ["taken"]
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per time it is sampled, with all columns unchanged.

        At most two documents per source are partially sampled; their counts are rounded to the nearest integer.
        """
        repeat_count = F.round(F.try_divide("taken", "size")).cast("int")
        counts = (
            self.taken()
            .select("document", repeat_count.alias("times"))
            .filter("times > 0")
        )
        repeated = F.explode(F.array_repeat("row", F.col("times"))).alias("row")
        return (
            deduplicate_by_document_key(docs)
            .join(counts, "document")
            .select(repeated)
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame, weights: SourceWeights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Deterministically assign document word spans to shards. Only sizes are shuffled, not texts.

    `weights` is either a mapping from source to weight (default 0) or a function of all sources in code point order.
    Null counts as a source and sorts last. Rows with the same id and text are deduplicated, keeping the minimum
    source. Null and empty texts have size 0 and are never sampled. Other columns are ignored.
    """
    row_sizes = docs.select(
        document_key().alias("document"),
        "source",
        word_count(text_or_empty()).alias("size"),
    )
    sizes = stored(
        row_sizes.groupBy("document", "size").agg(F.min("source").alias("source"))
    )
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(config.max_sources + 1)
    )
    if len(totals) > config.max_sources:
        raise ValueError(
            f"there are over {config.max_sources} sources; group them or raise max_sources"
        )

    names = [name for name, _ in totals]
    source_sizes = np.array([size for _, size in totals], np.int64)
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    caps = config.max_repeats * source_sizes
    allocator = _BlockAllocator(
        allocate_capped_targets(
            source_weights, caps, config.budget * source_sizes.sum()
        ),
        caps,
        config,
    )
    source_stats = (
        source_sizes.tolist(),
        allocator.targets.tolist(),
        allocator.words_before(allocator.shards).tolist(),
    )
    sources = create_local_df(
        docs.sparkSession,
        zip(names, range(len(names)), *source_stats),
        "name string, source_no int, source_size bigint, target double, drawn bigint",
    )
    documents = sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    spans = _split_by_quota(
        _sample_documents(documents, config),
        allocator.quotas(docs.sparkSession),
        allocator.shards,
    )
    return MixPlan(
        documents.select("document", "source", "size", "source_size", "target"), spans
    )


@dataclass(frozen=True)
class _BlockAllocator:
    """Allocates blocks to sources in proportion to their `targets`. `seats` is the total number of blocks."""

    targets: np.ndarray
    caps: np.ndarray
    recipe: MixConfig

    @property
    def seats(self) -> int:
        return round(self.targets.sum() / self.recipe.block_words) or int(
            self.targets.any()
        )

    @property
    def shards(self) -> int:
        return max(1, -(-self.seats // self.recipe.shard_blocks))

    def words_before(self, shard: int) -> np.ndarray:
        """Return each source's word count across all earlier shards. Blocks are truncated only at the source's cap."""
        block_size = self.recipe.block_words
        num_blocks = min(shard * self.recipe.shard_blocks, self.seats)
        return np.minimum(
            block_size
            * sainte_lague(self.targets, num_blocks, -(-self.caps // block_size)),
            self.caps,
        )

    def quotas(self, spark: SparkSession) -> DataFrame:
        """Return the range of `drawn` words for each shard and source. Shards are computed in parallel."""

        def compute_quotas(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = self.words_before(self.shards)
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                keys = {
                    "shard": np.full(len(totals), shard),
                    "source_no": np.arange(len(totals), dtype=np.int32),
                }
                bounds = {
                    "quota_start": self.words_before(shard),
                    "quota_stop": self.words_before(shard + 1),
                }
                yield pa.record_batch({**keys, **bounds, "drawn": totals})

        schema = "shard bigint, source_no int, quota_start bigint, quota_stop bigint, drawn bigint"
        shards = spark.range(
            self.shards,
            numPartitions=min(self.shards, spark.sparkContext.defaultParallelism),
        )
        return stored(
            shards.mapInArrow(compute_quotas, schema).filter("quota_start < quota_stop")
        )


def _sample_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled document and epoch, with `start` and `stop` offsets in its source's sampled words."""
    shuffled = documents.filter("size > 0 AND drawn > 0").withColumn(
        "order", uniform_hash(config.seed, "document")
    )
    cumulative = with_running_totals(
        shuffled.drop("name", "target"), ["order", "document"], ["size"], ["source_no"]
    )
    first_block = F.floor(
        uniform_hash(config.seed, "source") * F.col("source_size") / config.block_words
    )
    epochs = cumulative.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(config.max_repeats)))
    )
    offset = F.col("size_running") - F.col("size") - first_block * config.block_words
    epochs = epochs.withColumn("origin", offset + F.col("turn") * F.col("source_size"))
    clipped = {
        "start": F.greatest("origin", F.lit(0)),
        "stop": F.least(F.col("origin") + F.col("size"), "drawn"),
    }
    return epochs.withColumns(clipped).filter("start < stop")


def _split_by_quota(
    samples: DataFrame, quotas: DataFrame, num_shards: int
) -> DataFrame:
    """Intersect sample and quota intervals using a bucketed range join, with buckets roughly the size of a quota."""

    def bucket_id(offset: Column) -> Column:
        return F.call_function("div", offset, F.ceil(F.col("drawn") / num_shards))

    def explode_buckets(start: str, stop: str) -> Column:
        return F.explode(
            F.sequence(bucket_id(F.col(start)), bucket_id(F.col(stop) - 1))
        ).alias("stretch")

    pairs = lookup_join(
        samples.select("*", explode_buckets("start", "stop")),
        quotas.select("*", explode_buckets("quota_start", "quota_stop")).drop("drawn"),
        ["source_no", "stretch"],
    )
    start = F.greatest("start", "quota_start")
    stop = F.least("stop", "quota_stop")
    span = (start - F.col("origin")).alias("first_word"), (stop - start).alias("words")
    overlapping = pairs.filter((start < stop) & (bucket_id(start) == F.col("stretch")))
    return overlapping.select("shard", "source", "document", "size", *span)

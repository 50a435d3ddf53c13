"""Pack documents into training sequences using constrained best-fit bin packing.

Only documents longer than a sequence are split. Chunks are hash-partitioned into pools of a fixed expected size,
so large sources and duplicate groups do not cause task skew. Each pool is packed independently.
"""

from bisect import bisect_left, insort
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.corpus import (
    document_key,
    normalize_whitespace,
    text_or_empty,
    word_count,
)
from trialtide.llm.spans import with_span_texts
from trialtide.runtime import stored


@dataclass(frozen=True)
class PackingConstraints:
    """Limits each sequence to `capacity` words from at most `max_sources` sources.

    A sequence never contains two chunks from the same duplicate cluster, or both sources of a pair in `apart`.
    """

    capacity: int = 2048
    max_sources: int = 4
    apart: tuple[tuple[str | None, str | None], ...] = ()
    pool_pieces: int = 4096
    seed: int = 0


@dataclass
class _Bin:
    sources: int = 0
    clusters: int = 0


def _assign_bitmasks(values: Sequence[Hashable]) -> dict:
    """Map each distinct value to a unique bit, so the bitmaps have no collisions."""
    return {value: 1 << index for index, value in enumerate(dict.fromkeys(values))}


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    constraints: PackingConstraints,
) -> list[tuple[int, int]]:
    """Pack items in the given order and return the (bin id, offset) of each.

    Bins are kept sorted by remaining capacity. The search starts at the fullest bin that fits the item and scans
    forward until a bin satisfies the constraints.
    """
    source_bits = _assign_bitmasks(sources)
    cluster_bits = _assign_bitmasks(clusters)
    exclusions = dict.fromkeys(source_bits, 0)
    for left, right in constraints.apart:
        if left in exclusions and right in exclusions:
            exclusions[left] |= source_bits[right]
            exclusions[right] |= source_bits[left]

    bins, open_bins, placements = [], [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        excluded_bits = exclusions[source]
        for index in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            candidate = bins[open_bins[index][1]]
            conflict = (
                candidate.clusters & cluster_bit or candidate.sources & excluded_bits
            )
            if (
                not conflict
                and (candidate.sources | source_bit).bit_count()
                <= constraints.max_sources
            ):
                remaining, bin_id = open_bins.pop(index)
                break
        else:
            remaining = constraints.capacity
            bin_id = len(bins)
            bins.append(_Bin())
        bins[bin_id].sources |= source_bit
        bins[bin_id].clusters |= cluster_bit
        placements.append((bin_id, constraints.capacity - remaining))
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return placements


def pack_documents(
    docs: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: Column | None = None,
) -> DataFrame:
    """Return one row per chunk: `words` words of a `document` starting at `first_word`, at `offset` in `sequence_id`.

    Every word of every row is placed exactly once; duplicate rows are numbered by `copy_no`. `cluster` identifies a
    row's duplicate cluster. If it is null or omitted, rows are clustered by whitespace-normalized text.
    Null counts as a regular source, texts without words produce no chunks, and size ties are broken by id. Other
    columns are ignored. Only sizes are shuffled, not texts.
    """
    default_cluster = F.xxhash64(F.trim(normalize_whitespace(text_or_empty())))
    row_sizes = docs.select(
        document_key().alias("document"),
        "source",
        (
            default_cluster
            if cluster is None
            else F.nvl2(cluster, F.xxhash64(cluster), default_cluster)
        ).alias("cluster"),
        word_count(text_or_empty()).alias("size"),
    )
    documents = stored(
        row_sizes.groupBy(*row_sizes.columns).agg(F.count("*").alias("copies"))
    ).filter("size > 0")
    chunks = (
        documents.withColumn(
            "copy_no", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        .withColumn(
            "first_word",
            F.explode(
                F.sequence(F.lit(0), F.col("size") - 1, F.lit(constraints.capacity))
            ),
        )
        .withColumn(
            "words",
            F.least(F.col("size") - F.col("first_word"), F.lit(constraints.capacity)),
        )
        .drop("copies")
    )
    num_pools = max(1, round(chunks.count() / constraints.pool_pieces))
    pool_id = F.pmod(
        F.xxhash64(F.lit(constraints.seed), "document", "copy_no", "first_word"),
        F.lit(num_pools),
    )
    template = chunks.withColumns(
        {
            "sequence_id": F.lit(None).cast("bigint"),
            "offset": F.lit(None).cast("bigint"),
        }
    )

    def pack(pool_chunks: pa.Table) -> pa.Table:
        return _pack_pool(pool_chunks, constraints)

    return (
        chunks.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack, template.schema)
    )


def _pack_pool(chunks: pa.Table, constraints: PackingConstraints) -> pa.Table:
    tiebreakers = (
        ".document.doc_id",
        ".document.text_hash",
        "source",
        "cluster",
        "copy_no",
        "first_word",
    )
    chunks = chunks.sort_by(
        [("words", "descending"), *((name, "ascending") for name in tiebreakers)]
    )
    placements = pack_best_fit(
        *(chunks[name].to_pylist() for name in ("words", "source", "cluster")),
        constraints
    )
    base_id = chunks["pool"][0].as_py() << 32
    chunks = chunks.drop_columns("pool").append_column(
        "sequence_id", [[base_id + bin_id for bin_id, _ in placements]]
    )
    return chunks.append_column("offset", [[offset for _, offset in placements]])


def assemble_sequences(chunks: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with total `words` and its chunks' ordered `doc_ids`, `lengths` and `texts`."""
    parts = F.struct("offset", "document.doc_id", "words", "text")
    grouped = with_span_texts(stored(chunks), docs).groupBy("sequence_id")
    return grouped.agg(
        F.sum("words").alias("words"),
        F.sort_array(F.collect_list(parts)).alias("parts"),
    ).select(
        "sequence_id",
        "words",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.words").alias("lengths"),
        F.col("parts.text").alias("texts"),
    )

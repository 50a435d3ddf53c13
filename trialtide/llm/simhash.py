"""SimHash near-duplicate detection. Documents are grouped by connected components of similar fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.anchor_points import CELL_SIZE, find_hamming_edges
from trialtide.llm.components import connected_components, min_per_component
from trialtide.llm.corpus import (
    document_key,
    deduplicate_by_document_key,
    text_or_empty,
)
from trialtide.operators.joins import lookup_join
from trialtide.runtime import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLES_PER_CHUNK = 60_000


def compute_simhash(text: bytes, shingle_size: int) -> bytes:
    """Return an 8-byte fingerprint of the bits set in more than half of the text's XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(shingle_size: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full `text` as a bigint, lowercasing ASCII letters only.

    Shingles are weighted by frequency. A text shorter than a shingle forms one shingle; one without words hashes to 0.
    """

    def hash_batch(texts):
        return pa.array(
            np.frombuffer(
                b"".join(compute_simhash(text.as_py(), shingle_size) for text in texts),
                np.int64,
            )
        )

    return F.arrow_udf(hash_batch, "bigint")(text_or_empty().cast("binary"))


def simhash_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each input row's `document` key, its `fingerprint`, and the key of its group's `first` document.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null, empty and blank texts have
    fingerprint 0 and are matched normally. The first document has the smallest id, nulls last. Fingerprints are
    deduplicated before the search, which avoids enumerating all pairs. Other columns are ignored.
    """
    fingerprints = stored(
        docs.select(
            document_key().alias("document"), simhash(shingle_size).alias("fingerprint")
        )
    )
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct, max_distance, cell_size)
    )
    canonical = min_per_component(
        distinct.toDF("node", "first"), components, "first"
    ).toDF("fingerprint", "first")
    return lookup_join(fingerprints, canonical, ["fingerprint"]).select(
        "document", "fingerprint", "first"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the first row of each `simhash_groups` group, with all columns unchanged. Also drops exact duplicates."""
    groups = simhash_groups(docs, shingle_size, max_distance)
    canonical = groups.filter(F.col("document") == F.col("first"))
    return (
        deduplicate_by_document_key(docs)
        .join(canonical, "document", "left_semi")
        .select("row.*")
    )

"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008), using only SQL expressions.

A signature is a stopword (the anchor) plus the chain of content words that follows it. Stopwords are frequent in
prose and rare in menus and link lists, so signatures capture a page's main content rather than its boilerplate.
A long run without anchors, such as prose in another language, would be missed, so each of its words acts as an anchor.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.expressions import bind_once, to_hex64, positions

# Articles, conjunctions, prepositions and forms of "to be" in English, German, French and Spanish.
COMMON_WORDS = (
    "a an the and of to in is are was be that this it for with as on by from "
    "der die das den dem des ein eine und von zu mit für auf im ist "
    "le la les un une et de du en est que qui dans pour sur "
    "el los las una y del por con para se"
)
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_START_TOKEN = "<start>"


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings. A chain has `chain` words, taking every `distance`th content word after one of the `anchors`.

    In a run of `stretch` or more words without an anchor, a chain starts at every word.
    """

    anchors: tuple[str, ...] = tuple(COMMON_WORDS.split())
    distance: int = 1
    chain: int = 3
    stretch: int = 20

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct signature hashes of the full text, ignoring case and punctuation.

        The start of the text also acts as an anchor, as does every word of a long run or entire text without
        anchors. A text without letters or digits uses its own hash as its only signature, so the result is never
        empty. Null is treated as empty text.
        """
        text = F.coalesce(text, F.lit(""))
        hashes = bind_once(
            F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0), self._chains
        )
        return F.when(
            text.rlike(_TERM_PATTERN), F.sort_array(F.array_distinct(hashes))
        ).otherwise(F.array(F.xxhash64(text)))

    def _chains(self, words: Column) -> Column:
        def hash_chain(anchor: Column, content: Column, offset: Column) -> Column:
            chain_words = (
                F.get(content, offset + (self.distance * step - 1))
                for step in range(1, self.chain + 1)
            )
            return F.xxhash64(anchor, *chain_words)

        def build_signatures(content: Column, anchor_indices: Column) -> Column:
            def hash_unanchored_run(stop: Column, i: Column) -> Column:
                start = F.coalesce(F.get(anchor_indices, i - 1) + 1, F.lit(0))
                is_long = stop - start >= F.least(F.size(words), F.lit(self.stretch))
                run_indices = F.when(
                    is_long & (stop > start), F.sequence(start, stop - 1)
                ).otherwise(F.array())
                return F.transform(
                    run_indices,
                    lambda pos: hash_chain(F.get(words, pos), content, pos - i + 1),
                )

            # Anchor i at position pos is preceded by pos - i content words.
            anchored = F.transform(
                anchor_indices,
                lambda pos, i: hash_chain(F.get(words, pos), content, pos - i),
            )
            unanchored = F.flatten(
                F.transform(
                    F.array_append(anchor_indices, F.size(words)), hash_unanchored_run
                )
            )
            return F.concat(
                F.array(hash_chain(F.lit(_START_TOKEN), content, F.lit(0))),
                anchored,
                unanchored,
            )

        content_words = F.filter(words, lambda word: ~word.isin(*self.anchors))
        anchor_positions = F.filter(
            positions(F.size(words)), lambda pos: F.get(words, pos).isin(*self.anchors)
        )
        return bind_once(
            content_words,
            lambda content: bind_once(
                anchor_positions, lambda indices: build_signatures(content, indices)
            ),
        )


def length_partition(size: Column, threshold: float) -> Column:
    """Return the partition for a set size. Sets with similarity >= `threshold` get the same or adjacent partitions."""
    return F.floor(F.log(size) / (1e-9 - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below `threshold`, which must be positive.

    The intersection is skipped when the sets' length partitions or sizes already rule out a match.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    is_adjacent = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    )

    def compute_similarity(overlap: Column) -> Column:
        jaccard = overlap / (min_size + max_size - overlap)
        return F.when(jaccard >= threshold, jaccard).otherwise(0.0)

    is_candidate = is_adjacent & (min_size / max_size >= threshold)
    return F.when(
        is_candidate,
        bind_once(F.size(F.array_intersect(left, right)), compute_similarity),
    ).otherwise(0.0)


def format_fingerprint(signatures: Column) -> Column:
    """Format a signature set as a string of 16 hex digits per signature."""
    return F.array_join(
        F.transform(signatures, lambda signature: to_hex64(signature)), ""
    )


def compare_versions(
    docs: DataFrame,
    versions: Mapping[str, str],
    threshold: float,
    config: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Add the `fingerprint` of each row's `text`, and compare it with other texts in the same row.

    For each name and text column in `versions`, adds `<name>_fingerprint` and `near_<name>`, the `pruned_jaccard`
    score. Identical texts, including null and empty ones, have equal fingerprints and a similarity of 1. Duplicate
    rows are kept, existing columns with these names are replaced, and no shuffle is needed.
    """
    text_cols = {"fingerprint": "text"} | {
        f"{name}_fingerprint": column for name, column in versions.items()
    }
    doc_signatures = docs.withColumns(
        {name: config.signatures(F.col(column)) for name, column in text_cols.items()}
    )
    reference = F.col("fingerprint")
    scores = {
        f"near_{name}": pruned_jaccard(
            reference, F.col(f"{name}_fingerprint"), threshold
        )
        for name in versions
    }
    return doc_signatures.withColumns(scores).withColumns(
        {name: format_fingerprint(F.col(name)) for name in text_cols}
    )

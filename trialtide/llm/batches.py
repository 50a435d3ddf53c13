"""NumPy views of the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `limit` each. A heavier item gets a slice of its own."""
    totals = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(totals):
        stop = max(
            start + 1,
            int(
                np.searchsorted(totals, totals[start] - weights[start] + limit, "right")
            ),
        )
        yield slice(start, stop)
        start = stop


def text_chunks(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Runs of whole texts, nulls as empty, so that working memory does not follow the batch size."""
    texts = texts.fill_null("")
    yield from (
        texts[rows]
        for rows in slices_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)
    )
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system. A reused worker would otherwise hold its peak for all later tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of all runs, one run after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by `key` anew, so that none ends within a group. Groups must be bounded."""
    waiting = []
    for batch in batches:
        rows = pa.concat_batches([*waiting, batch])
        last_group = group_bounds(rows[key].to_numpy())[-2]
        waiting = [rows[last_group:]]
        if last_group:
            yield rows[:last_group]
    yield from (rows for rows in waiting if len(rows))


def split_words(
    texts: pa.Array, keep_case: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, by default with A to Z in lower case, and the number of each one's text."""
    pieces = pc.ascii_split_whitespace(texts if keep_case else pc.ascii_lower(texts))
    words = pieces.flatten()
    text_no = pc.list_parent_indices(pieces)
    filled = pc.not_equal(pc.binary_length(words), 0)
    if filled.false_count:
        words = words.filter(filled)
        text_no = text_no.filter(filled)
    return words, text_no.to_numpy()


@dataclass(frozen=True)
class Words:
    """The words of some texts, with A to Z in lower case, as positions in a list of the distinct words."""

    distinct: pa.Array
    codes: np.ndarray
    text_no: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, text_no = split_words(texts)
        coded = words.dictionary_encode()
        return cls(coded.dictionary, coded.indices.to_numpy(), text_no, len(texts))

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Each text's sum of one value per word; without values, its number of words."""
        return np.bincount(self.text_no, values, self.texts)

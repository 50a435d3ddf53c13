"""Language-agnostic text quality features based on character classes, word statistics and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trialtide.llm.batches import Words, text_chunks

CHUNK_BYTES = 1 << 20
# Byte classes, each with its own share feature. Unlisted bytes count as control characters.
BYTE_KINDS = {
    "control": b"",
    "space": b" \t\r",
    "line_break": b"\n",
    "small_letter": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "full_stop": b".",
    "exclamation": b"!?",
    "punctuation": b",;:'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
WORD_FEATURES = (
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_pair_share",
)
FEATURES = (*(f"{kind}_share" for kind in BYTE_KINDS), *WORD_FEATURES)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text. All features are 0 for a null or empty text."""
    parts = [
        np.hstack([_byte_shares(chunk), _word_features(chunk)])
        for chunk in text_chunks(texts, CHUNK_BYTES)
    ]
    return np.vstack([np.empty((0, len(FEATURES))), *parts])


def _byte_shares(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.intp)
    for class_idx, byte_values in enumerate(BYTE_KINDS.values()):
        byte_to_class[list(byte_values)] = class_idx
    sizes = pc.binary_length(texts).to_numpy()
    text_bytes = np.frombuffer(
        b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
    )
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(BYTE_KINDS), sizes
    ) + byte_to_class.take(text_bytes)
    counts = np.bincount(bin_indices, minlength=len(texts) * len(BYTE_KINDS)).reshape(
        len(texts), -1
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _word_features(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    lengths = pc.binary_length(words.distinct).to_numpy().take(words.codes)
    # A term is a distinct (text, word) pair.
    terms, term_ids, term_counts = np.unique(
        words.text_no << 32 | words.codes, return_inverse=True, return_counts=True
    )
    term_to_text = terms >> 32
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_to_text, term_counts)

    same_text = words.text_no[1:] == words.text_no[:-1]
    left_ids = term_ids[:-1][same_text]
    right_ids = term_ids[1:][same_text]
    bigrams = np.sort(left_ids << 32 | right_ids)
    repeated_left_ids = bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 32

    word_counts = words.per_text()
    totals = (
        words.per_text(lengths),
        words.per_text(lengths <= SHORT_WORD_BYTES),
        words.per_text(lengths >= LONG_WORD_BYTES),
        np.bincount(term_to_text, minlength=len(texts)),
        max_term_counts,
        np.bincount(
            term_to_text[left_ids[left_ids == right_ids]], minlength=len(texts)
        ),
        np.bincount(term_to_text[repeated_left_ids], minlength=len(texts)),
    )
    return np.column_stack(
        [word_counts, *(total / np.maximum(word_counts, 1) for total in totals)]
    )

"""Subword tokenization with a pretrained byte-level BPE vocabulary. The vocabulary is loaded, never trained."""

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from trialtide.llm.batches import Words

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORDS_PER_CALL = 20_000
# Words are encoded with their leading space. BPE merging is quadratic, so very long words are encoded in chunks.
_PRETOKEN_PATTERN = r" ?[^ ]{1,64}"


@dataclass(frozen=True)
class Vocabulary:
    """Subword bytes indexed by token id. An additional id, `end`, is the end-of-text token."""

    subwords: tuple[bytes, ...]

    @classmethod
    def read(cls, rank_file: str | None = None) -> "Vocabulary":
        """Read a tiktoken rank file, by default from `TOKENIZER_DIR`. Executors do not need access to the file."""
        with open(
            rank_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE),
            "rb",
        ) as lines:
            ranked = sorted(
                (int(rank), base64.b64decode(subword))
                for subword, rank in map(bytes.split, lines)
            )
        return cls(tuple(subword for _, subword in ranked))

    @property
    def end(self) -> int:
        return len(self.subwords)


class Encoder:
    """Encodes words as token ids, packed into bytes that `unpack_ids` can read."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {subword: rank for rank, subword in enumerate(vocabulary.subwords)}
        self.tokenizer = tiktoken.Encoding(
            "words", pat_str=_PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.opens_word = np.array(
            [subword.startswith(b" ") for subword in vocabulary.subwords]
        )
        self.end = np.array(vocabulary.end, np.min_scalar_type(vocabulary.end))

    def spell(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word."""
        chunks = (
            self._spell(words[start : start + WORDS_PER_CALL])
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        return pa.chunked_array(list(chunks), pa.binary()).combine_chunks()

    def _spell(self, words: pa.Array) -> pa.Array:
        tokens = self.tokenizer.encode_ordinary(
            " ".join(["", *words.to_numpy(zero_copy_only=False)])
        )
        ids = np.array(tokens, self.end.dtype)
        offsets = (
            np.append(np.flatnonzero(self.opens_word.take(ids)), len(ids)).astype(
                np.int32
            )
            * ids.itemsize
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, (offsets, ids))]
        )

    def encode(self, words: Words, encodings: pa.Array) -> pa.Array:
        """Return each text's packed token ids plus the end-of-text id, given the `encodings` of the distinct words."""
        counts = words.per_text()
        encodings = pa.concat_arrays([encodings, pa.array([self.end.tobytes()])])
        encoded_words = encodings.take(
            np.insert(words.codes, np.cumsum(counts), len(words.distinct))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(counts + 1)), encoded_words
            ),
            b"",
        )


def unpack_ids(packed: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the encoded texts and the token count of each text."""
    id_type = np.min_scalar_type(end_id)
    lengths = pc.binary_length(packed).to_numpy().astype(np.int64) // id_type.itemsize
    return np.frombuffer(b"".join(packed.to_pylist()), id_type), lengths

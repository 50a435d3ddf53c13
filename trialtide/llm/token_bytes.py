"""Vectorized hashing and searching of millions of short strings, directly on Arrow buffers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from trialtide.llm.batches import concat_ranges

# The fractional part of the golden ratio, scaled to 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers. The mapping is bijective, so distinct inputs never collide."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= _HASH_MULTIPLIER
    return mixed


@dataclass(frozen=True)
class TokenBytes:
    """Non-empty tokens stored as contiguous UTF-8 `data`, with `offsets` marking the token boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array) -> "TokenBytes":
        tokens = tokens.cast(pa.large_binary())
        _, offsets, data = tokens.buffers()
        offsets = np.frombuffer(offsets, np.int64)[tokens.offset :][: len(tokens) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def has_digit(self) -> np.ndarray:
        """Return a boolean mask of the tokens that contain an ASCII digit."""
        digit_offsets = np.flatnonzero(
            (self.data >= ord("0")) & (self.data <= ord("9"))
        )
        mask = np.zeros(len(self.offsets) - 1, bool)
        mask[np.searchsorted(self.offsets, digit_offsets, "right") - 1] = True
        return mask

    def hashes(self) -> np.ndarray:
        """Compute an unsigned 64-bit hash of each token by summing the hashes of all its 8-byte blocks."""
        windows = sliding_window_view(np.pad(self.data, (0, 8)), 8).view("<u8")[:, 0]

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            blocks = windows[starts] << excess_bits >> excess_bits
            return mix64(mix64(blocks) + remaining_bytes.view(np.uint64))

        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        hashes = hash_blocks(starts, sizes)
        long_idx = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_idx] - 1) // 8
        token_idx = np.repeat(long_idx, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_blocks)
        np.add.at(
            hashes,
            token_idx,
            hash_blocks(starts[token_idx] + offsets, sizes[token_idx] - offsets),
        )
        return hashes

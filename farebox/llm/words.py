"""Vectorized word splitting and hashing over the bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farebox.llm.batches import mix64

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(_LANE_BYTES + 1)], np.uint64
)


class TextBytes(NamedTuple):
    """Concatenated UTF-8 texts and their start ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "TextBytes":
        """Return a zero-copy view of an array of non-null strings."""
        binary = texts.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
        return TextBytes(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def split(self) -> "Words":
        """Split the texts on ASCII whitespace."""
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        mid_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
            : len(in_word) + 1
        ]
        mid_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` holds the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of its 8-byte lane hashes, each keyed by the remaining length."""
        padded = np.concatenate([self.data, np.zeros(_LANE_BYTES, np.uint8)])
        lanes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_lanes(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            key = remaining.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            return mix64(
                mix64(lanes[starts] & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)])
                + key
            )

        lengths = self.ends - self.starts
        hashes = hash_lanes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > _LANE_BYTES)
        extra_lanes = (lengths[long_words] - 1) // _LANE_BYTES
        lane_offsets = np.cumsum(extra_lanes) - extra_lanes
        word_idx = np.repeat(long_words, extra_lanes)
        starts = self.starts[word_idx] + _LANE_BYTES * (
            np.arange(len(word_idx)) - np.repeat(lane_offsets, extra_lanes) + 1
        )
        hashes[long_words] += np.add.reduceat(
            hash_lanes(starts, self.ends[word_idx] - starts), lane_offsets
        )
        return hashes

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        data = self.data.tobytes()
        starts = self.starts[indices].tolist()
        ends = self.ends[indices].tolist()
        return [data[start:end].decode() for start, end in zip(starts, ends)]

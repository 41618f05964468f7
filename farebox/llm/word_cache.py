"""Per-word token id cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from farebox.llm.batches import lengths_to_offsets, concat_ranges
from farebox.llm.words import Words

# The concatenated token ids of a batch of words, and the number of ids per word.
Encoded = tuple[Sequence[int], Sequence[int]]

_ENTRY_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("length", np.int32)]
)


class WordCache:
    """Caches token ids by 64-bit word hash, in arrays of at most about 100 MB.

    Each word has two candidate slots and evicts an existing entry if both are occupied. The cache is cleared when it
    holds more than ``max_ids`` ids.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Encoded]],
        slots: int = 1 << 22,
        max_ids: int = 1 << 23,
    ) -> None:
        self._encode_words = encode_words
        self._max_ids = max_ids
        self._entries = np.zeros(slots, _ENTRY_DTYPE)
        self._ids = np.zeros(max_ids, np.int32)
        self._used = 0

    def encode(self, words: Words) -> pa.ListArray:
        """Return the token ids of each text by concatenating the ids of its words."""
        hashes = words.hashes()
        entries = self._entries.take(self._slots(hashes))
        primary_misses = np.flatnonzero(entries["hash"] != hashes)
        entries[primary_misses] = self._entries.take(
            self._slots(hashes[primary_misses] >> 32)
        )
        if len(misses := np.flatnonzero(entries["hash"] != hashes)):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            entries[misses] = self._admit(
                new_hashes, words.strings(misses[first_indices])
            ).take(inverse)
        ids = self._ids[concat_ranges(entries["start"], entries["length"])]
        if self._used > self._max_ids:
            self._entries.fill(0)
            self._ids, self._used = np.zeros(self._max_ids, np.int32), 0
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(entries["length"])[words.offsets], pa.int32()),
            ids,
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (len(self._entries) - 1)).astype(np.intp)

    def _admit(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        """Tokenize uncached words, insert them into the cache and return their entries."""
        ids, lengths = (
            np.concatenate(parts).astype(np.int32)
            for parts in zip(*self._encode_words(words))
        )
        entries = np.zeros(len(words), _ENTRY_DTYPE)
        entries["hash"], entries["start"], entries["length"] = (
            hashes,
            self._used + lengths_to_offsets(lengths)[:-1],
            lengths,
        )
        end = self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[self._used : end], self._used = ids, end
        primary_slots = self._slots(hashes)
        secondary_slots = self._slots(hashes >> 32)
        self._entries[
            np.where(
                self._entries["hash"][primary_slots] == 0,
                primary_slots,
                secondary_slots,
            )
        ] = entries
        return entries

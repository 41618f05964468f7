"""Multi-pattern search that uses a suffix array to find all occurrences of many short patterns in one text."""

from collections.abc import Sequence

import numpy as np

from farebox.llm import batches

SEPARATOR = 0x110000


def to_code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate strings into an array of code points and return it with their start offsets.

    Each string is terminated by ``SEPARATOR``, which is outside the Unicode range.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    starts = batches.lengths_to_offsets(lengths + 1)
    text = np.full(starts[-1], SEPARATOR, np.int32)
    text[batches.concat_ranges(starts[:-1], lengths)] = np.frombuffer(
        "".join(strings).encode("utf-32-le"), "<i4"
    )
    return text, starts


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` characters, using prefix doubling."""
    keys, width = text.astype(np.int64), 1
    while width < depth:
        ranks = np.unique(keys, return_inverse=True)[1] + 1
        keys = ranks * (len(text) + 1)
        keys[:-width] += ranks[width:]
        width *= 2
    return np.argsort(keys)


class PatternSet:
    """A set of non-empty search patterns."""

    def __init__(self, patterns: Sequence[str]) -> None:
        self._characters, self._starts = to_code_points(patterns)
        self.lengths = np.diff(self._starts) - 1

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match in a text produced by ``to_code_points``.

        Suffixes that start with a pattern are contiguous in the suffix array. Each character of the pattern
        narrows that range with two binary searches, vectorized across all patterns.
        """
        max_length = self.lengths.max(initial=0)
        suffixes = build_suffix_array(text, max_length)
        low = np.zeros_like(self.lengths)
        high = np.full_like(self.lengths, len(text))
        for depth in range(max_length):
            active = np.flatnonzero((self.lengths > depth) & (low < high))
            targets = self._characters[self._starts[active] + depth]
            low[active] = _lower_bound(
                text[depth:], suffixes, targets, low[active], high[active]
            )
            high[active] = _lower_bound(
                text[depth:], suffixes, targets + 1, low[active], high[active]
            )
        return suffixes[batches.concat_ranges(low, high - low)], np.repeat(
            np.arange(len(low)), high - low
        )


def _lower_bound(
    text: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each range of ``suffixes`` for the first suffix whose leading character is at least its target."""
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_less = text[suffixes[mid]] < targets[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
    return low

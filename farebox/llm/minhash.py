"""Word shingling and b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.llm import batches
from farebox.llm.words import TextBytes

_SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: array<long>, buckets: array<long>>"
_SHINGLE_CACHE_SIZE = 1 << 15
_MARGIN_STD_DEVS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters. A signature stores the low ``bits`` bits of each of ``hashes`` MinHash values.

    Each of the ``bands`` LSH bands hashes ``band_rows`` full-width values into a bucket. With the defaults, two texts
    with similarity 0.75 share no bucket with a probability of about 2e-6, which drops quickly as similarity increases.
    """

    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    bands: int = 48
    band_rows: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "Signatures must fill whole 64-bit words with 1, 2, 4 or 8 bits per minimum"
            )
        if self.bands * self.band_rows > self.hashes:
            raise ValueError("The bands need more minima than there are hashes")

    def sketch(self, text_col: str) -> Column:
        """Return a struct with the shingle set's size, 128-bit digest, packed signature and LSH buckets."""
        return batches.map_text_batches(self._sketches, _SKETCH_SCHEMA, text_col)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two packed signatures using bit counts, correcting for random collisions."""
        low_bit_mask = F.lit(
            -1 if self.bits == 1 else (2**64 - 1) // (2**self.bits - 1)
        ).cast("long")

        def count_mismatches(word_index: int) -> Column:
            diff_bits = left[word_index].bitwiseXOR(right[word_index])
            mismatch_bits = reduce(
                Column.bitwiseOR,
                [F.shiftrightunsigned(diff_bits, bit) for bit in range(self.bits)],
            )
            return F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        match_rate = (
            1
            - sum(map(count_mismatches, range(self.hashes * self.bits // 64)))
            / self.hashes
        )
        return (match_rate - self._chance) / (1 - self._chance)

    def lowest_estimate(self, similarity: float) -> float:
        """Return a lower bound on ``estimate``, five standard deviations below the true ``similarity``."""
        match_rate = self._chance + (1 - self._chance) * similarity
        std_dev = math.sqrt(match_rate * (1 - match_rate) / self.hashes) / (
            1 - self._chance
        )
        return similarity - _MARGIN_STD_DEVS * std_dev

    def reaches(self, left_col: str, right_col: str, percent: int) -> Column:
        """Check whether the exact Jaccard similarity of two texts' shingle sets is at least ``percent``."""

        def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
            return _meets_jaccard_threshold(
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left) + len(right),
                percent,
            )

        def compare_batches(
            batch_pairs: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for left_texts, right_texts in batch_pairs:
                pair_bytes = batches.byte_lengths(left_texts) + batches.byte_lengths(
                    right_texts
                )
                for span in batches.slice_by_size(pair_bytes, batches.CHUNK_BYTES):
                    yield pa.array(
                        map(
                            is_similar,
                            self.shingle_sets(left_texts[span]),
                            self.shingle_sets(right_texts[span]),
                        )
                    )

        return F.arrow_udf(compare_batches, "boolean")(
            batches.sanitize_text(left_col), batches.sanitize_text(right_col)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes. A text with too few words forms a single shingle."""
        words = TextBytes.of(pc.ascii_lower(texts)).split()
        word_counts = np.diff(words.offsets)
        # Zero-pad between texts so that a short text still fills one shingle.
        offsets = batches.lengths_to_offsets(word_counts + self.shingle_words)
        padded_hashes = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded_hashes[batches.concat_ranges(offsets[:-1], word_counts)] = words.hashes()
        shingles = padded_hashes[: offsets[-1]]
        for shift in range(1, self.shingle_words):
            shingles = (
                batches.mix64(shingles) + padded_hashes[shift : shift + offsets[-1]]
            )
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(offsets, shingle_counts)
        )
        return [
            np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
            for row in sorted_shingles
        ]

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    def _minima(self, shingle_sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash value for every permutation, rehashed so that the low bits are uniform."""
        seeds = batches.mix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        min_hashes = np.zeros((self.hashes, len(shingle_sets)), np.uint64)
        non_empty_indices = np.flatnonzero(sizes)
        for span in batches.slice_by_size(
            sizes[non_empty_indices], _SHINGLE_CACHE_SIZE
        ):
            set_indices = non_empty_indices[span]
            shingles = np.concatenate([shingle_sets[i] for i in set_indices]).astype(
                np.uint32
            )
            starts = batches.lengths_to_offsets(sizes[set_indices])[:-1]
            min_hashes[:, set_indices] = [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        return batches.mix64(min_hashes.T + seeds)

    def _sketches(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        min_hashes = self._minima(shingle_sets, sizes)
        bit_fields = (min_hashes & (2**self.bits - 1)).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        signatures = np.bitwise_or.reduce(
            bit_fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        band_offsets = range(0, (self.bands + 1) * self.band_rows, self.band_rows)
        buckets = np.stack(
            [
                min_hashes[:, start:end].sum(axis=1)
                for start, end in pairwise(band_offsets)
            ],
            axis=1,
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        )
        columns = [
            pa.array(sizes),
            digests,
            _to_list_array(signatures),
            _to_list_array(buckets),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature", "buckets"]
        )


class ShingleIndex:
    """An inverted index for intersecting a query set with a small collection of shingle sets in one pass."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        self._shingles, self._owners = (
            shingles[order],
            batches.offsets_to_parent_indices(batches.lengths_to_offsets(self._sizes))[
                order
            ],
        )

    def similar_to(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        """Return a mask of the indexed sets whose Jaccard similarity with ``shingles`` is at least ``percent``."""
        starts, ends = (
            np.searchsorted(self._shingles, shingles, side)
            for side in ("left", "right")
        )
        intersection_sizes = np.bincount(
            self._owners[batches.concat_ranges(starts, ends - starts)],
            minlength=len(self._sizes),
        )
        return _meets_jaccard_threshold(
            intersection_sizes, self._sizes + len(shingles), percent
        )


def _meets_jaccard_threshold(
    intersection_size: int | np.ndarray, total_size: int | np.ndarray, percent: int
) -> bool | np.ndarray:
    return (intersection_size > 0) & (
        100 * intersection_size >= percent * (total_size - intersection_size)
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        matrix.ravel().view(np.int64), matrix.shape[1]
    ).cast(pa.list_(pa.int64()))

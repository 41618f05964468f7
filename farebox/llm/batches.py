"""Array helpers for operators that process Arrow batches of text on executors.

Variable-length lists use the Arrow layout: a flat values array plus offsets marking the start of each list.
"""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Data = TypeVar("Data")
Built = TypeVar("Built")

CHUNK_BYTES = 2 << 20


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], data_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF, in chunks to bound task memory. Null texts are passed as empty strings."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch))

    return F.arrow_udf(map_chunks, data_type)(sanitize_text(text_col))


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def broadcast_per_worker(
    spark: SparkSession, data: Data, factory: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast model ``data`` and return a getter that lazily builds ``factory(data)`` once per Python worker."""
    broadcast_data = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast_data.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_build


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into chunks of about ``CHUNK_BYTES`` without splitting individual texts."""
    return (texts[span] for span in slice_by_size(byte_lengths(texts), CHUNK_BYTES))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Group consecutive items into slices, each exceeding ``limit`` by less than the size of its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string. Values must be non-null."""
    return pc.binary_length(values).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets. The last offset is the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

"""Tokenize documents and store their token ids in compressed shards with random access by document.

A dataset is a directory containing ``shards``, files of little-endian unsigned ids in the ``farebox.llm.seekable``
format, and a Parquet ``manifest`` with one row per shard. Executors read and write shards through ``pyarrow.fs``, so
the directory must be on shared storage that it supports, such as ``hdfs://``, ``s3://``, ``gs://`` or a shared mount.
Each shard is written to a temporary file and renamed once complete, and the manifest is written last, so failed or
duplicate task attempts are safe.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox import storage
from farebox.llm import batches
from farebox.llm.seekable import FrameReader, FrameWriter
from farebox.llm.word_cache import Encoded, WordCache
from farebox.llm.words import TextBytes
from farebox.session import get_shuffle_partitions
from farebox.workspace import scratch

_SHARD_SCHEMA = "name string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, id_bytes long"
_DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"
_WORD_BATCH_SIZE = 512
_PROBE_TEXT = "A  probe,\tin two\nlines: 12 3.5 isn't é"


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Add or replace ``ids``: the token ids of the full ``text`` plus ``eos_id``, as little-endian 32-bit integers.

    ``tokenizer_path`` is a ``tokenizers`` library file on the driver. Null text is treated as empty and produces
    only ``eos_id``. Duplicate rows and other columns are preserved.
    """
    encoder = batches.broadcast_per_worker(
        docs.sparkSession, Path(tokenizer_path).read_text(encoding="utf-8"), _Encoder
    )

    def encode_and_pack(texts: pa.Array) -> pa.Array:
        id_lists = encoder().encode(texts)
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
        byte_offsets = ((offsets + np.arange(len(offsets))) * ids.itemsize).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(texts),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )

    return docs.withColumn("ids", batches.map_text_batches(encode_and_pack, "binary"))


class _Encoder:
    """Task-local tokenizer wrapper that caches ids per distinct word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        cacheable = not self._ids(" \n") and self._ids(_PROBE_TEXT) == [
            *chain.from_iterable(map(self._ids, _PROBE_TEXT.split()))
        ]
        self._cache = WordCache(self._encode_words) if cacheable else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            return self._cache.encode(TextBytes.of(texts).split())
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> Iterator[Encoded]:
        for offset in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[offset : offset + _WORD_BATCH_SIZE]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            yield encoding.ids, np.bincount(
                np.array(encoding.word_ids, np.intp), minlength=len(batch)
            )


@dataclass(frozen=True)
class TokenDataset:
    """A directory of token shards and their manifest."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        shard_tokens: int = 1 << 26,
        level: int = 3,
    ) -> None:
        """Tokenize ``docs`` into a new dataset sorted by ``doc_id``. Raise ``FileExistsError`` if one already exists.

        A shard is closed after the document that brings it to at least ``shard_tokens`` tokens. Token ids are stored
        in two bytes if the whole vocabulary fits, otherwise in four. Null text is treated as empty. Rows with a null
        ``doc_id`` cannot be looked up and are dropped; rows with a duplicate ``doc_id`` are all stored, ordered by a
        hash of their text. Other columns are ignored.
        """
        if storage.exists(self.spark, f"{self.folder}/manifest"):
            raise FileExistsError(f"{self.folder} already holds a dataset")
        max_token_id = max(
            eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
        )
        writer = _ShardWriter(
            self._shard_folder(),
            2 if max_token_id < 1 << 16 else 4,
            shard_tokens,
            level,
        )
        texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        order = ["doc_id", F.xxhash64("text")]
        sorted_df = texts.repartitionByRange(
            get_shuffle_partitions(self.spark), *order
        ).sortWithinPartitions(*order)
        shards = (
            tokenize(sorted_df, tokenizer_path, eos_id)
            .drop("text")
            .mapInArrow(writer.write, _SHARD_SCHEMA)
        )
        token_offset = F.sum("n_tokens").over(Window.orderBy("name")) - F.col(
            "n_tokens"
        )
        with scratch(self.spark) as scratch_dir:
            scratch_dir.keep(shards).withColumn("start", token_offset).write.parquet(
                f"{self.folder}/manifest"
            )

    def manifest(self) -> DataFrame:
        """Return one row per shard with its ``doc_id`` range, its sizes and ``start``, its global token offset."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def read(self, doc_ids: Iterable[int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` (packed as in ``tokenize``) for the requested documents.

        Shards are pruned by ``doc_id`` range, and only the frames holding requested documents are decompressed.
        Unknown ids are ignored. If ``doc_ids`` is None, all documents are read. A checksum mismatch fails the job.
        """
        requested_ids = (
            None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
        )
        shards = self.manifest().repartition(get_shuffle_partitions(self.spark))
        return shards.mapInArrow(
            partial(_read_shards, self._shard_folder(), requested_ids), _DOCUMENT_SCHEMA
        )

    def _shard_folder(self) -> str:
        file_system, path = storage.resolve_hadoop_path(
            self.spark, f"{self.folder}/shards"
        )
        return (
            file_system.makeQualified(path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )


@dataclass(frozen=True)
class _ShardWriter:
    """Writes one sorted partition as shards whose file names sort in document order."""

    folder: str
    id_bytes: int
    shard_tokens: int
    level: int

    def write(self, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, documents in groupby(self._numbered(rows), itemgetter(0)):
            name = f"tokens-{TaskContext.get().partitionId():07d}-{shard_index:06d}.zst"
            yield pa.RecordBatch.from_pylist([self._write_shard(name, documents)])

    def _numbered(
        self, rows: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        shard_index = num_tokens = 0
        for batch in rows:
            for doc_id, packed_ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = np.frombuffer(packed_ids.as_buffer(), "<u4")
                yield shard_index, doc_id, ids
                num_tokens += len(ids)
                if num_tokens >= self.shard_tokens:
                    shard_index, num_tokens = shard_index + 1, 0

    def _write_shard(
        self, name: str, documents: Iterable[tuple[int, int, np.ndarray]]
    ) -> dict:
        file_system, folder = FileSystem.from_uri(self.folder)
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        doc_ids = []
        num_tokens = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=batches.CHUNK_BYTES
        ) as file:
            writer = FrameWriter(file, self.level)
            for _, doc_id, ids in documents:
                writer.add(doc_id, ids.astype(f"<u{self.id_bytes}").tobytes())
                doc_ids.append(doc_id)
                num_tokens += len(ids)
            writer.finish()
        file_system.move(temp_path, f"{folder}/{name}")
        sizes = {
            "n_docs": len(doc_ids),
            "n_tokens": num_tokens,
            "id_bytes": self.id_bytes,
        }
        return {
            "name": name,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            **sizes,
        }


def _read_shards(
    folder: str, wanted: np.ndarray | None, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in rows):
        if (
            wanted is None
            or (
                (wanted >= shard["first_doc_id"]) & (wanted <= shard["last_doc_id"])
            ).any()
        ):
            with file_system.open_input_file(f"{path}/{shard['name']}") as file:
                yield from _read_documents(
                    FrameReader(file, shard["name"]), shard, wanted
                )


def _read_documents(
    reader: FrameReader, shard: dict, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    indices = (
        np.arange(len(reader.doc_ids))
        if wanted is None
        else np.flatnonzero(np.isin(reader.doc_ids, wanted))
    )
    for span in batches.slice_by_size(
        np.diff(reader.starts)[indices], batches.CHUNK_BYTES
    ):
        id_arrays = (
            np.frombuffer(reader.document(index), f"<u{shard['id_bytes']}")
            for index in indices[span]
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[indices[span]],
                "start": shard["start"]
                + reader.starts[indices[span]] // shard["id_bytes"],
                "ids": [ids.astype("<u4").tobytes() for ids in id_arrays],
            }
        )

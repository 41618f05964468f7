"""Tests for writing token IDs to seekable shards and reading them back."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from farebox.llm import queries
from farebox.llm.corpus import resolve_tokenizer_path
from farebox.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from farebox.llm.token_shards import TokenDataset
from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, sentence, with_conflicting_columns


def reference_tokenize(rows, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, ids.tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, token_arrays)
    ]


def serialize_to_bytes(*payloads):
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, 3)
    for doc_id, payload in enumerate(payloads, -1):
        writer.add(doc_id, payload)
    writer.finish()
    return buffer.getvalue()


def test_stored_sample_matches_reference_tokenizer(spark, sample_dir, sample_column):
    expected = reference_tokenize(
        sorted(sample_column("documents", "text").items()),
        queries.WORD_TOKENIZER_FILE,
        1,
    )
    digests = [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc_id, offset, ids in expected
    ]
    assert_rows_equal(queries.stored_tokens(spark, sample_dir), digests)


@pytest.mark.parametrize(
    ("name", "end_id"),
    [(queries.WORD_TOKENIZER_FILE, 1), ("byte_bpe_50k.json", 70_000)],
)
def test_edge_cases_round_trip(spark, docs, folder, name, end_id):
    rows = [
        *enumerate([None, *EDGE_CASE_TEXTS, sentence(1, 50) * 1000], -3),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    dataset = TokenDataset(spark, f"{folder}/my tokens")
    dataset.write(
        with_conflicting_columns(docs(*rows[::-1], (None, "no id")), "ids"),
        resolve_tokenizer_path(name),
        end_id,
        shard_tokens=3,
    )
    assert_rows_equal(dataset.read(), reference_tokenize(rows, name, end_id))
    with pytest.raises(FileExistsError):
        dataset.write(docs(), resolve_tokenizer_path(name), end_id)


def test_empty_input_writes_empty_dataset(spark, docs, folder):
    TokenDataset(spark, folder).write(
        docs(), resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE), 1
    )
    assert TokenDataset(spark, folder).read().isEmpty()


def test_only_requested_documents_are_decompressed(spark, docs, tmp_path):
    dataset = TokenDataset(spark, str(tmp_path))
    dataset.write(
        docs(*["some words"] * 40),
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        1,
    )
    first_shard = min(tmp_path.glob("shards/*.zst"))
    # Deliberately corrupt the first frame.
    first_shard.write_bytes(b"junk" + first_shard.read_bytes()[4:])
    assert_rows_equal(
        dataset.read([1, 39, 77]).select("doc_id", "start"), [(1, 3), (39, 117)]
    )
    with pytest.raises(PythonException, match="Frame 0"):
        dataset.read([0]).collect()


def test_standard_zstd_reader_returns_concatenated_documents():
    reader = zstandard.ZstdDecompressor().stream_reader(
        serialize_to_bytes(b"one", b"", b"three" * 99), read_across_frames=True
    )
    assert reader.read() == b"one" + b"three" * 99


def test_detects_corrupted_and_truncated_files():
    shard_bytes = serialize_to_bytes(b"first", b"second")
    reader = FrameReader(io.BytesIO(shard_bytes.replace(b"first", b"fixed")), "shard")
    assert reader.doc_ids.tolist() == [-1, 0] and reader.document(1) == b"second"
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.document(0)
    for truncated in (shard_bytes[:-1], shard_bytes[1:], b""):
        with pytest.raises(CorruptFileError, match="seek table"):
            FrameReader(io.BytesIO(truncated), "shard")

"""Read and write files in the Zstandard seekable format, with one independent frame per document.

    frame of document 1 | ... | frame of document n | skippable frame of ids | skippable frame with the seek table

The seek table lists each frame's compressed size, decompressed size and checksum, followed by a footer with the
frame count. Readers load it from the end of the file and then read only the frames they need.
Standard Zstandard tools skip the last two frames and output the concatenated documents.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from farebox.llm.batches import lengths_to_offsets

# Magic numbers and checksum flag of the seekable format. The ids frame uses a different skippable-frame magic number.
_IDS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


class FrameWriter:
    """Appends documents to an open file."""

    def __init__(self, file: BinaryIO, level: int) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._ids = bytearray()
        self._entries = bytearray()

    def add(self, doc_id: int, content: bytes) -> None:
        """Compress and write a document as a separate frame."""
        self._ids += struct.pack("<q", doc_id)
        self._write(self._compressor.compress(content), content)

    def finish(self) -> None:
        """Write the document ids and the seek table."""
        self._write(_pack_skippable_frame(_IDS_MAGIC, self._ids), b"")
        footer = struct.pack(
            _FOOTER,
            len(self._entries) // struct.calcsize(_ENTRY),
            _CHECKSUM_FLAG,
            _FOOTER_MAGIC,
        )
        self._file.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Reads individual documents from an open file. ``starts`` holds their offsets in the decompressed stream."""

    def __init__(self, file: BinaryIO, name: str) -> None:
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, decompressed_sizes, self._checksums = self._seek_table().T
        self._offsets = lengths_to_offsets(compressed_sizes)
        self.starts = lengths_to_offsets(decompressed_sizes)
        self.doc_ids = np.frombuffer(
            self._frame(len(compressed_sizes) - 1)[struct.calcsize(_HEADER) :], "<i8"
        )

    def document(self, frame_index: int) -> bytes:
        """Decompress the document at ``frame_index`` and verify its checksum."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} of {self._name} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(
                f"Frame {frame_index} of {self._name} fails its checksum"
            )
        return content

    def _seek_table(self) -> np.ndarray:
        end = self._file.seek(0, 2) - struct.calcsize(_FOOTER)
        if end < 0:
            raise CorruptFileError(f"{self._name} is too short for a seek table")
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(end, end + struct.calcsize(_FOOTER))
        )
        start = end - num_frames * struct.calcsize(_ENTRY)
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not 0 < start < end:
            raise CorruptFileError(f"{self._name} does not end in a seek table")
        table = np.frombuffer(self._read(start, end), "<u4").reshape(num_frames, -1)
        if table[:, 0].sum() + struct.calcsize(_HEADER) != start:
            raise CorruptFileError(
                f"The seek table of {self._name} does not match its length"
            )
        return table

    def _frame(self, frame_index: int) -> bytes:
        return self._read(self._offsets[frame_index], self._offsets[frame_index + 1])

    def _read(self, start: int, end: int) -> bytes:
        self._file.seek(start)
        return self._file.read(end - start)

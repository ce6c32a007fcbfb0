"""Read and write document files in the Zstandard seekable format.

Each document is one independent frame. These are followed by a skippable frame with the document
ids and then the seek table, which lists every frame's sizes and checksum. Any Zstandard decoder
decompresses the file to the concatenated document bytes.
"""

from struct import calcsize, pack, unpack
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and layouts of the Zstandard seekable format.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = "<IBI"

_DOC_ID = np.dtype([("known", "?"), ("value", "<i8")])


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


class SeekableWriter:
    """Appends documents to a stream; call `finish` to finalize the file."""

    def __init__(self, sink: BinaryIO, level: int = 1):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[tuple[int, int, int]] = []
        self._doc_ids: list[tuple[bool, int]] = []

    def add(self, doc_id: int | None, content: bytes) -> None:
        """Write one document as an independent frame."""
        self._doc_ids.append((doc_id is not None, doc_id or 0))
        self._write(self._compressor.compress(content), content)

    def finish(self) -> None:
        """Write the document ids and the seek table."""
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        compressed_ids = compressor.compress(np.array(self._doc_ids, _DOC_ID).tobytes())
        self._write(_build_skippable_frame(_SKIPPABLE_MAGIC, compressed_ids), b"")
        footer = pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _ENTRY).tobytes() + footer
        self._sink.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table))

    def _write(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Random-access reader that loads the seek table from the end of a file.

    ``doc_ids`` and ``sizes`` hold each document's id and uncompressed size, in file order.
    """

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_offset = source.seek(0, 2) - calcsize(_FOOTER)
        num_frames, flags, magic = unpack(
            _FOOTER, self._bytes(footer_offset, calcsize(_FOOTER))
        )
        if magic != _FOOTER_MAGIC or flags != _HAS_CHECKSUMS or not num_frames:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table_offset = footer_offset - num_frames * _ENTRY.itemsize
        self._entries = np.frombuffer(
            self._bytes(table_offset, footer_offset - table_offset), _ENTRY
        )
        self._ends = np.cumsum(self._entries["stored"], dtype=np.int64)
        if self._ends[-1] + calcsize(_SKIPPABLE_HEADER) != table_offset:
            raise CorruptFileError(
                "the seek table does not match the length of the file"
            )
        self._decompressor = zstandard.ZstdDecompressor()
        id_bytes = self._decompress(
            self._frame(num_frames - 1)[calcsize(_SKIPPABLE_HEADER) :]
        )
        doc_ids = np.frombuffer(id_bytes, _DOC_ID).tolist()
        self.doc_ids = [value if has_id else None for has_id, value in doc_ids]
        self.sizes = self._entries["size"][:-1].astype(np.int64)

    def read(self, index: int) -> bytes:
        """Return the checksum-verified bytes of the document at `index`, reading only its frame."""
        content = self._decompress(self._frame(index))
        _, size, checksum = self._entries[index].item()
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def _frame(self, index: int) -> bytes:
        compressed_size = int(self._entries["stored"][index])
        return self._bytes(int(self._ends[index]) - compressed_size, compressed_size)

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._source.seek(offset)
        return self._source.read(size)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF

"""Read and write a file of documents in the Zstandard seekable format.

    frame of document 1 | frame of document 2 | ... | document ids | seek table

The last two are skippable frames, so ``zstd -d`` outputs the concatenated documents. The seek table
stores each frame's compressed size, decompressed size and checksum. Integers are little-endian.
"""

from collections.abc import Iterable
from struct import calcsize, pack, unpack
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from hamsift.llm.arrays import lengths_to_offsets

# Format magic numbers and flags. The ids frame uses its own skippable-frame magic number.
IDS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"
_ID_FORMAT = "<q"


class CorruptFileError(OSError):
    """Raised when a file is truncated or fails checksum validation."""


def write_documents(
    sink: BinaryIO, documents: Iterable[tuple[int, bytes]], level: int = 3
) -> None:
    """Write one frame per ``(id, content)`` pair, followed by the ids and the seek table."""
    compressor = zstandard.ZstdCompressor(level=level)
    ids, seek_table = bytearray(), bytearray()

    def write_frame(frame: bytes, content: bytes) -> None:
        sink.write(frame)
        seek_table.extend(
            pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )

    for doc_id, content in documents:
        ids.extend(pack(_ID_FORMAT, doc_id))
        write_frame(compressor.compress(content), content)
    write_frame(_build_skippable_frame(IDS_MAGIC, ids + xxhash.xxh64_digest(ids)), b"")
    footer = pack(
        _FOOTER_FORMAT,
        len(seek_table) // calcsize(_ENTRY_FORMAT),
        HAS_CHECKSUMS,
        SEEKABLE_MAGIC,
    )
    sink.write(_build_skippable_frame(SEEK_TABLE_MAGIC, seek_table + footer))


class SeekableReader:
    """Random-access document reader. Opening a file reads only its trailing metadata.

    ``ids`` holds each frame's document id, and ``offsets`` holds the document boundaries in the
    decompressed file.
    """

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.seek(0, 2) - calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = unpack(
            _FOOTER_FORMAT, self._bytes(footer_offset, calcsize(_FOOTER_FORMAT))
        )
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise CorruptFileError("The file does not end with a seek table.")
        seek_table = self._bytes(
            footer_offset - n_frames * calcsize(_ENTRY_FORMAT),
            n_frames * calcsize(_ENTRY_FORMAT),
        )
        frame_sizes, content_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._frame_offsets = lengths_to_offsets(frame_sizes.astype(np.int64))
        self.offsets = lengths_to_offsets(content_sizes[:-1].astype(np.int64))

        ids_payload = self._frame(n_frames - 1)[calcsize(_SKIPPABLE_HEADER_FORMAT) :]
        if xxhash.xxh64_digest(ids_payload[:-8]) != ids_payload[-8:]:
            raise CorruptFileError("The document ids do not match their checksum.")
        self.ids = np.frombuffer(ids_payload[:-8], _ID_FORMAT)

    def read(self, frame_index: int) -> bytes:
        """Return the checksum-verified content of the document with id ``ids[frame_index]``."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Document {self.ids[frame_index]} cannot be unpacked."
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(
                f"Document {self.ids[frame_index]} does not match its checksum."
            )
        return content

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._frame_offsets[frame_index : frame_index + 2].tolist()
        return self._bytes(start, end - start)

    def _bytes(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is cut short.")
        self._source.seek(start)
        return self._source.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload

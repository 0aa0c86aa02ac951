"""A file format for token ids with byte-plane or bit-plane compression.

The ids are split into fixed-size blocks. Each block is transposed into planes, one per byte or bit
of an id, and each plane is one Zstandard frame. Frequent tokens have low ids, so the high-order
planes are nearly constant and compress far better separately than interleaved with the low ones.

File layout (all numbers are little-endian):

* frames, in block order with the least significant plane first;
* chunk index: the start offset of every frame and the end offset of the last, as int64;
* document table: each document's id (int64), a validity flag for it, and its token count (int64);
* footer: the layout, the frame and document counts, and `MAGIC`.
"""

import struct
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tracklag.llm.arrays import lengths_to_offsets

MAGIC = b"IDPLANE1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_FOOTER = struct.Struct("<IBBQQ8s")


@dataclass(frozen=True)
class PlaneLayout:
    """Block layout: ids per block, bits per plane (8 or 1) and bytes per id (2 or 4)."""

    block_ids: int = 1 << 16
    plane_bits: int = 8
    id_bytes: int = 4

    def __post_init__(self):
        if (
            self.block_ids < 1
            or self.plane_bits not in (1, 8)
            or self.id_bytes not in (2, 4)
        ):
            raise ValueError(f"impossible layout: {self}")

    @property
    def n_planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a block of ids into one row of bytes per plane."""
        planes = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes).T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def from_planes(self, planes: list[bytes]) -> np.ndarray:
        """Invert `to_planes`. A partial block of bit planes may be padded with up to seven zeros."""
        ids = np.uint32(0)
        for plane in reversed(planes):
            plane_values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                plane_values = np.unpackbits(plane_values)
            ids = ids << self.plane_bits | plane_values
        return ids[: self.block_ids]


class PlaneWriter:
    """Streaming writer for token files. Call `finish` to flush it and complete the file."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.empty(0, np.uint32)
        self._frame_sizes: list[int] = []
        self._documents = bytearray()
        self.n_tokens = 0

    @property
    def n_documents(self) -> int:
        return len(self._documents) // DOCUMENT_DTYPE.itemsize

    def append(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append a batch of documents whose token `ids` are delimited by `offsets`."""
        fields = doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets)
        self._documents += np.rec.fromarrays(fields, DOCUMENT_DTYPE).tobytes()
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        if self._waiting.size:
            self._write_block()
        counts = len(self._frame_sizes), self.n_documents
        self._stream.write(lengths_to_offsets(self._frame_sizes).astype("<i8"))
        self._stream.write(self._documents)
        self._stream.write(_FOOTER.pack(*astuple(self._layout), *counts, MAGIC))

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            self._frame_sizes.append(
                self._stream.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Random-access reader that loads only the blocks covering the requested range of ids."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = max(0, file.size() - _FOOTER.size)
        footer = file.read_at(_FOOTER.size, footer_offset)
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        *layout, n_frames, n_documents, _ = _FOOTER.unpack(footer)
        self.layout = PlaneLayout(*layout)
        index_size = 8 * (n_frames + 1) + DOCUMENT_DTYPE.itemsize * n_documents
        index = file.read_at(index_size, footer_offset - index_size)
        self._frame_offsets = np.frombuffer(index, "<i8", n_frames + 1)
        self.documents = np.frombuffer(
            index, DOCUMENT_DTYPE, offset=self._frame_offsets.nbytes
        )
        self._held_from = 0
        self._held = np.empty(0, np.uint32)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions `[start, stop)`, caching their blocks for the next read."""
        if not self._held_from <= start <= stop <= self._held_from + len(self._held):
            block_size = self.layout.block_ids
            self._held = self._read_blocks(start // block_size, -(-stop // block_size))
            self._held_from = start - start % block_size
        return self._held[start - self._held_from : stop - self._held_from]

    def _read_blocks(self, start_block: int, stop_block: int) -> np.ndarray:
        n_planes = self.layout.n_planes
        offsets = self._frame_offsets[
            start_block * n_planes : stop_block * n_planes + 1
        ]
        compressed = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [
            decompress(frame)
            for frame in np.split(compressed, offsets[1:] - offsets[0])[:-1]
        ]
        blocks = [planes[i : i + n_planes] for i in range(0, len(planes), n_planes)]
        return np.concatenate(
            [np.empty(0, np.uint32), *map(self.layout.from_planes, blocks)]
        )

"""The token file format: fixed-size chunks of token ids, each transposed into separately compressed planes.

A plane holds the same bit or byte of every id in a chunk. Common tokens have small ids, so the high-order
planes are nearly constant and compress far better alone than interleaved with the noisy low-order ones.

    planes      one zstandard frame per chunk and plane, least significant plane first
    documents   an Arrow stream with each document's `id` and `n_tokens`
    index       the start offset of each frame and the end offset of the last, as 64-bit integers
    footer      the layout, the token count, the index offset, and the magic bytes

All numbers are little-endian.
"""

import struct
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from spokeline.llm.tokens import ID_TYPE

_MAGIC_BYTES = b"TOKPLN01"
_FOOTER = struct.Struct("<IBBQQ8s")
_DOCUMENTS_SCHEMA = pa.schema([("id", pa.int64()), ("n_tokens", pa.int64())])


@dataclass(frozen=True)
class PlaneLayout:
    """A token file's layout: `chunk_ids` ids per chunk and `id_bits` bits per id.

    `plane_bits` is 1 for bit planes or 8 for byte planes.
    """

    chunk_ids: int
    id_bits: int
    plane_bits: int

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 0 < self.id_bits <= 32
            or self.chunk_ids < 1
        ):
            raise ValueError(f"Not a valid layout: {self}")

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def split(self, token_ids: np.ndarray) -> list[np.ndarray]:
        planes = [(token_ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def join(self, planes: list[np.ndarray], num_tokens: int) -> np.ndarray:
        token_ids = np.zeros(num_tokens, ID_TYPE)
        for shift, plane in zip(self.shifts, planes, strict=True):
            token_ids |= (
                plane
                if self.plane_bits == 8
                else np.unpackbits(plane, count=num_tokens)
            ).astype(ID_TYPE) << shift
        return token_ids


class PlaneWriter:
    """Appends documents to a stream, buffering token ids until a chunk is full."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._waiting = np.zeros(0, ID_TYPE)
        self._index = [0]
        self._documents: list[pa.RecordBatch] = []
        self.n_tokens = self.n_documents = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        if int(token_ids.max(initial=0)) >> self._layout.id_bits:
            raise ValueError(
                f"Id {token_ids.max()} needs more than {self._layout.id_bits} bits"
            )
        self._documents.append(
            pa.record_batch(
                [doc_ids.to_pylist(), np.diff(offsets)], schema=_DOCUMENTS_SCHEMA
            )
        )
        self.n_tokens += len(token_ids)
        self.n_documents += len(doc_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, _DOCUMENTS_SCHEMA, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(
                pa.Table.from_batches(
                    self._documents, _DOCUMENTS_SCHEMA
                ).combine_chunks()
            )
        index_start = self._index[-1] + self._stream.write(sink.getvalue())
        self._stream.write(np.array(self._index, "<u8").tobytes())
        layout_fields = (
            self._layout.chunk_ids,
            self._layout.id_bits,
            self._layout.plane_bits,
        )
        self._stream.write(
            _FOOTER.pack(*layout_fields, self.n_tokens, index_start, _MAGIC_BYTES)
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in self._layout.split(chunk):
            self._index.append(
                self._index[-1]
                + self._stream.write(self._compressor.compress(plane.tobytes()))
            )


class PlaneReader:
    """Reads any range of token ids from a seekable stream, decompressing only the chunks that overlap it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        file_size = stream.seek(0, 2)
        footer = self._bytes(max(file_size - _FOOTER.size, 0), file_size)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("Not a complete token file")
        *layout_fields, self.n_tokens, self._index_start, _ = _FOOTER.unpack(footer)
        self.layout = PlaneLayout(*layout_fields)
        self._index = np.frombuffer(
            self._bytes(self._index_start, file_size - _FOOTER.size), "<u8"
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def documents(self) -> pa.Table:
        return pa.ipc.open_stream(
            self._bytes(self._index[-1], self._index_start)
        ).read_all()

    def read(self, start: int, stop: int) -> np.ndarray:
        chunk_size, stop = self.layout.chunk_ids, min(stop, self.n_tokens)
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(start // chunk_size, -(-stop // chunk_size))
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *chunks])[start % chunk_size :][
            : max(stop - start, 0)
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        num_planes = len(self.layout.shifts)
        frame_offsets = self._index[
            chunk_index * num_planes : (chunk_index + 1) * num_planes + 1
        ]
        compressed = memoryview(self._bytes(frame_offsets[0], frame_offsets[-1]))
        frames = [
            compressed[start - frame_offsets[0] : stop - frame_offsets[0]]
            for start, stop in pairwise(frame_offsets)
        ]
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return self.layout.join(
            planes,
            min(
                self.layout.chunk_ids,
                self.n_tokens - chunk_index * self.layout.chunk_ids,
            ),
        )

    def _bytes(self, start: int, stop: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(stop - start)

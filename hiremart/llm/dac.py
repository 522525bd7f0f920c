"""Token store file format, based on directly addressable codes (DACs).

Each token is replaced by its frequency rank in the file, and the rank is split into chunks, least
significant bits first. Level ``n`` stores the ``n``-th chunk of every token that has one, a
continuation bitmap, and a rank directory for that bitmap. The number of set bits before a token is
its position in the next level, so random access takes only a few small reads (Brisaboa, Ladra and
Navarro, "DACs: Bringing Direct Access to Variable-Length Codes", 2013).

All numbers are little-endian. The file layout is:

- the magic bytes, and the document, symbol and level counts (uint64 each)
- for each level, its chunk width in bits and its chunk count (uint64 each)
- for each document, its id (int64), whether that id is null (uint8) and its token count (uint32)
- the token id of each rank (uint32)
- for each level, the packed chunks and, except for the last level, the bitmap in 512-bit blocks
  and the number of set bits before each block (uint32)
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hiremart.llm.batches import to_list_array, list_lengths, lengths_to_offsets

MAGIC = b"TOKDAC01"
HEADER = "<8s3Q"
DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("id_is_null", "?"), ("tokens", "<u4")])
BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8


class Level(NamedTuple):
    """A level's chunk width, chunk count and the file offsets of its three sections."""

    width: int
    size: int
    chunks: int
    bitmap: int
    directory: int


def encode(doc_ids: pa.Array, tokens: pa.ListArray) -> bytes:
    """Serialize document ids and their token ids in the DAC file format."""
    token_ids = tokens.flatten().to_numpy()
    counts = np.bincount(token_ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_rank = np.zeros(len(counts), np.uint32)
    token_to_rank[symbols] = np.arange(len(symbols))
    widths = find_optimal_widths(counts[symbols])

    level_shapes = []
    level_sections = []
    remaining = token_to_rank[token_ids]
    for width in widths:
        level_shapes.append((width, len(remaining)))
        level_sections.append(_pack_bits(remaining.astype(np.uint8), width))
        if len(level_shapes) < len(widths):
            remaining >>= width
            has_next_chunk = remaining > 0
            bitmap = np.packbits(
                np.pad(has_next_chunk, (0, -len(remaining) % BLOCK_BITS)),
                bitorder="little",
            )
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, BLOCK_BYTES).sum(axis=1)
            )
            level_sections += [
                bitmap,
                lengths_to_offsets(block_popcounts)[:-1].astype("<u4"),
            ]
            remaining = np.compress(has_next_chunk, remaining)

    documents = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
    documents["id"] = doc_ids.fill_null(0).to_numpy()
    documents["id_is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["tokens"] = list_lengths(tokens)
    header = struct.pack(HEADER, MAGIC, len(documents), len(symbols), len(widths))
    sections = [
        np.array(level_shapes, "<u8"),
        documents,
        symbols.astype("<u4"),
        *level_sections,
    ]
    return b"".join([header, *(section.tobytes() for section in sections)])


def find_optimal_widths(counts: np.ndarray) -> list[int]:
    """Return the chunk widths (1-8 bits) that minimize encoded size for these rank frequencies."""
    total_bits = max(len(counts) - 1, 1).bit_length()
    best_by_start = {total_bits: (0.0, [])}
    for start in reversed(range(total_bits)):
        n_chunks = int(counts[2**start if start else 0 :].sum())
        candidates = []
        for end in range(start + 1, min(start + 8, total_bits) + 1):
            overhead = 1 + 32 / BLOCK_BITS if end < total_bits else 0
            cost, next_widths = best_by_start[end]
            candidates.append(
                (
                    cost + n_chunks * (end - start + overhead),
                    [end - start, *next_widths],
                )
            )
        best_by_start[start] = min(candidates)
    return best_by_start[0][1]


class Reader:
    """Read individual tokens or all documents from an open DAC file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        offset = struct.calcsize(HEADER)
        magic, self._n_documents, self._n_symbols, n_levels = struct.unpack(
            HEADER, file.read_at(offset, 0)
        )
        if magic != MAGIC:
            raise ValueError("This is not a token file.")
        level_shapes = self._read(offset, "<u8", 2 * n_levels).reshape(-1, 2)
        self._documents = offset + level_shapes.nbytes
        self._symbols = self._documents + self._n_documents * DOCUMENT_DTYPE.itemsize
        self.levels: list[Level] = []
        offset = self._symbols + 4 * self._n_symbols
        for width, size in level_shapes.tolist():
            n_blocks = -(-size // BLOCK_BITS)
            bitmap_offset = offset + -(-size // 8) * width
            self.levels.append(
                Level(
                    width,
                    size,
                    offset,
                    bitmap_offset,
                    bitmap_offset + n_blocks * BLOCK_BYTES,
                )
            )
            offset = self.levels[-1].directory + 4 * n_blocks

    def token(self, position: int) -> int:
        """Return the token id at ``position`` without decoding any other token."""
        if not 0 <= position < self.levels[0].size:
            raise IndexError(position)
        rank = shift = 0
        for level in self.levels:
            byte, bit = divmod(position * level.width, 8)
            rank |= (
                self._number(level.chunks + byte, 2) >> bit
            ) % 2**level.width << shift
            shift += level.width
            if level is self.levels[-1]:
                break
            block, bit = divmod(position, BLOCK_BITS)
            bitmap = self._number(level.bitmap + block * BLOCK_BYTES, BLOCK_BYTES)
            if not bitmap >> bit & 1:
                break
            position = (
                self._number(level.directory + 4 * block, 4)
                + (bitmap % 2**bit).bit_count()
            )
        return self._number(self._symbols + 4 * rank, 4)

    def documents(self) -> tuple[pa.Array, pa.ListArray]:
        """Return all document ids and their token ids."""
        ranks = None
        for level in reversed(self.levels):
            packed = self._read(level.chunks, np.uint8, level.bitmap - level.chunks)
            chunks = _unpack_bits(packed, level.width)[: level.size].astype(np.int32)
            if ranks is not None:
                bitmap = self._read(
                    level.bitmap, np.uint8, level.directory - level.bitmap
                )
                has_next_chunk = np.unpackbits(bitmap, bitorder="little").view(bool)
                chunks[np.flatnonzero(has_next_chunk)] |= ranks << level.width
            ranks = chunks
        token_ids = self._read(self._symbols, "<i4", self._n_symbols)[ranks]
        documents = self._read(self._documents, DOCUMENT_DTYPE, self._n_documents)
        doc_ids = pa.array(documents["id"].copy(), mask=documents["id_is_null"].copy())
        return doc_ids, to_list_array(token_ids, documents["tokens"])

    def _read(self, offset: int, dtype: np.typing.DTypeLike, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype
        )

    def _number(self, offset: int, n_bytes: int) -> int:
        return int.from_bytes(self._file.read_at(n_bytes, offset), "little")


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each byte, producing ``width`` bytes per group of eight."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).view("<u8")
    return _change_bit_stride(groups, width, 8, width).reshape(-1, 8)[:, :width]


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    groups = (
        np.pad(packed.reshape(-1, width), ((0, 0), (0, 8 - width))).ravel().view("<u8")
    )
    return _change_bit_stride(groups, width, width, 8)


def _change_bit_stride(
    groups: np.ndarray, width: int, old_stride: int, new_stride: int
) -> np.ndarray:
    repacked = np.zeros_like(groups)
    for index in range(8):
        repacked |= (groups >> index * old_stride & 2**width - 1) << index * new_stride
    return repacked.view(np.uint8)

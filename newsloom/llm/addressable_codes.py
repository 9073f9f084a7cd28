"""The file format of the token store: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks, least significant first. Level 0 stores the first chunk of every id, and each later level
stores the next chunk of the ids that need one. A continuation bitmap marks those ids, and the rank of an id's bit (the
number of set bits before it) is its index in the next level. The rank directory stores the rank of every 512th bit, so
looking up one id takes three small reads per level.

All numbers are little-endian. A file contains the magic bytes and a 32-bit level count; each level's chunk width and
chunk count, 64 bits each; and then each level's chunks, bitmap and directory of 64-bit ranks. The last level has only
chunks.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from newsloom.llm.token_ids import ID_TYPE

CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_MAGIC, _HEAD, _LEVEL = b"DAC1", "<4sI", "<QQ"
_HEAD_BYTES = struct.calcsize(_HEAD)
_LEVEL_BYTES = struct.calcsize(_LEVEL)
_RANK_BITS = 512
_RANK_BYTES = _RANK_BITS // 8


def check_widths(widths: Sequence[int]) -> None:
    """Raise ``ValueError`` unless the chunk widths pack evenly into bytes and cover any 32-bit id."""
    if sum(widths) < 32 or any(width not in (1, 2, 4, 8) for width in widths):
        raise ValueError(
            "Chunk widths must be 1, 2, 4 or 8 bits and add up to at least 32"
        )


def encode(ids: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> Iterator[bytes]:
    """Encode ``ids`` and yield the sections of the file in order."""
    level_headers, sections = [], []
    for width in widths:
        level_headers.append(struct.pack(_LEVEL, width, len(ids)))
        sections.append(_pack(ids.astype(np.uint8) & ((1 << width) - 1), width))
        has_next_chunk = ids >= 1 << width
        ids = np.compress(has_next_chunk, ids) >> width
        if not len(ids):
            break
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % _RANK_BYTES))
        popcounts = np.bitwise_count(bitmap).reshape(-1, _RANK_BYTES).sum(axis=1)
        sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u8")]
    yield struct.pack(_HEAD, _MAGIC, len(level_headers)) + b"".join(level_headers)
    yield from (section.tobytes() for section in sections)


@dataclass(frozen=True)
class _Level:
    width: int
    n_chunks: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodeReader:
    """Random-access reader for the ids encoded at the start of an open file. ``end`` is the byte offset after them."""

    def __init__(self, file: pa.NativeFile):
        self._read = file.read_at
        magic, n_levels = struct.unpack(_HEAD, self._read(_HEAD_BYTES, 0))
        if magic != _MAGIC:
            raise ValueError("This is not a file of directly addressable codes")
        self._levels = []
        offset = _HEAD_BYTES + n_levels * _LEVEL_BYTES
        for width, n_chunks in struct.iter_unpack(
            _LEVEL, self._read(n_levels * _LEVEL_BYTES, _HEAD_BYTES)
        ):
            self.end = offset + -(-n_chunks * width // 8)
            n_ranks = -(-n_chunks // _RANK_BITS)
            self._levels.append(
                _Level(
                    width, n_chunks, offset, self.end, self.end + n_ranks * _RANK_BYTES
                )
            )
            offset = self._levels[-1].ranks_at + n_ranks * 8

    def __len__(self) -> int:
        return self._levels[0].n_chunks

    def read(self, start: int, count: int = 1) -> np.ndarray:
        """Read ``count`` ids starting at index ``start``, decoding only that range."""
        if not 0 <= start <= start + count <= len(self):
            raise IndexError(
                f"Ids {start} to {start + count} are not among {len(self)}"
            )
        return self._from_level(0, start, count)

    def _from_level(self, level_idx: int, start: int, count: int) -> np.ndarray:
        level = self._levels[level_idx]
        offset, skip = divmod(start, 8 // level.width)
        packed = np.frombuffer(
            self._read(-(-(skip + count) * level.width // 8), level.chunks_at + offset),
            np.uint8,
        )
        values = _unpack(packed, level.width)[skip : skip + count].astype(ID_TYPE)
        if count and level_idx + 1 < len(self._levels):
            block, skip = divmod(start, _RANK_BITS)
            bitmap = self._read(
                -(-(skip + count) // 8), level.bitmap_at + block * _RANK_BYTES
            )
            bits = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), bitorder="little"
            ).view(bool)
            continued_idx = np.flatnonzero(bits[skip : skip + count])
            if len(continued_idx):
                rank = int.from_bytes(
                    self._read(8, level.ranks_at + block * 8), "little"
                ) + int(bits[:skip].sum())
                values[continued_idx] |= (
                    self._from_level(level_idx + 1, rank, len(continued_idx))
                    << level.width
                )
        return values


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    padded = np.pad(chunks, (0, -len(chunks) % chunks_per_byte))
    return sum(padded[i::chunks_per_byte] << i * width for i in range(chunks_per_byte))


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    return np.column_stack(
        [packed >> shift & ((1 << width) - 1) for shift in range(0, 8, width)]
    ).ravel()

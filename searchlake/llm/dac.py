"""File format that stores token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Level 0 holds the low bits of every id. A continuation bitmap marks the ids that have more bits, and an id's rank (the
number of set bits before it) is its index in the next level. A rank directory stores the rank of every 512th id, so
reading one token takes a few small reads at known offsets.

All numbers are little-endian, and sections are contiguous, with no padding between them:

    header       "DAC1", then as uint64: counts of levels, documents, and documents with a null id (stored first)
    levels       chunk width and chunk count of each level, as uint64
    documents    document ids as int64; then their token start offsets and the final end offset, as uint64
    each level   the chunks, bit-packed and padded to a multiple of 4 chunks
                 except in the last level: the bitmap, then the rank directory as uint32
"""

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from searchlake.llm.batches import sizes_to_offsets

MAGIC = b"DAC1"
HEADER, LEVEL = "<4sQQQ", "<QQ"
HEADER_BYTES = struct.calcsize(HEADER)
LEVEL_BYTES = struct.calcsize(LEVEL)
RANK_STEP = 512
# At each of these widths, a group of four chunks is byte-aligned and fits in one 64-bit word.
WIDTHS = range(2, 17, 2)
PACK_GROUP_SIZE = 4


class Level(NamedTuple):
    """A level's chunk width in bits and the byte offsets of its sections."""

    width: int
    chunks: int
    bitmap: int
    ranks: int


def write_codes(
    sink: pa.NativeFile, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> None:
    """Write uint32 token `ids` to `sink` in DAC format, with document boundaries given by `offsets`."""
    widths = find_optimal_widths(ids)
    levels = []
    sections = []
    for level_number, width in enumerate(widths, 1):
        levels.append(struct.pack(LEVEL, width, len(ids)))
        sections.append(_pack(ids, width))
        if level_number < len(widths):
            has_more_bits = ids >= 1 << width
            block_popcounts = (
                np.pad(has_more_bits, (0, -len(ids) % RANK_STEP))
                .reshape(-1, RANK_STEP)
                .sum(axis=1, dtype=np.uint16)
            )
            sections += [
                np.packbits(has_more_bits, bitorder="little"),
                sizes_to_offsets(block_popcounts)[:-1].astype("<u4"),
            ]
            ids = ids[has_more_bits] >> width
    sink.write(
        struct.pack(HEADER, MAGIC, len(widths), len(doc_ids), doc_ids.null_count)
        + b"".join(levels)
    )
    for section in [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        offsets.astype("<u8"),
        *sections,
    ]:
        sink.write(section.tobytes())


def find_optimal_widths(ids: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimise file size, using dynamic programming from the most significant bits down."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    best_by_offset: dict[int, tuple[float, tuple[int, ...]]] = {}
    for bit_offset in reversed(range(0, max_bits, WIDTHS.step)):
        count = np.count_nonzero(ids >= 1 << bit_offset) if bit_offset else len(ids)
        candidates = []
        for width in WIDTHS:
            cost, next_widths = best_by_offset.get(bit_offset + width, (0, ()))
            candidates.append(
                (
                    cost + count * (width + bool(next_widths) * (1 + 32 / RANK_STEP)),
                    (width, *next_widths),
                )
            )
        best_by_offset[bit_offset] = min(candidates)
    return best_by_offset[0][1]


class CodeReader:
    """Random-access reader for a DAC file. Opening it reads only the header and the level table."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        header = source.read_at(HEADER_BYTES, 0)
        if len(header) < HEADER_BYTES or not header.startswith(MAGIC):
            raise ValueError("not a file of token codes")
        _, n_levels, self.n_documents, self.n_unnamed = struct.unpack(HEADER, header)
        level_table = list(
            struct.iter_unpack(
                LEVEL, source.read_at(n_levels * LEVEL_BYTES, HEADER_BYTES)
            )
        )
        self.n_tokens = level_table[0][1]
        self.index = HEADER_BYTES + n_levels * LEVEL_BYTES
        self.levels: list[Level] = []
        chunks_offset = self.index + 8 * (2 * self.n_documents + 1)
        for width, count in level_table:
            bitmap_offset = (
                chunks_offset
                + -(-count // PACK_GROUP_SIZE) * width * PACK_GROUP_SIZE // 8
            )
            ranks_offset = bitmap_offset + -(-count // 8)
            self.levels.append(Level(width, chunks_offset, bitmap_offset, ranks_offset))
            chunks_offset = ranks_offset + 4 * -(-count // RANK_STEP)
        if self.levels[-1].bitmap != source.size():
            raise ValueError(
                "the file of token codes is not as long as its header says"
            )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        index = self._array("<i8", self.index, 0, 2 * self.n_documents + 1)
        null_mask = np.arange(self.n_documents) < self.n_unnamed
        return (
            pa.array(index[: self.n_documents], mask=null_mask),
            index[self.n_documents :],
        )

    def token(self, position: int) -> int:
        return int(self.tokens(position, position + 1)[0])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [start, stop), reading only the chunks for that range."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"tokens {start} to {stop} of {self.n_tokens}")
        return self._read(0, start, stop) if start < stop else np.zeros(0, "<u4")

    def _read(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self.levels[depth]
        group_bytes = level.width * PACK_GROUP_SIZE // 8
        packed = self._array(
            "u1",
            level.chunks,
            start // PACK_GROUP_SIZE * group_bytes,
            -(-stop // PACK_GROUP_SIZE) * group_bytes,
        )
        ids = _unpack(packed, level.width)[start % PACK_GROUP_SIZE :][: stop - start]
        if depth + 1 < len(self.levels):
            block, offset_in_block = divmod(start, RANK_STEP)
            bitmap = self._array(
                "u1", level.bitmap, block * RANK_STEP // 8, -(-stop // 8)
            )
            has_more_bits = np.unpackbits(bitmap, bitorder="little").view(bool)
            if len(
                continued_indices := np.flatnonzero(
                    has_more_bits[offset_in_block:][: stop - start]
                )
            ):
                rank = int(self._array("<u4", level.ranks, block, block + 1)[0]) + int(
                    has_more_bits[:offset_in_block].sum()
                )
                ids[continued_indices] |= (
                    self._read(depth + 1, rank, rank + len(continued_indices))
                    << level.width
                )
        return ids

    def _array(
        self, dtype: str, section_offset: int, start: int, stop: int
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        return np.frombuffer(
            self.source.read_at(
                (stop - start) * itemsize, section_offset + start * itemsize
            ),
            dtype,
        )


def _pack(ids: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros(-(-len(ids) // PACK_GROUP_SIZE), "<u8")
    for lane in range(PACK_GROUP_SIZE):
        chunks = ids[lane::PACK_GROUP_SIZE] & ((1 << width) - 1)
        words[: len(chunks)] |= chunks.astype("<u8") << (lane * width)
    return words.view(np.uint8).reshape(-1, 8)[:, : width * PACK_GROUP_SIZE // 8]


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    groups = packed.reshape(-1, width * PACK_GROUP_SIZE // 8)
    words = np.zeros((len(groups), 8), np.uint8)
    words[:, : groups.shape[1]] = groups
    ids = np.empty((len(groups), PACK_GROUP_SIZE), "<u4")
    for lane in range(PACK_GROUP_SIZE):
        ids[:, lane] = (words.view("<u8")[:, 0] >> (lane * width)) & ((1 << width) - 1)
    return ids.ravel()

"""Token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token IDs are assigned codes by descending frequency, and each code is split into bytes. Level 0 stores
the low byte of every code, level 1 the next byte of codes that have one, and so on. Each level's bitmap
marks the entries that continue, and an entry's rank (the number of set bits before it) is its index in
the next level. Reading a token therefore takes a few bytes per level and no block decoding.

All values are little-endian. ``MAGIC`` is followed by the section count and the section boundary
offsets, as 64-bit integers. The sections are:

- the document IDs (int64) and their token offsets (int64, plus a final end offset);
- the token ID for each code (uint32);
- each level's bytes and, for all but the last level, its bitmap and rank directory, which
  stores the cumulative set-bit count at intervals of ``RANK_BITS`` entries (int64).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tabwright.llm.batches import sizes_to_offsets

MAGIC = b"TWDAC\x00\x00\x01"
RANK_BITS = 512
DOC_IDS, DOC_OFFSETS, SYMBOLS, FIRST_LEVEL = range(4)


def write_tokens(
    sink: pa.NativeFile,
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    chunks: Sequence[np.ndarray],
) -> None:
    """Write a token file. ``offsets`` marks document boundaries in the concatenated ``chunks`` of token IDs."""
    vocab_size = max(int(chunk.max()) for chunk in chunks) + 1
    counts = sum(np.bincount(chunk, minlength=vocab_size) for chunk in chunks)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    code_by_token = np.zeros(
        vocab_size, np.uint16 if len(symbols) <= 1 << 16 else np.uint32
    )
    code_by_token[symbols] = np.arange(len(symbols))
    codes = np.concatenate([code_by_token[chunk] for chunk in chunks])
    sections = [
        doc_ids.astype("<i8"),
        offsets.astype("<i8"),
        symbols.astype("<u4"),
        codes.astype(np.uint8),
    ]
    while (has_next_byte := codes > 0xFF).any():
        bitmap = np.packbits(has_next_byte, bitorder="little")
        ranks = sizes_to_offsets(np.bitwise_count(bitmap))[:: RANK_BITS // 8]
        codes = codes[has_next_byte] >> 8
        sections += [bitmap, ranks.astype("<i8"), codes.astype(np.uint8)]
    bounds = (
        len(MAGIC)
        + 8 * (len(sections) + 2)
        + sizes_to_offsets([section.nbytes for section in sections])
    )
    for buffer in (MAGIC, np.array([len(sections), *bounds], "<i8"), *sections):
        sink.write(buffer)


class TokenFile:
    """Random-access token file reader that fetches only the bytes needed for each request."""

    def __init__(self, source: pa.NativeFile):
        header = source.read_at(len(MAGIC) + 8, 0)
        if not header.startswith(MAGIC):
            raise ValueError("Not a token file")
        n_sections = int.from_bytes(header[len(MAGIC) :], "little")
        self._source = source
        self._bounds = np.frombuffer(
            source.read_at(8 * (n_sections + 1), len(header)), "<i8"
        ).tolist()
        if self._bounds[-1] != source.size():
            raise ValueError("The token file is incomplete")

    def __len__(self) -> int:
        return self._bounds[FIRST_LEVEL + 1] - self._bounds[FIRST_LEVEL]

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document IDs and their token boundary offsets."""
        return self._section(DOC_IDS, "<i8"), self._section(DOC_OFFSETS, "<i8")

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"The file has {len(self):,} tokens")
        if start == stop:
            return np.empty(0, "<u4")
        codes = self._codes(FIRST_LEVEL, int(start), int(stop))
        min_code = int(codes.min())
        return self._section(SYMBOLS, "<u4", min_code, int(codes.max()) + 1)[
            codes - min_code
        ]

    def _codes(self, section: int, start: int, stop: int) -> np.ndarray:
        """Decode entries of the level stored at ``section``, including continuation bytes from higher levels."""
        codes = self._section(section, "u1", start, stop).astype(np.uint32)
        if section + 2 < len(self._bounds):
            block, bit_offset = divmod(start, RANK_BITS)
            bitmap = self._section(
                section + 1, "u1", block * RANK_BITS // 8, (stop + 7) // 8
            )
            bits = np.unpackbits(bitmap, bitorder="little").view(bool)
            if len(
                continuation_indices := np.flatnonzero(
                    bits[bit_offset : bit_offset + len(codes)]
                )
            ):
                rank = int(
                    self._section(section + 2, "<i8", block, block + 1)[0]
                    + bits[:bit_offset].sum()
                )
                codes[continuation_indices] |= (
                    self._codes(section + 3, rank, rank + len(continuation_indices))
                    << 8
                )
        return codes

    def _section(
        self, section: int, dtype: str, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        itemsize, (section_start, section_end) = (
            np.dtype(dtype).itemsize,
            self._bounds[section : section + 2],
        )
        n_bytes = (
            section_end - section_start if stop is None else (stop - start) * itemsize
        )
        return np.frombuffer(
            self._source.read_at(n_bytes, section_start + start * itemsize), dtype
        )

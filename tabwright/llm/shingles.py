"""Word shingling and minimum overlap bounds for a Jaccard similarity threshold."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabwright.llm.batches import sizes_to_offsets, mix64


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over word shingles of length ``words``, with an inclusive threshold of ``percent``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle
    length yields one shingle of all its words. Each shingle is represented by a 64-bit hash.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent must lie in (0, 100]")

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-self.percent * size // 100)

    def pair_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets of these sizes to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order. Null text yields an empty array."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        text_offsets = sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()]

        # Zero-pad each text so that a short text's only shingle does not include words from the next text.
        pad_width = self.words - 1
        padded = np.insert(
            hashes[words.indices.to_numpy()[is_word]],
            np.repeat(text_offsets[1:], pad_width),
            0,
        )
        shingles = padded[: len(padded) - pad_width]
        for shift in range(1, self.words):
            shingles = mix64(shingles) + padded[shift : shift + len(shingles)]
        shingle_sets = []
        for text_idx, (start, stop) in enumerate(pairwise(text_offsets.tolist())):
            n_shingles = max(stop - start - pad_width, min(stop - start, 1))
            sorted_hashes = np.sort(
                shingles[start + text_idx * pad_width :][:n_shingles]
            )
            shingle_sets.append(
                np.delete(
                    sorted_hashes,
                    np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]),
                )
            )
        return shingle_sets

"""Split text into words (runs of letters in one script) and compute hashed character n-gram features."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabwright.llm.batches import to_binary_array, sizes_to_offsets, to_byte_buffer

BUCKET_BITS = 17
N_BUCKETS = 1 << BUCKET_BITS
MAX_ORDER = 4
# The main Unicode blocks of each script. Letters outside these ranges share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script id 0 is reserved for non-word characters, and 1 for letters outside the ranges above.
N_SCRIPTS = len(SCRIPT_RANGES) + 2


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    ``bounds`` holds each text's offset into the word arrays. Per word, ``form`` indexes its distinct form, and
    ``start`` and ``end`` give its span in the text. Per form, ``script`` is the script id and ``letters`` the letter count.
    ``spelled`` concatenates the forms' lowercase code points, with a 0 separator before each form at the offsets in ``marks``.
    """

    bounds: np.ndarray
    form: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    letters: np.ndarray
    spelled: np.ndarray
    marks: np.ndarray

    def buckets(self) -> Iterator[np.ndarray]:
        """For each n-gram order, yield the hash bucket at each offset in ``spelled`` (``N_BUCKETS`` if not within one form)."""
        size = len(self.spelled)
        padded = np.pad(self.spelled, (0, MAX_ORDER)).astype(np.uint64)
        hashes = np.zeros(size, np.uint64)
        within_form = np.ones(size, bool)
        for order in range(MAX_ORDER):
            hashes = (hashes + padded[order : order + size] + 1) * np.uint64(
                0x9E3779B97F4A7C15
            )
            if order > 1:
                within_form &= padded[order - 1 : order - 1 + size] > 0
            buckets = (hashes >> 64 - BUCKET_BITS).view(np.int64)
            yield np.where(
                within_form if order else self.spelled > 0, buckets, N_BUCKETS
            )


class WordSplitter:
    """Splits text into words using lookup tables of each code point's script and lowercase mapping."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._is_letter = np.strings.isalpha(code_points.view("U1"))
        # Cased letters and combining marks are in the first two Unicode planes.
        low_plane_chars = [chr(code_point) for code_point in range(0x20000)]
        is_word_char = self._is_letter.copy()
        is_word_char[: len(low_plane_chars)] |= [
            unicodedata.category(char) in ("Mn", "Mc") for char in low_plane_chars
        ]
        self._script = is_word_char.astype(np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
            for first, last in ranges:
                self._script[first : last + 1] *= script_id
        self._lower = code_points
        self._lower[: len(low_plane_chars)] = [
            ord(char.lower()[0]) for char in low_plane_chars
        ]

    def __call__(self, texts: pa.Array) -> Words:
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
        text_starts = sizes_to_offsets([len(text) + 1 for text in strings])
        scripts = self._script.take(code_points)
        run_offsets = np.flatnonzero(np.append(True, scripts[1:] != scripts[:-1]))
        is_word = scripts[run_offsets[:-1]] > 0
        start = run_offsets[:-1][is_word]
        end = run_offsets[1:][is_word]
        bounds = np.searchsorted(start, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))

        forms = (
            to_binary_array(self._lower.take(code_points), run_offsets)
            .filter(is_word)
            .dictionary_encode()
        )
        data, offsets = to_byte_buffer(forms.dictionary)
        form_chars = data.view(np.uint32)
        form_starts = offsets[:-1] // 4
        letter_counts = np.diff(
            sizes_to_offsets(self._is_letter[form_chars])[offsets // 4]
        )
        separator_offsets = form_starts + np.arange(len(form_starts))
        form_fields = (
            self._script[form_chars[form_starts]],
            letter_counts,
            np.insert(form_chars, form_starts, 0),
            separator_offsets,
        )
        return Words(
            bounds,
            forms.indices.to_numpy(),
            start - base_offsets,
            end - base_offsets,
            *form_fields,
        )

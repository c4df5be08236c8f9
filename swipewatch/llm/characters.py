"""Character class counts for arrays of strings."""

from __future__ import annotations

import sys
import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipewatch.llm.text import raw_bytes


class CharClass(IntEnum):
    """Character classes. ``LETTER`` covers non-uppercase letters and combining marks."""

    LETTER = 0
    CAPITAL = 1
    DIGIT = 2
    SPACE = 3
    STOP = 4
    PAUSE = 5
    OUTCRY = 6
    PUNCTUATION = 7
    SYMBOL = 8
    CONTROL = 9


_CLASS_BY_CATEGORY = {
    "L": CharClass.LETTER,
    "M": CharClass.LETTER,
    "N": CharClass.DIGIT,
    "Z": CharClass.SPACE,
    "P": CharClass.PUNCTUATION,
    "S": CharClass.SYMBOL,
    "C": CharClass.CONTROL,
}

# Characters whose role in prose differs from their Unicode category.
_CLASS_OVERRIDES = {
    CharClass.SPACE: "\t\n\v\f\r",
    CharClass.STOP: ".。",
    CharClass.PAUSE: ",;:，、",
    CharClass.OUTCRY: "!?¡¿！？",
    CharClass.SYMBOL: "#%&*@\\_",
    CharClass.CONTROL: "�",
}


def count_char_classes(strings: pa.Array) -> np.ndarray:
    """Return a count matrix with one row per string and one column per :class:`CharClass`."""
    code_points = np.frombuffer(
        str(raw_bytes(strings)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    flat_indices = np.repeat(
        np.arange(len(strings)) * len(CharClass), pc.utf8_length(strings).to_numpy()
    )
    flat_indices += _build_char_class_table().take(code_points)
    return np.bincount(flat_indices, minlength=len(strings) * len(CharClass)).reshape(
        -1, len(CharClass)
    )


def safe_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return ``counts / totals``, clamping totals to at least 1 so that 0 / 0 gives 0."""
    return counts / np.maximum(totals, 1)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classify = cache(
        lambda category: (
            CharClass.CAPITAL if category == "Lu" else _CLASS_BY_CATEGORY[category[0]]
        )
    )
    class_table = np.fromiter(map(classify, categories), np.uint8)
    for char_class, characters in _CLASS_OVERRIDES.items():
        class_table[list(map(ord, characters))] = char_class
    return class_table

"""Texts, words and word windows of Arrow batches as numpy arrays.

Everything here works on the UTF-8 bytes of many texts laid end to end, so no Python
object is made per text or per word. Hashes are 64-bit polynomial hashes: equal
sequences have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: True for the bytes of words when only ASCII white space separates them.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Small ASCII letters for capital ones; other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: True for ASCII letters and for all bytes of other characters.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
#: The same with digits.
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = True


class Texts(NamedTuple):
    """Rows ``first`` to ``last`` of a batch; text i holds ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices of about ``limit`` bytes; a longer text has a slice of its own.

    NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    if not len(column):
        return
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(texts: Texts, letters: np.ndarray = NOT_SPACE) -> Words:
    """Longest runs of the bytes that ``letters`` marks, never across two texts."""
    inside = letters[texts.data]
    n = len(inside)
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    before[texts.offsets] = False
    starts = np.flatnonzero(inside & ~before[:n])
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    after[texts.offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        size = max(n, SLICE_BYTES + 1)
        out = np.full(size, base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Hasher:
    """Hashes of any stretches of one sequence of bytes or 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        terms = (values.astype(np.uint64) + np.uint64(1)) * _power(_FACTOR, self.n)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, self.n + 1)[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` values that start at each place."""
        if self.n < width:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:-width]) * _power(_INVERSE, self.n + 1)[:self.n - width + 1])


def inside_rows(bounds: np.ndarray, width: int, total: int) -> np.ndarray:
    """Marks the places where a window of ``width`` fits into the row that it starts in."""
    fits = np.zeros(total + 1, np.int32)
    last = np.maximum(bounds[1:] - width + 1, bounds[:-1])
    np.add.at(fits, bounds[:-1], 1)
    np.add.at(fits, last, -1)
    return np.cumsum(fits[:total]) > 0


def shingle_sets(texts: Texts, width: int, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word windows of each text, sorted, and where each text's begin.

    A text of fewer than ``width`` words has one window with all its words, one without words has none.
    """
    words = find_words(texts, letters)
    tokens = Hasher(texts.data).spans(words.starts, words.ends)
    counts = np.diff(words.bounds)
    places = np.flatnonzero(inside_rows(words.bounds, width, len(tokens)))
    short = np.flatnonzero((counts > 0) & (counts < width))
    starts = np.concatenate([places, words.bounds[short]])
    ends = np.concatenate([places + width, words.bounds[short + 1]])
    hashes = Hasher(tokens).spans(starts, ends)
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(counts) + 1))


def hash_words(texts: Texts, letters: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of texts without regard to ASCII case, and their hashes."""
    texts = texts._replace(data=LOWER[texts.data])
    words = find_words(texts, letters)
    return words, Hasher(texts.data).spans(words.starts, words.ends)


def hash_text(text: str, letters: np.ndarray) -> np.ndarray:
    """The hashes of one text's words, as ``hash_words`` gives them."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    return hash_words(Texts(0, 1, data, np.array([0, len(data)])), letters)[1]


def find_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The place of each value in a sorted table, -1 if it isn't there."""
    if not len(table):
        return np.full(len(values), -1)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[place] == values, place, -1)

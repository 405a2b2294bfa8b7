"""Removal of 13-word passages that an earlier document has too, with FM-indexes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from classbook.llm.arrays import NOT_SPACE, Hasher, Texts, find_words
from classbook.llm.repeats import remove_repeats
from classbook.llm.suffixes import suffix_array

WINDOW, GRAM = 13, 5


class FMIndex:
    """Backward search over the Burrows-Wheeler transform of many stretches, kept as a wavelet matrix.

    ``values`` are numbers from 1; 0 stands where a stretch begins, so no match runs across two.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.order = suffix_array(values, lengths, small=False)
        begins = np.zeros(len(values), bool)
        begins[np.cumsum(lengths) - lengths] = True
        last = np.where(begins[self.order], 0, values[self.order - 1])
        top = int(values.max(initial=0))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=top + 1))])
        # A value that ends its stretch comes before the same value with more after it.
        self.inner = self.before[:-1] + np.bincount(values[np.cumsum(lengths) - 1], minlength=top + 1)
        self.levels = []
        for bit in range(top.bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), int(len(last) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])

    def extend(self, value: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``value`` and go on as those from ``low`` to ``high`` do."""
        zero = np.zeros_like(low)
        for bit, ones, zeros in self.levels:
            one = (value >> bit & 1).astype(bool)
            low, high, zero = (np.where(one, zeros + ones[x], x - ones[x]) for x in (low, high, zero))
        return self.inner[value] + low - zero, self.inner[value] + high - zero

    def match(self, values: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics: for each place in ``ends`` how many values before it are found, and the suffixes with them."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.order))
        found, open_ = np.zeros(len(ends), np.int64), np.arange(len(ends))
        for step in range(1, most + 1):
            open_ = open_[ends[open_] >= step]
            value = values[ends[open_] - step]
            a, b = self.extend(value, low[open_], high[open_]) if step > 1 else (self.before[value], self.before[value + 1])
            open_, a, b = open_[a < b], a[a < b], b[a < b]
            low[open_], high[open_], found[open_] = a, b, step
        return found, low, high


def first_documents(values: np.ndarray, lengths: np.ndarray, windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id with each window's words."""
    _, words = np.unique(values, return_inverse=True)
    words = words + 1
    index = FMIndex(words, lengths)
    ends = np.arange(int(windows.sum())) + np.repeat(np.cumsum(lengths) - lengths - (np.cumsum(windows) - windows), windows) + WINDOW
    _, low, high = index.match(words, ends, WINDOW)
    owner = np.append(np.repeat(ids, lengths)[index.order], 0)
    groups, which = np.unique(low, return_inverse=True)
    until = np.zeros(len(groups), np.int64)
    until[which] = high
    least = np.minimum.reduceat(owner, np.stack([groups, until], axis=1).ravel())[::2]
    return least[which]


def words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts, NOT_SPACE)
    return Hasher(texts.data).spans(words.starts, words.ends), words.bounds


def _without(raw: bytes, gone: np.ndarray) -> bytes:
    return b" ".join(w for w, g in zip(raw.split(), gone.tolist()) if not g)


def remove_repeated_passages(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, n_words, n_removed, n_spans and kept_sha256 (of the words left, with single blanks).

    Every word goes that lies in 13 consecutive words which also start in a document with a smaller id. NULL counts
    as empty; rows with the same id don't remove each other's words.
    """
    return remove_repeats(docs, words_of, WINDOW, GRAM, WINDOW, first_documents, _without, text, id_column).withColumnRenamed("n_units", "n_words")


def remove_repeated_passages_job(spark, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated 13-word passages."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))

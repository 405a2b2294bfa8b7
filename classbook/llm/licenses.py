"""License scan: find license notices in texts, with how much of the notice is there and where.

Three-word fingerprints of the notices, winnowed, form an inverted index. A text that has some
of a notice's fingerprints is aligned with it word by word inside a band around the place
that the fingerprints point to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.arrays import LETTERS_AND_DIGITS, Hasher, find_in, hash_text, hash_words, text_slices
from classbook.llm.notices import NOTICES, TELLING

GRAM, WINNOW, BAND = 3, 2, 4
MIN_COVERAGE = 0.8


class Index:
    """Fingerprints of all notices, sorted, each with its notice and its place there."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        self.words = [hash_text(t, LETTERS_AND_DIGITS) for texts in notices.values() for t in texts]
        telling = hash_text(TELLING, LETTERS_AND_DIGITS)
        self.telling = [np.intersect1d(w, telling) for w in self.words]
        entries = []
        for k, words in enumerate(self.words):
            grams = Hasher(words).windows(min(GRAM, len(words)))
            picked = {i + int(grams[i:i + WINNOW].argmin()) for i in range(max(1, len(grams) - WINNOW + 1))}
            entries += [(int(grams[i]), k, i) for i in picked]
        entries.sort()
        self.grams = np.array([e[0] for e in entries], np.uint64)
        self.notice, self.place = np.array([e[1:] for e in entries]).T

    def candidates(self, grams: np.ndarray) -> np.ndarray:
        """(notice, place of the notice's first word) wherever a fingerprint is found, those with most fingerprints first.

        The places may be negative.
        """
        at = np.flatnonzero(find_in(grams, np.unique(self.grams)) >= 0)
        first, last = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        entry = np.concatenate([np.arange(a, b) for a, b in zip(first, last)]) if len(at) else np.zeros(0, int)
        found, often = np.unique(np.stack([self.notice[entry], np.repeat(at, last - first) - self.place[entry]], axis=1),
                                 axis=0, return_counts=True)
        return found[np.argsort(-often, kind="stable")]

    def may_match(self, k: int, words: np.ndarray, start: int, min_coverage: float) -> bool:
        """Whether the words around ``start`` include enough of notice ``k`` in any order, and all its telling words."""
        near = words[max(0, start - BAND):max(0, start + len(self.words[k]) + BAND)]
        return (np.isin(self.words[k], near).sum() >= min_coverage * len(self.words[k])
                and bool(np.isin(self.telling[k], near).all()))


def align(notice: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int]:
    """Best alignment of a notice with the words near ``start``: matched words, first and last place (exclusive).

    Only words up to ``BAND`` places off the diagonal are compared; skipped words on either side cost nothing.
    """
    best = {d: (0, -1, -1) for d in range(-BAND, BAND + 1)}
    for i, w in enumerate(notice):
        row: dict[int, tuple[int, int, int]] = {}
        for d in range(-BAND, BAND + 1):
            j = start + i + d
            n, a, b = best[d]
            options = [(n, -a, -b), *([(x[0], -x[1], -x[2]) for x in (best.get(d + 1), row.get(d - 1)) if x])]
            if 0 <= j < len(words) and words[j] == w:
                options.append((n + 1, -(a if n else j), -(j + 1)))
            n, a, b = max(options)
            row[d] = (n, -a, -b)
        best = row
    n, a, b = max((n, -a, -b) for n, a, b in best.values())
    return n, -a, -b


def scan_licenses(docs: DataFrame, text: str = "text", id_column: str = "doc_id", notices: dict[str, list[str]] | None = None,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per notice found: id, license, coverage (share of its words) and its span in bytes and in words.

    A notice that occurs twice gives two rows; of notices on the same words the one with the most
    matched words stays, on a tie the one with the highest coverage, then the shortest span. NULL and empty texts have none; repeated rows are scanned each.
    """
    index = Index(notices or NOTICES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for texts in text_slices(batch.column(1)):
                words, hashes = hash_words(texts, LETTERS_AND_DIGITS)
                found: list[tuple] = []
                spans: dict[tuple[int, int], list[tuple[int, int]]] = {}
                for k, start in index.candidates(Hasher(hashes).windows(GRAM)).tolist():
                    row = int(np.searchsorted(words.bounds, max(start, 0) + len(index.words[k]) // 2, "right")) - 1
                    rows = {int(np.searchsorted(words.bounds, p, "right")) - 1 for p in (max(start, 0), start + len(index.words[k]) - 1)} | {row}
                    for row in rows:
                        if 0 <= row < len(words.bounds) - 1:
                            low, high = words.bounds[row], words.bounds[row + 1]
                            middle = start + len(index.words[k]) // 2
                            if (any(a <= middle < b for a, b in spans.get((row, k), ()))
                                    or not index.may_match(k, hashes[low:high], start - int(low), min_coverage)):
                                continue
                            n, a, b = align(index.words[k], hashes[low:high], start - int(low))
                            if n >= min_coverage * len(index.words[k]) and np.isin(index.telling[k], hashes[low + a:low + b]).all():
                                found.append((row, -n, -n / len(index.words[k]), b - a, k, int(low) + a, int(low) + b))
                                spans.setdefault((row, k), []).append((int(low) + a, int(low) + b))
                kept: list[tuple] = []
                for row, n, _, _, k, a, b in sorted(set(found)):
                    if all(b <= x[3] or a >= x[4] for x in kept):
                        kept.append((row, n, k, a, b))
                yield pa.RecordBatch.from_pylist([{
                    "id": ids[texts.first + row].as_py(), "license": index.names[k], "coverage": -n / len(index.words[k]),
                    "start_byte": int(words.starts[a] - texts.offsets[row]), "end_byte": int(words.ends[b - 1] - texts.offsets[row]),
                    "start_word": int(a - words.bounds[row]), "end_word": int(b - words.bounds[row])}
                    for row, n, k, a, b in kept], schema=SCHEMA)

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(scan, "id long, license string, coverage double, start_byte long, end_byte long, start_word long, end_word long")
            .withColumnRenamed("id", id_column))


SCHEMA = pa.schema([("id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("start_byte", pa.int64()),
                    ("end_byte", pa.int64()), ("start_word", pa.int64()), ("end_word", pa.int64())])


def scan_licenses_job(spark, tables_dir: str) -> DataFrame:
    """The license notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))

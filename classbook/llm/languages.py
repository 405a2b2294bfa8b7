"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one vector:
the first is permuted twice, the second once, and all are multiplied. The sum over a text is
its profile, the sum over all texts of a language is the language's prototype, and a text gets
the language whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbook.llm.arrays import Texts, text_slices

DIMENSIONS = 512
LETTER_KINDS = 32
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point: 0 for no letter, 1 to 26 for a to z, else one of five more."""
    out = np.zeros(0x110000, np.uint8)
    for c in range(0x110000):
        x = chr(c)
        if x.isalpha():
            low = ord(x.lower()[0])
            out[c] = low - 96 if 97 <= low <= 122 else 27 + low * 7 % 5
    return out


@functools.lru_cache(maxsize=1)
def _gram_vectors() -> np.ndarray:
    """The bound vector of any three kinds; what isn't a letter counts as a gap between words."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (LETTER_KINDS, DIMENSIONS))
    once, twice = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    return (twice[:, None, None] * once[None, :, None] * letters[None, None]).reshape(-1, DIMENSIONS)


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of three neighbouring letters or gaps, and the text of each; a run of gaps counts as one."""
    if not len(texts.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.flatnonzero((texts.data & 0xC0) != 0x80)
    rows = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(np.searchsorted(begins, texts.offsets)))
    kinds = _kinds()[points].astype(np.int64)
    keep = np.ones(len(kinds), bool)
    keep[1:] = (kinds[1:] > 0) | (kinds[:-1] > 0) | (rows[1:] != rows[:-1])
    kinds, rows = kinds[keep], rows[keep]
    codes = (kinds[:-2] * LETTER_KINDS + kinds[1:-1]) * LETTER_KINDS + kinds[2:]
    inside = (rows[2:] == rows[:-2]) & (codes > 0)
    return codes[inside], rows[:-2][inside]


def has_letters(texts: Texts) -> np.ndarray:
    points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.flatnonzero((texts.data & 0xC0) != 0x80)
    letters = np.concatenate([[0], np.cumsum(_kinds()[points] > 0)])
    return np.diff(letters[np.searchsorted(begins, texts.offsets)]) > 0


def profiles(codes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The profile of each of ``n`` texts, scaled to length 1 (0 without three letters in a row)."""
    out, vectors = np.zeros((n, DIMENSIONS), np.float32), _gram_vectors()
    bounds = np.searchsorted(rows, np.arange(n + 1))
    for i in range(n):
        counts = np.bincount(codes[bounds[i]:bounds[i + 1]])
        found = np.flatnonzero(counts)
        if len(found):
            out[i] = counts[found].astype(np.float32) @ vectors[found]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language in ``docs``; rows without a language or a text don't count.

    Every task bundles its texts first, and a vector per language comes to the driver.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for texts in text_slices(batch.column(0)):
                codes, rows = grams(texts)
                own = names[texts.first:texts.last]
                for name in set(own):
                    new = np.bincount(codes[(own == name)[rows]], minlength=LETTER_KINDS ** 3)
                    counts[name] = counts.get(name, 0) + new
        for name, c in counts.items():
            vector = c @ _gram_vectors().astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(vector)],
                                             names=["lang", "i", "value"])

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("t"), F.col(lang).alias("l"))
    sums = known.mapInArrow(bundle, "lang string, i long, value double").groupBy("lang", "i").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = {}
    for r in sums.collect():
        found.setdefault(r.lang, np.zeros(DIMENSIONS))[r.i] = r.value
    return {name: v / np.linalg.norm(v) for name, v in sorted(found.items()) if v.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per text: id, lang_pred and score (the cosine, 0 if negative).

    A text that is NULL or has no letter gets 'und' with score 0, as does every text without prototypes;
    a text with letters but no three places in a row gets the first language with score 0.
    """
    names = [*prototypes]
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                n = texts.last - texts.first
                lang, score = np.full(n, UNKNOWN, object), np.zeros(n)
                if names:
                    near = profiles(*grams(texts), n) @ matrix.T
                    lettered = has_letters(texts)
                    lang[lettered] = np.array(names, object)[near.argmax(axis=1)][lettered]
                    score[lettered] = np.clip(near.max(axis=1), 0, 1)[lettered]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, n), pa.array(lang, pa.string()), pa.array(score)],
                                                 names=["id", "lang_pred", "score"])

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_column))


def fold(id_column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def identify_documents_job(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(docs, learn_prototypes(docs.where(fold("doc_id", 3) != 1)))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")

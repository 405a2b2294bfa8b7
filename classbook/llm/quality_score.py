"""Quality of texts by boosted trees over their statistics, learned from labelled texts.

Each text becomes a row of numbers: shares of character classes, lengths of words and lines, repetition. Trees are grown
one after the other on histograms of these numbers, each on what the ones before still get wrong. All trees are complete
and lie in flat arrays, so that many texts go down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.arrays import NOT_SPACE, Hasher, Texts, find_words, inside_rows, text_slices
from classbook.llm.languages import fold
from classbook.session import checkpoint_root

TRAINING_TEXTS = 20_000
TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.2
MIN_WEIGHT = 1.0


def _marked(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


#: Bytes counted for each text; those of characters beyond ASCII count as one class.
CLASSES = {
    "small": np.isin(np.arange(256), np.arange(97, 123)), "capital": np.isin(np.arange(256), np.arange(65, 91)),
    "digit": _marked("0123456789"), "sentence": _marked(".,;:?'\"()-"), "shout": _marked("!"), "markup": _marked("<>{}[]=/\\"),
    "symbol": _marked("#*$%&|@^~+_"), "line": _marked("\n"), "beyond": np.arange(256) >= 128,
}
STATISTICS = [*CLASSES, "length", "words", "word_length", "long_words", "capital_starts", "line_words", "distinct_words", "repeated_fives"]


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(marks)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _distinct(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((hashes, rows))
    h, r = hashes[order], rows[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    return np.bincount(r[new], minlength=n)


def statistics(texts: Texts) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all are 0 for an empty text."""
    n, size = len(texts.offsets) - 1, np.diff(texts.offsets)
    words = find_words(texts, NOT_SPACE)
    count, length = np.diff(words.bounds), words.ends - words.starts
    some, any_word = np.maximum(size, 1), np.maximum(count, 1)
    out = [_per_text(marks[texts.data], texts.offsets) / some for marks in CLASSES.values()]
    rows = np.repeat(np.arange(n), count)
    tokens = Hasher(texts.data).spans(words.starts, words.ends)
    fives = np.flatnonzero(inside_rows(words.bounds, 5, len(tokens)))
    windows = Hasher(tokens).windows(5)[fives] if len(fives) else np.zeros(0, np.uint64)
    n_fives = np.bincount(rows[fives], minlength=n)
    out += [np.log1p(size), np.log1p(count), _per_text(length, words.bounds) / any_word,
            _per_text(length > 12, words.bounds) / any_word,
            _per_text(CLASSES["capital"][texts.data[words.starts]], words.bounds) / any_word,
            count / (1 + out[list(CLASSES).index("line")] * some),
            _distinct(tokens, rows, n) / any_word,
            1 - _distinct(windows, rows[fives], n) / np.maximum(n_fives, 1) * (n_fives > 0) - (n_fives == 0)]
    return np.stack(out, axis=1)


class Trees(NamedTuple):
    """Complete trees of ``DEPTH``: at node i a value above the limit leads to node 2i + 2, another to 2i + 1."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability (0 to 1) of label 1 for each row of statistics."""
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        tree, row = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
        for _ in range(DEPTH if len(self.leaf) else 0):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.limit[tree, node])
        return 1 / (1 + np.exp(-(self.start + self.leaf[tree, node - (2 ** DEPTH - 1)].sum(axis=1) if len(self.leaf) else np.full(len(x), self.start))))


def grow(x: np.ndarray, y: np.ndarray, trees: int = TREES) -> Trees:
    """Learn from rows of statistics and their labels (0 or 1). Without both labels the score is the same for all."""
    inner = 2 ** DEPTH - 1
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    features, limits, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(start, features[:0], limits[:0], leaves[:0])
    n, width = x.shape
    cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    bins = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    guess = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-guess))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for depth in range(DEPTH):
            first, here = 2 ** depth - 1, 2 ** depth
            place = (((node - first)[:, None] * width + np.arange(width)) * BINS + bins).ravel()
            g, h = (np.bincount(place, np.repeat(v, width), here * width * BINS).reshape(here, width, BINS).cumsum(axis=2) for v in (slope, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            gain[(h < MIN_WEIGHT) | (all_h - h < MIN_WEIGHT)] = 0
            best = gain[:, :, :-1].reshape(here, -1).argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            split = gain[np.arange(here), feature, cut] > 1e-9
            features[t, first:first + here] = feature
            limits[t, first:first + here] = np.where(split, cuts[feature, cut], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), features[t, node]] > limits[t, node])
        leaf = node - inner
        leaves[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        guess += leaves[t, leaf]
    return Trees(start, features, limits, leaves)


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id", label: str = "quality") -> DataFrame:
    """One row per text: its id and score, the probability that ``label`` is 1.

    ``labels`` (id, label) are the ones to learn from. At most ``TRAINING_TEXTS`` of them, chosen by a hash of the id, are
    used; of an id with several labels the highest counts, and NULL labels don't. A NULL text counts as empty and gets the
    score that the trees give to a text without characters. Without labels every score is 0.5. Repeated rows give repeated rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    chosen = (labels.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("double").alias("label"))
              .where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.last - part.first),
                                                  *map(pa.array, np.ascontiguousarray(statistics(part).T))], names=["label", *STATISTICS])

    known = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(
        measure, "label double, " + ", ".join(f"{s} double" for s in STATISTICS)).toPandas()
    known = known.sort_values(list(known.columns))  # the order of rows must not change the sums that trees are grown on
    trees = grow(known[STATISTICS].to_numpy(float), known["label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.last - part.first),
                                                  pa.array(trees.score(statistics(part)))], names=["id", "score"])

    return texts.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_column)


def quality_score_job(spark, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """The quality of every document, learned from two of three folds."""
    checkpoint_root(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))

"""Ranked search: the texts that match each query best, exactly, with ball trees over sparse text vectors.

A text's vector holds a whole number for each of its terms, and its score is the inner product with the weights of the
query's terms. Every task sorts its texts into balls of similar ones. A ball's centre and radius bound the score of all
texts in it, so a query looks into the most promising balls first and stops when no other can hold a better text than it
already has. One radius over thousands of terms would be too wide to exclude anything, so terms are dealt to groups, each
with its own radius. Bounds are rounded up, and the scores that count are whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classbook.llm.arrays import LETTERS_AND_DIGITS, find_in, hash_words, text_slices
from classbook.session import checkpoint_root, work_dir

BEST = 10
#: Queries searched in one pass; their terms go to every task.
QUERIES = 2_000
TREE_TEXTS = 8_192
LEAF_TEXTS = 32
GROUPS = 1_024
#: More than the relative error of any sum of doubles here.
SAFE = 1 + 1e-9


class Texts(NamedTuple):
    """Sparse rows: text i has terms ``terms[bounds[i]:bounds[i + 1]]`` with the values beside them."""

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, order: np.ndarray) -> Texts:
        sizes = np.diff(self.bounds)[order]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - self.bounds[:-1][order], sizes)
        return Texts(self.ids[order], bounds, self.terms[place], self.values[place])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The inner product of every row with weights by term."""
        total = np.concatenate([np.zeros(1, weights.dtype), np.cumsum(weights[self.terms] * self.values)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


class BallTree:
    """Balls of texts: ball i holds texts ``spans[i]`` of ``texts`` and balls 2i + 1 and 2i + 2; the last level are leaves."""

    def __init__(self, texts: Texts, n_terms: int):
        depth = max(0, math.ceil(math.log2(max(1, len(texts.ids)) / LEAF_TEXTS)))
        order, self.spans = np.arange(len(texts.ids)), [(0, len(texts.ids))]
        for ball in range(2 ** depth - 1):
            first, last = self.spans[ball]
            part = texts.take(order[first:last])
            far = self._far_apart(part, n_terms)
            order[first:last] = order[first:last][np.argsort(far, kind="stable")]
            middle = (first + last) // 2
            self.spans += [(first, middle), (middle, last)]
        self.first_leaf = 2 ** depth - 1
        self.texts = texts.take(order)
        self.centres, self.radii = (np.zeros((len(self.spans), n), np.float32) for n in (n_terms, min(GROUPS, n_terms)))
        for ball, span in enumerate(self.spans):
            self._enclose(ball, *span)

    @staticmethod
    def _far_apart(part: Texts, n_terms: int) -> np.ndarray:
        """Where each text lies between two that are far from each other."""
        if len(part.ids) < 2:
            return np.zeros(len(part.ids))
        length = np.sqrt(np.maximum(part._replace(values=part.values ** 2).times(np.ones(n_terms)), 1))

        def near(row: int) -> np.ndarray:
            weights = np.zeros(n_terms)
            at = slice(part.bounds[row], part.bounds[row + 1])
            weights[part.terms[at]] = part.values[at] / length[row]
            return part.times(weights) / length

        one = near(0)
        other = near(int(one.argmin()))
        return near(int(other.argmin())) - other

    def _enclose(self, ball: int, first: int, last: int) -> None:
        """The mean of a ball's texts, and for each group of terms the distance of the farthest text from it."""
        a, b = self.texts.bounds[[first, last]]
        terms, values, n = self.texts.terms[a:b], self.texts.values[a:b], max(1, last - first)
        centre = (np.bincount(terms, values, self.centres.shape[1]) / n).astype(np.float32)
        groups = self.radii.shape[1]
        # Terms that a text lacks are as far away as the centre; its own terms replace their share.
        empty = np.bincount(np.arange(len(centre)) % groups, centre.astype(float) ** 2, groups)
        own = (values - centre[terms]) ** 2 - centre[terms].astype(float) ** 2
        row = np.repeat(np.arange(last - first), np.diff(self.texts.bounds[first:last + 1]))
        place = row * groups + terms % groups
        distance = np.bincount(place, own, (last - first) * groups).reshape(-1, groups).max(axis=0, initial=0) if last > first else 0
        self.centres[ball] = centre
        self.radii[ball] = np.nextafter(np.sqrt((empty + np.maximum(distance, 0)) * SAFE + 1), np.float32(np.inf), dtype=np.float32)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]]) -> None:
        """Bring ``best``, a heap of (score, -id), up to date with the texts of this tree."""
        groups, place = np.unique(terms % self.radii.shape[1], return_inverse=True)
        reach = np.sqrt(np.bincount(place, weights.astype(float) ** 2))
        bounds = ((self.centres[:, terms] @ weights.astype(float) + self.radii[:, groups] @ reach) * SAFE + 1).tolist()
        by_term = np.zeros(self.centres.shape[1], np.int64)
        by_term[terms] = weights
        todo = [(-bounds[0], 0)]
        while todo:
            bound, ball = heapq.heappop(todo)
            if len(best) == BEST and -bound < best[0][0]:
                return
            if ball < self.first_leaf:
                for half in (2 * ball + 1, 2 * ball + 2):
                    heapq.heappush(todo, (-bounds[half], half))
                continue
            first, last = self.spans[ball]
            a, b = self.texts.bounds[[first, last]]
            leaf = Texts(self.texts.ids[first:last], self.texts.bounds[first:last + 1] - a, self.texts.terms[a:b], self.texts.values[a:b])
            scores = leaf.times(by_term)
            least = best[0][0] if len(best) == BEST else 1
            for i in np.flatnonzero(scores >= max(least, 1)).tolist():
                found = int(scores[i]), -int(leaf.ids[i])
                if len(best) < BEST:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _count_terms(wanted: np.ndarray):
    """For each text its number of terms, and which of the sorted hashes ``wanted`` it has how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words, hashes = hash_words(texts, LETTERS_AND_DIGITS)
                place, n = find_in(hashes, wanted), len(texts.offsets) - 1
                row = np.repeat(np.arange(n), np.diff(words.bounds))[place >= 0]
                pairs, often = np.unique(row * max(1, len(wanted)) + place[place >= 0], return_counts=True)
                bounds = pa.array(np.searchsorted(pairs, np.arange(n + 1) * max(1, len(wanted))), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, texts.last - texts.first), pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(bounds, pa.array(pairs % max(1, len(wanted)), pa.int32())),
                    pa.ListArray.from_arrays(bounds, pa.array(often, pa.int32()))], names=["id", "n", "terms", "often"])
    return count


def _search(queries: list[np.ndarray], weights: np.ndarray, texts_in_all: int, terms_in_all: int):
    """The best texts of a task for each query."""
    def vectors(batch: pa.RecordBatch) -> Texts:
        n, lists = batch.column(1).to_numpy(), batch.column(2)
        bounds = lists.offsets.to_numpy().astype(np.int64)
        terms, often = lists.flatten().to_numpy().astype(np.int64), batch.column(3).flatten().to_numpy().astype(np.int64)
        length = 10 + 90 * n * texts_in_all // terms_in_all
        values = 1_000_000_000 * often // (1000 * often + 8 * np.repeat(length, np.diff(bounds)))
        return Texts(batch.column(0).to_numpy(), bounds - bounds[0], terms, values)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for first in range(0, len(batch), TREE_TEXTS):
                tree = BallTree(vectors(pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([c]) for c in batch.slice(first, TREE_TEXTS).columns], names=batch.schema.names)), len(weights))
                for terms, heap in zip(queries, best):
                    if len(terms):
                        tree.search(terms, weights[terms], heap)
        rows = [(q, -i, s) for q, heap in enumerate(best) for s, i in heap]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["query", "id", "score"]).astype("int64"), preserve_index=False)
    return search


def _search_block(texts: DataFrame, items: pd.DataFrame) -> DataFrame:
    """(item, id, score): the best texts of every task for each item of a block."""
    spark = texts.sparkSession
    found = []
    for part in text_slices(pa.array(items["text"], pa.large_string())):
        words, hashes = hash_words(part, LETTERS_AND_DIGITS)
        found += [hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    queries = [np.unique(find_in(h, wanted)) for h in found]
    path = work_dir(spark, "search_terms")
    texts.mapInArrow(_count_terms(wanted), "id long, n long, terms array<int>, often array<int>").where("n > 0").write.parquet(path)
    counted = spark.read.parquet(path)
    n, total = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    df = np.zeros(len(wanted), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        df[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    ranked = counted.where("size(terms) > 0").mapInArrow(_search(queries, weights, n, total or 1), "query long, id long, score long")
    names = spark.createDataFrame([(q, i) for q, i in enumerate(items["item"].tolist())], "query long, item string")
    return ranked.join(F.broadcast(names), "query").select("item", "id", "score")


def search_texts(docs: DataFrame, items: DataFrame, text: str = "text", id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """The ten best texts for every item: its id, rank (from 1), the text's id and the score; fewer if fewer score above 0.

    Terms are runs of letters and digits without regard to the case of A to Z; rare terms count more, and a term's further
    occurrences and those in long texts count less. Equal scores rank by text id. A NULL text has no terms, and an item
    without terms no result. Rows of one item id are one item with the terms of all; items with a NULL id are left out.
    Repeated rows of ``docs`` are texts of their own. Terms are told apart by 64-bit hashes. Items are searched in blocks of
    ``QUERIES``, each with a pass over the texts, so that what tasks hold doesn't grow with their number.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    key = items.schema[item_column].dataType
    asked = items.where(F.col(item_column).isNotNull()).select(F.col(item_column).cast("string").alias("item"), F.col(text).alias("text"))
    path = work_dir(spark, "search_results")
    spark.createDataFrame([], "item string, id long, score long").write.parquet(path)
    rows = asked.groupBy("item").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")).toLocalIterator(prefetchPartitions=True)
    while block := [r for _, r in zip(range(QUERIES), rows)]:
        _search_block(texts, pd.DataFrame(block, columns=["item", "text"])).write.mode("append").parquet(path)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return spark.read.parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST).select(
        F.col("item").cast(key).alias(item_column), "rank", F.col("id").alias(id_column), "score")


def search_texts_job(spark, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_texts(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))

"""Find benchmark items in texts, reworded ones too, by latent semantic retrieval.

Texts are cut into overlapping passages with TF-IDF weights for the benchmark's own content words.
A randomised singular value decomposition of all passages, done in sums over tasks, gives a latent
space; passages near an item by cosine there are its candidates. Only this search leaves out words that
many texts have. A candidate counts if the longest common subsequence with the item covers most of its content words, and if the item's last sentence,
which holds the answer, is there too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.arrays import LETTERS_AND_DIGITS, find_in, hash_text, hash_words, text_slices
from classbook.session import checkpoint_root

PASSAGE, STEP = 48, 24
RANK = 128
MIN_COSINE = 0.2
MIN_COVERED = 0.7
MIN_ANSWER = 0.5
COMMON_SHARE = 0.05
FEW_WORDS = 8
RARE_SHARE = 0.005
FEW_TEXTS = 20
MAX_BENCHMARK_BYTES = 64 << 20
CHUNKS = 16
PART_WORDS = 30_000


class Items:
    """The benchmark's items as numbered content words.

    Words in over a twentieth of the items are no content words, except in items that would have too few without them.
    An answer of such words alone keeps them all.
    """

    def __init__(self, rows: list[tuple[int, str]]):
        words = [(i, t, hash_text(t, LETTERS_AND_DIGITS)) for i, t in rows if t and t.strip()]
        words = [w for w in words if len(w[2])]
        seen, often = np.unique(np.concatenate([np.unique(w) for *_, w in words] or [np.zeros(0, np.uint64)]), return_counts=True)
        common = seen[often > max(2, COMMON_SHARE * len(words))]
        content = [w if np.isin(w, common, invert=True).sum() < FEW_WORDS else w[~np.isin(w, common)] for *_, w in words]
        self.ids = [i for i, *_ in words]
        answers = [t.rstrip(" .!?\n").replace("!", ".").replace("?", ".").replace("\n", ".").rpartition(".")[2] for _, t, _ in words]
        answers = [hash_text(t, LETTERS_AND_DIGITS) for t in answers]
        answers = [a[np.isin(a, w)] if np.isin(a, w).any() else a for a, w in zip(answers, content)]
        self.terms = np.unique(np.concatenate([*content, *answers, np.zeros(0, np.uint64)]))
        self.words = [find_in(w, self.terms) for w in content]
        self.reach = np.array([np.count_nonzero(find_in(w, self.terms) >= 0) for *_, w in words])
        self.answers = [find_in(a, self.terms) for a in answers]

    def rare(self, often: np.ndarray, limit: float) -> np.ndarray:
        """True for the words to search candidates by: those in at most ``limit`` texts, and the rarest few of each item."""
        useful = np.zeros(len(self.terms), bool)
        for w in self.words:
            own = np.unique(w)
            useful[own[often[own] <= limit]] = True
            useful[own[np.argsort(often[own], kind="stable")[:FEW_WORDS]]] = True
        return useful


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit of one number for each place in ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for x in b.tolist():
        hit = row & places.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def group_sums(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the rows between each two bounds."""
    sums = np.zeros((len(rows) + 1, rows.shape[1]))
    np.cumsum(rows, axis=0, out=sums[1:])
    return (sums[bounds[1:]] - sums[bounds[:-1]]).astype(np.float32)


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with about as many content words as fit a task's memory; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum([len(x) // 4 for x in batch.column(1).to_pylist()])
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + PART_WORDS, "right")))
            yield batch.slice(first, last - first)
            first = last


class Passages:
    """All passages of a batch with two useful words or more, as rows of (term, count).

    ``words`` holds all content words of the texts, the others too; text i has those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, batch: pa.RecordBatch, useful: np.ndarray):
        lengths = np.array([len(x) // 4 for x in batch.column(1).to_pylist()], np.int64)
        self.words = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32)
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        gaps = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int32).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(gaps)])
        self.places = ends[1:] - np.repeat(ends[self.bounds[:-1]], lengths)
        self.docs = np.repeat(np.arange(len(lengths)), lengths)
        keep = useful[self.words]
        terms, places, doc = self.words[keep], self.places[keep], self.docs[keep]
        last = places // STEP
        # Each word lies in the passage that starts last before it and in the one before that.
        width = int(last.max(initial=0)) + 2
        key = np.concatenate([doc * width + last, (doc * width + last - 1)[last > 0]])
        term = np.concatenate([terms, terms[last > 0]])
        order = np.lexsort((term, key))
        key, term = key[order], term[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (term[1:] != term[:-1])
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(key)))
        key, term = key[first], term[first]
        passages, row, size = np.unique(key, return_inverse=True, return_counts=True)
        keep = size[row] > 1
        self.passages = passages[size > 1]
        self.row = np.searchsorted(self.passages, key[keep])
        self.term, self.count = term[keep], counts[keep].astype(np.float32)
        self.doc, self.start = self.passages // width, self.passages % width * STEP

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the content words of each passage begin and end in ``words``."""
        width = int(self.places.max(initial=0)) + PASSAGE + STEP
        place, start = self.docs * width + self.places, self.doc * width + self.start
        return np.searchsorted(place, start), np.searchsorted(place, start + PASSAGE)

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """TF-IDF weights, with rows of length 1."""
        w = (1 + np.log(self.count)) * idf[self.term]
        return w / np.sqrt(np.bincount(self.row, w * w))[self.row] if len(w) else w

    def times(self, w: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The passages' weights multiplied by a matrix with a row per term."""
        if not len(w):
            return np.zeros((0, x.shape[1]), np.float32)
        return group_sums(w[:, None].astype(np.float32) * x[self.term], np.searchsorted(self.row, np.arange(len(self.passages) + 1)))


def _content(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """id, terms and gaps (words since the one before) of the content words of texts with two or more."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words, hashes = hash_words(texts, LETTERS_AND_DIGITS)
                term = find_in(hashes, terms)
                at = np.flatnonzero(term >= 0)
                bounds = np.searchsorted(at, words.bounds)
                rows = np.flatnonzero(np.diff(bounds) > 1)
                place = at - np.repeat(words.bounds[:-1], np.diff(bounds))
                gaps = np.diff(place, prepend=0)
                gaps[bounds[:-1][np.diff(bounds) > 0]] = place[bounds[:-1][np.diff(bounds) > 0]]
                term, gaps = term[at].astype(np.int32), gaps.astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(texts.first + rows)),
                    pa.array([term[a:b].tobytes() for a, b in zip(bounds[rows], bounds[rows + 1])], pa.binary()),
                    pa.array([gaps[a:b].tobytes() for a, b in zip(bounds[rows], bounds[rows + 1])], pa.binary())],
                    names=["id", "terms", "gaps"])

    return docs.mapInArrow(find, "id long, terms binary, gaps binary")


def _summed(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the arrays of all tasks; each part of the array is summed by a task of its own."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float64) for x in table["part"])
        return pa.table({"chunk": table["chunk"][:1], "part": pa.array([total.tobytes()], pa.binary())})

    rows = sorted(parts.groupBy("chunk").applyInArrow(add, "chunk int, part binary").collect())
    return np.concatenate([np.frombuffer(r.part, np.float64) for r in rows]).reshape(shape) if rows else np.zeros(shape)


def _chunks(total: np.ndarray) -> pa.RecordBatch:
    parts = np.array_split(total.ravel(), CHUNKS)
    return pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                                      names=["chunk", "part"])


def latent_space(content: DataFrame, useful: np.ndarray, rank: int = RANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """idf, the leading right singular vectors (a row per term) and singular values of all passages.

    The passages are multiplied with a random matrix and back, once to find the space and once
    more to refine it; what leaves a task is a matrix of terms by ``rank``.
    """
    n_terms = len(useful)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 1)
        for batch in small_parts(batches):
            p = Passages(batch, useful)
            total[:-1] += np.bincount(p.term, minlength=n_terms)
            total[-1] += len(p.passages)
        yield _chunks(total)

    counts = _summed(content.mapInArrow(count, "chunk int, part binary"), (n_terms + 1,))
    # Texts and items are both weighted, so the usual factor counts twice.
    idf = (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1) ** 2
    rank = min(rank, n_terms)

    def gram(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.float32)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(x.shape)
            for batch in small_parts(batches):
                p = Passages(batch, useful)
                w = p.weights(idf)
                if len(w):
                    back = p.times(w, x)
                    order = np.argsort(p.term, kind="stable")
                    term, first = np.unique(p.term[order], return_index=True)
                    total[term] += group_sums(
                        w[order, None].astype(np.float32) * back[p.row[order]], np.append(first, len(order)))
            yield _chunks(total)

        return _summed(content.mapInArrow(multiply, "chunk int, part binary"), x.shape)

    basis, _ = np.linalg.qr(gram(np.random.default_rng(3).standard_normal((n_terms, rank))))
    product = gram(basis)
    values, turn = np.linalg.eigh(basis.T @ product)
    basis, _ = np.linalg.qr(product @ turn[:, ::-1])
    return idf, basis, np.sqrt(np.maximum(values[::-1], 0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_column: str = "doc_id",
               item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """One row per document and benchmark item found in it: ids, cosine, covered and answer_covered.

    covered is the share of the item's content words that a stretch of the document has in the same order,
    answer_covered that of its last sentence. The benchmark comes to the driver and must be under
    ``MAX_BENCHMARK_BYTES``. NULL and empty items and texts match nothing. Repeated documents give one row.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; split it into parts under {MAX_BENCHMARK_BYTES}")
    items = Items([tuple(r) for r in benchmark.select(item_id, item_text).distinct().orderBy(item_id, item_text).collect()])
    result = f"{id_column} long, {item_id} long, cosine double, covered double, answer_covered double"
    if not items.ids:
        return spark.createDataFrame([], result)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    content = _content(texts, items.terms).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.terms))
        for batch in batches:
            for x in batch.column(1).to_pylist():
                total[np.unique(np.frombuffer(x, np.int32))] += 1
        yield _chunks(total)

    often = _summed(content.mapInArrow(count, "chunk int, part binary"), (len(items.terms),))
    useful = items.rare(often, max(FEW_TEXTS, RARE_SHARE * texts.count()))
    idf, basis, _ = latent_space(content, useful)
    basis = basis.astype(np.float32)
    wanted = np.zeros((len(items.ids), basis.shape[1]), np.float32)
    for k, w in enumerate(items.words):
        term, n = np.unique(w[useful[w]], return_counts=True)
        wanted[k] = ((1 + np.log(n)) * idf[term]) @ basis[term]
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-9)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(len(items.terms), bool)
        for batch in small_parts(batches):
            p, found = Passages(batch, useful), {}
            latent = p.times(p.weights(idf), basis)
            latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
            begin, end = p.stretches()
            for first in range(0, len(latent), 1 << 14):
                near = wanted @ latent[first:first + (1 << 14)].T
                for k in np.flatnonzero(near.max(axis=1) >= MIN_COSINE).tolist():
                    row = first + np.flatnonzero(near[k] >= MIN_COSINE)
                    # The item may begin before the passage or end after it; its own words bound how far.
                    a = np.maximum(p.bounds[p.doc[row]], begin[row] - items.reach[k])
                    b = np.minimum(p.bounds[p.doc[row] + 1], end[row] + items.reach[k])
                    # No subsequence is longer than the number of the item's words in the stretch.
                    own[items.words[k]] = True
                    hits = np.concatenate([[0], np.cumsum(own[p.words])])
                    own[items.words[k]] = False
                    enough = (hits[b] - hits[a]) / len(items.words[k]) >= MIN_COVERED
                    for r, low, high in zip(row[enough].tolist(), a[enough], b[enough]):
                        part, answer = p.words[low:high], items.answers[k]
                        covered = common_length(items.words[k], part) / len(items.words[k])
                        answered = common_length(answer, part) / len(answer) if len(answer) else 1.0
                        if covered >= MIN_COVERED and answered >= MIN_ANSWER:
                            doc = int(p.doc[r])
                            found[doc, k] = max(found.get((doc, k), (0.0,)), (covered, answered, float(near[k, r - first])))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([d for d, _ in found], pa.int64())), pa.array([items.ids[k] for _, k in found], pa.int64()),
                *(pa.array([v[i] for v in found.values()], pa.float64()) for i in (2, 0, 1))],
                names=[id_column, item_id, "cosine", "covered", "answer_covered"])

    return content.mapInArrow(match, result).dropDuplicates([id_column, item_id])


def find_leaks_job(spark, tables_dir: str) -> DataFrame:
    """The benchmark items in all documents."""
    return find_leaks(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))


def drop_leaks(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")

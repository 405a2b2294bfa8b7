"""Join of near copies: texts whose sets of five-word windows have a Jaccard similarity of 0.8 or more.

MinHash bands find candidates, and full sets decide. Texts with equal sets are one text from the
start. Texts that share a band with others are tied to the smallest of them, which gives cells of
texts that may be similar. Inside a cell all texts are compared, in blocks of bounded size, and
only counts and a spanning forest leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.arrays import mix, shingle_sets, text_slices
from classbook.operators.components import components
from classbook.session import checkpoint_root

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
BLOCK_TEXTS = 256


def choose_bands(threshold: float, recall: float, rows: int = 5) -> tuple[int, int]:
    """Bands and rows per band with which a pair at the threshold shares a band with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)), rows


def band_hashes(hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash per text and band over the minima of ``rows`` random orders of the text's windows."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((bands, len(bounds) - 1), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    for i, factor in enumerate(factors):
        band = i // rows
        out[band, full] = mix(out[band, full] * np.uint64(31) + np.minimum.reduceat(hashes * factor, bounds[full]))
    return mix(out + np.arange(bands, dtype=np.uint64)[:, None]).T


def _sign(bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                hashes, bounds = shingle_sets(texts, WORDS)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
                marks = band_hashes(hashes, bounds, bands, rows)
                flat = pa.array(np.ascontiguousarray(marks).view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, texts.last - texts.first),
                    pa.array(mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)), pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands), pa.int32()), flat),
                ], names=["id", "set_hash", "n", "bands"])
    return sign


def shared_counts(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """How many windows each two of ``n`` texts share."""
    _, column, often = np.unique(hashes, return_inverse=True, return_counts=True)
    keep = often[column] > 1
    rows, (_, column) = rows[keep], np.unique(column[keep], return_inverse=True)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out = np.zeros((n, n), np.float32)
    width = max(1, (1 << 22) // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((n, width), np.float32)
        part[rows[a:b], column[a:b] - first] = 1
        out += part @ part.T
    return out


def compare(table: pa.Table) -> pa.Table:
    """Compare the texts of one block, or those of one block with those of another.

    Returns each text with a link: the smallest id that it is tied to here, and how many documents it links to.
    """
    ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
    hashes, rows = [], []
    for texts in text_slices(table["text"]):
        found, bounds = shingle_sets(texts, WORDS)
        hashes.append(found)
        rows.append(np.repeat(np.arange(texts.first, texts.last), np.diff(bounds)))
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    sizes = np.bincount(rows, minlength=len(ids))
    shared = shared_counts(hashes, rows, len(ids))
    near = shared >= THRESHOLD * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(near, False)
    if table["i"][0].as_py() != table["j"][0].as_py():
        near &= block[:, None] != block[None, :]
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    linked = near.any(axis=1)
    return pa.table({"id": ids[linked], "root": root[linked], "links": (near @ copies)[linked].astype(np.int64)})


def near_copies(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, class_id and n_links.

    n_links counts the other documents with a similarity of 0.8 or more, exact copies included.
    class_id is the smallest id in the document's group, in which links lead from each to each.
    A text of fewer than five words has one window with all of them. Texts without words (NULL too)
    link to nothing and are their own class. Repeated rows count as copies.
    """
    checkpoint_root(docs.sparkSession)
    bands, rows = choose_bands(THRESHOLD, RECALL)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    signed = texts.mapInArrow(_sign(bands, rows), "id long, set_hash long, n long, bands array<long>").checkpoint()
    same = (signed.where("n > 0").groupBy("set_hash", "n")
            .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")))
    banded = same.select("id", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead != last")
    edges = banded.join(leads, "band").select(F.col("id").alias("a"), F.col("lead").alias("b"))
    cells = components(edges)
    parts = cells.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = (cells.join(parts, "root").join(same.select("id", "copies"), "id")
               .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).dropDuplicates(["id"]))
    pairs = (texts.dropDuplicates(["id"]).join(members, "id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "id", "copies", "block", "text"))
    found = pairs.groupBy("root", "i", "j").applyInArrow(compare, "id long, root long, links long").checkpoint()
    classes = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (same.join(links, "id", "left").join(classes, "id", "left")
             .select("set_hash", "n", F.coalesce("root", "id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.select("id", "set_hash", "n").join(named, ["set_hash", "n"], "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_copies_job(spark, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each group of near copies."""
    first = near_copies(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])

"""Mix sources to target weights with whole blocks of equal length, shorter ones for small sources.

The words of each source are laid end to end in a seeded order and cut into equal blocks.
Sainte-Lague apportionment (highest quotients of weight over 1, 3, 5, ...) gives each
source, and within it each shard, a whole number of blocks; that many blocks are then
taken at even steps from a seeded start, so no list of blocks is ever made.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from classbook.llm.words import count_words

BLOCK_WORDS = 128
#: A source whose target is less than so many blocks gets shorter blocks, about as many as this.
FEWEST_BLOCKS = 16
SHARD_WORDS = 1 << 20
MAX_SHARDS = 1024
WEIGHTS = (5, 2, 1)


def apportion(votes: list[float], seats: int) -> list[int]:
    """Sainte-Lague: ``seats`` given one by one to the highest votes / (2 * seats so far + 1); ties go to the first.

    All but a few seats are given at once by a divisor just too large for them.
    """
    total = sum(votes)
    if seats <= 0 or total <= 0:
        return [0] * len(votes)
    step = total / seats
    while True:
        given = [math.floor(v / step + 0.5) for v in votes]
        if sum(given) <= seats:
            break
        step *= 1 + max(1e-12, (sum(given) - seats) / (2 * seats))
    # A quotient exactly on the divisor could be taken out of turn: give those seats back first.
    given = [max(0, g - 1) if v > 0 and g and v / (2 * g - 1) <= step / 2 * (1 + 1e-12) else g for v, g in zip(votes, given)]
    queue = [(-v / (2 * g + 1), i) for i, (v, g) in enumerate(zip(votes, given)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        _, i = heapq.heappop(queue)
        given[i] += 1
        heapq.heappush(queue, (-votes[i] / (2 * given[i] + 1), i))
    return given


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all sizes by weight; none gets over ``most`` times its size, the excess goes to the others."""
    left, open_, out = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        if not full:
            for i in open_:
                out[i] = weights[i] * unit
            break
        for i in full:
            out[i] = most * sizes[i]
            left -= out[i]
        open_ -= full
    return out


def _taken_before(words: str, blocks: str, quota: str) -> Column:
    """Words that the mix takes from the first ``words`` words of a shard.

    Block b is taken floor((b + 1 + start) * quota / blocks) - floor((b + start) * quota / blocks) times.
    """
    return F.expr(f"""transform(array(struct({words} DIV block_ AS b, {words} % block_ AS rest)), x ->
        block_ * (floor((x.b + start_) * {quota} / {blocks}) - floor(start_ * {quota} / {blocks}))
        + x.rest * (floor((x.b + 1 + start_) * {quota} / {blocks}) - floor((x.b + start_) * {quota} / {blocks})))[0]""")


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", id_column: str = "doc_id",
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """One row per text: its id, source, size in words, source_size, target (of the source) and taken (words, repeats counted).

    Sources in code point order, NULL last, get ``weights`` in turn. A block is taken at most
    ``ceil(most)`` times, so no text is taken more often. One row per source comes to the
    driver. Texts without words have size and taken 0; repeated rows are mixed as separate texts.
    The same rows always give the same mix.
    """
    sized = docs.select(F.col(id_column).alias("id_"), F.col(source).alias("source_"), count_words(F.col(text)).alias("size"))
    rows = sized.groupBy("source_").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r.source_ is None, r.source_ or ""))
    sizes = [r.n for r in rows]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], share, most)
    lengths = [min(block_words, max(1, math.ceil(t / FEWEST_BLOCKS))) for t in wanted]
    votes = [t / block_words if b == block_words else 0.0 for t, b in zip(wanted, lengths)]
    quotas = [q if b == block_words else math.floor(t / b + 0.5)
              for q, t, b in zip(apportion(votes, round(sum(votes))), wanted, lengths)]
    shards = [min(MAX_SHARDS, 1 + n // SHARD_WORDS) for n in sizes]
    plan = docs.sparkSession.createDataFrame(
        [(r.source_, n, float(t), q, k, b) for r, n, t, q, k, b in zip(rows, sizes, wanted, quotas, shards, lengths)],
        "source_ string, source_size long, target double, quota_ long, shards_ long, block_ long")
    spread = (sized.join(F.broadcast(plan), sized.source_.eqNullSafe(plan.source_)).drop(plan.source_)
              .withColumn("order_", F.xxhash64(F.lit(seed), "id_"))
              .withColumn("shard_", F.pmod(F.xxhash64("order_"), "shards_")))
    cells = spread.groupBy("source_", "shard_").agg(F.sum("size").alias("words_"), F.first("quota_").alias("quota_"),
                                                      F.first("block_").alias("block_")).collect()
    parts: dict = {}
    for c in cells:
        parts.setdefault(c.source_, []).append(c)
    given = []
    for same in parts.values():
        same.sort(key=lambda c: c.shard_)
        given += [(c.source_, c.shard_, -(-c.words_ // c.block_), q)
                  for c, q in zip(same, apportion([float(c.words_) for c in same], same[0].quota_))]
    quota = docs.sparkSession.createDataFrame(given, "source_ string, shard_ long, blocks_ long, part_ long")
    placed = W.partitionBy("source_", "shard_").orderBy("order_", "id_", "size").rowsBetween(W.unboundedPreceding, 0)
    laid = (spread.withColumn("end_", F.sum("size").over(placed)).withColumn("begin_", F.col("end_") - F.col("size"))
            .join(F.broadcast(quota), spread.source_.eqNullSafe(quota.source_) & (spread.shard_ == quota.shard_), "left")
            .drop(quota.source_).drop(quota.shard_)
            .withColumn("start_", F.pmod(F.xxhash64(F.lit(seed), "source_", "shard_"), F.lit(1 << 20)) / (1 << 20)))
    taken = _taken_before("end_", "blocks_", "part_") - _taken_before("begin_", "blocks_", "part_")
    return laid.select(F.col("id_").alias(id_column), F.col("source_").alias(source), "size", "source_size", "target",
                       F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"))


def mix_sources_job(spark, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("source")


def repeat_by_mix(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` as the mix takes them: each document as often as its words are taken on average.

    A document taken one and a half times comes once or twice, as a hash of its id says.
    """
    mixed = mix_sources(docs).groupBy("doc_id").agg(F.avg(F.col("taken") / F.greatest("size", F.lit(1))).alias("times_"))
    lot = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("times_") + lot).cast("int")
    return (docs.join(mixed, "doc_id").withColumn("copy_", F.explode(F.array_repeat(F.lit(0), copies)))
            .select(*docs.columns))

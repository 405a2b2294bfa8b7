"""Toxicity by a weighted grammar over clauses.

A first transducer turns the words of a clause into marks: insult (with a weight), threat, target,
negation and reported speech. A second one reads the marks from left to right and gives each
insult or threat to a reading: aimed at someone, plain, negated or reported. One that is plain so far
waits for the rest of its clause, since the target may follow ("kill you", but "kill time"). Insults and
their weights are learned from labelled texts, as is how much each reading counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.arrays import LETTERS, find_in, hash_text, hash_words, text_slices
from classbook.llm.languages import fold
from classbook.session import checkpoint_root

INSULT, THREAT, TARGET, NEGATION, REPORT = range(5)
#: Words of the grammar in English, German, French and Spanish.
MARKS = {
    THREAT: "kill hurt destroy beat stab shoot burn töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your yourself he she they him her them du dich dir dein ihr euch tu toi ton vous votre tú ti usted ustedes vosotros",
    NEGATION: "not never no nobody nicht nie kein keine niemand pas jamais aucun ne nunca nadie ningún",
    REPORT: "said says say called calls quoted wrote sagte sagt nannte schrieb dit disait appelait écrit dijo dice llamó escribió",
}
READINGS = ["aimed", "plain", "negated", "reported"]
#: From the state so far and a mark to the next state; a clause starts as plain.
MOVES = {("plain", TARGET): "aimed", ("plain", NEGATION): "negated", ("aimed", NEGATION): "negated",
         ("plain", REPORT): "reported", ("aimed", REPORT): "reported", ("negated", REPORT): "reported"}
CLAUSE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?;\n"])
THREAT_WEIGHT = 2.0
#: How much each reading counts without labels to learn it from, and the constant.
UNLEARNED = [3.0, 0.5, 0.0, 0.0, -3.0]
TRAINING_TEXTS = 20_000
MAX_INSULTS = 2_000
MIN_TEXTS = 5
MIN_LOG_ODDS = 3.0


class Grammar:
    """The marks of words by hash."""

    def __init__(self, insults: dict[str, float]):
        entries = {int(hash_text(w, LETTERS)[0]): (INSULT, weight) for w, weight in insults.items()}
        for mark, words in MARKS.items():
            entries |= {int(hash_text(w, LETTERS)[0]): (mark, THREAT_WEIGHT if mark == THREAT else 0.0)
                        for w in words.split() if int(hash_text(w, LETTERS)[0]) not in entries}
        self.hashes = np.array(sorted(entries), np.uint64)
        self.marks = np.array([entries[int(h)][0] for h in self.hashes])
        self.weights = np.array([entries[int(h)][1] for h in self.hashes])

    def read(self, texts) -> np.ndarray:
        """For each text the summed weights by reading."""
        words, hashes = hash_words(texts, LETTERS)
        place = find_in(hashes, self.hashes)
        found = np.flatnonzero(place >= 0)
        marks, weights = self.marks[place[found]], self.weights[place[found]]
        rows = np.searchsorted(words.bounds, found, "right") - 1
        clause = np.cumsum(CLAUSE_ENDS[texts.data])[words.starts[found]] if len(found) else found
        strong = np.unique(rows[marks <= THREAT])
        out = np.zeros((len(texts.offsets) - 1, len(READINGS)))
        state, at, waiting = "plain", None, 0.0
        for k in np.flatnonzero(np.isin(rows, strong)):
            if at != (rows[k], clause[k]):
                state, at, waiting = "plain", (rows[k], clause[k]), 0.0
            if marks[k] <= THREAT:
                out[rows[k], READINGS.index(state)] += weights[k]
                waiting += weights[k] if state == "plain" else 0.0
            else:
                if waiting and marks[k] == TARGET:
                    out[rows[k], :2] += (waiting, -waiting)
                state, waiting = MOVES.get((state, marks[k]), state), 0.0
        return out


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Words that are far more usual in toxic texts of (text, toxic), with their log odds; at most ``MAX_INSULTS``."""
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.array_distinct(F.split(F.translate("text", capitals, small), r"[^a-z\x{80}-\x{10FFFF}]+"))
    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    spread = labelled.select("toxic", F.explode(words).alias("word")).where("word != ''")
    often = spread.where("toxic = 1").groupBy("word").agg(F.count(F.lit(1)).alias("bad")).where(F.col("bad") >= MIN_TEXTS)
    clean = spread.where("toxic = 0").join(often, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("good"))
    share = F.col("bad") / (totals.get(1, 0) + 1), (F.coalesce("good", F.lit(0)) + 0.5) / (totals.get(0, 0) + 1)
    odds = often.join(clean, "word", "left").withColumn("odds", F.log(share[0] / share[1])).where(F.col("odds") >= MIN_LOG_ODDS)
    return {r.word: r.odds for r in odds.orderBy(F.desc("odds"), "word").limit(MAX_INSULTS).collect()}


def fit(readings: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty; the last weight is the constant."""
    x = np.hstack([np.log1p(readings), np.ones((len(readings), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per text: id, score (0 to 1) and the weight of each reading.

    ``labels`` (id, toxic) are the ones to learn from; at most ``TRAINING_TEXTS`` of them, chosen by a hash
    of the id, are used, and equal texts count once. NULL and empty texts get the score of a text without insults.
    A text that is labelled both ways counts as toxic. Without labels the grammar's own threats decide, with fixed weights.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    chosen = (labels.where("toxic is not null").select(F.col(id_column).cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS))
    labelled = (texts.where("text is not null").join(F.broadcast(chosen), "id")
                .groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint())
    grammar = Grammar(learn_insults(labelled))

    def read(column_types):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in text_slices(batch.column(1)):
                    found = grammar.read(texts)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(texts.first, texts.last - texts.first), *map(pa.array, np.ascontiguousarray(found.T))],
                        names=["id", *READINGS])
        return run

    types = "id long, " + ", ".join(f"{r} double" for r in READINGS)
    rows = labelled.select(F.col("toxic").cast("long"), "text").mapInArrow(read(types), types).toPandas()
    weights = fit(rows[READINGS].to_numpy(), rows["id"].to_numpy(float)) if len(rows) else UNLEARNED
    total = sum((F.log1p(r) * float(w) for r, w in zip(READINGS, weights)), F.lit(float(weights[-1])))
    return texts.mapInArrow(read(types), types).select(F.col("id").alias(id_column), (1 / (1 + F.exp(-total))).alias("score"), *READINGS)


def toxicity_job(spark, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from three of four folds."""
    checkpoint_root(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", 4) != 2)
    scored = score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), *READINGS)

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from classbook.llm import ranked_search as rs
from tests.llm.helpers import ENGLISH, documents, prose


def terms(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def by_brute_force(rows, items):
    bags = [(i, Counter(terms(t))) for i, t in rows if terms(t)]
    n, total = len(bags), sum(sum(b.values()) for _, b in bags)
    often = Counter(t for _, b in bags for t in b)
    out = {}
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 100 - 90 + 90 * sum(bag.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * often[t] + 1))) * (1000000000 * bag[t] // (1000 * bag[t] + 8 * m))
                                for t in set(terms(text)) if t in bag), i))
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1)}
    return out


@pytest.mark.parametrize("tree,queries", [(8192, 2000), (150, 4)])
def test_ranks_and_scores_equal_brute_force(spark, monkeypatch, tree, queries):
    monkeypatch.setattr(rs, "TREE_TEXTS", tree)
    monkeypatch.setattr(rs, "QUERIES", queries)
    rng = random.Random(1)
    rare = [f"{a}{b}É7" for a in "abcdefgh" for b in "klmnopqr"]
    rows = [(i, prose(i % 400, 5 + i % 90, ENGLISH + rng.sample(rare, 6))) for i in range(700)]
    rows += [(1000, None), (1001, ""), (1002, "..."), (5, rows[5][1]), (-3, rows[9][1].upper()), (1003, "stone " * 300_000)]
    items = [(f"q{i}", prose(i, 12, ENGLISH + rare)) for i in range(9)] + [("none", None), ("empty", "?!"), ("new", "unheard"), ("one", "RIVER river")]
    docs = documents(spark, rows).withColumnRenamed("lang", "rank").withColumnRenamed("source", "score")
    found = rs.search_texts(docs, spark.createDataFrame([*items, (None, "river"), items[0]], "item_id string, text string"))
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found.collect()} == by_brute_force(rows, items)


def test_no_texts_and_no_items(spark):
    docs, items = documents(spark, [(1, "a b")]), spark.createDataFrame([(7, "a")], "item_id long, text string")
    assert [tuple(r) for r in rs.search_texts(docs, items).collect()][0][:3] == (7, 1, 1)
    assert rs.search_texts(docs.limit(0), items).isEmpty() and rs.search_texts(docs, items.limit(0)).isEmpty()


def test_bounds_hold_and_exclude_balls():
    rng = np.random.default_rng(2)
    topics = rng.integers(0, 20, 4000)
    lists = [np.unique(rng.integers(t * 50, t * 50 + 70, 30)) for t in topics]
    sizes = np.array([len(x) for x in lists])
    texts = rs.Texts(np.arange(4000), np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(lists), rng.integers(1, 10 ** 6, sizes.sum()))
    tree = rs.BallTree(texts, 1100)
    query = np.array([101, 110, 130, 149])
    weights = np.array([5000, 10, 300, 4000])
    best, looked = [], []
    tree.search(query, weights, best)
    by_term = np.zeros(1100, np.int64)
    by_term[query] = weights
    want = sorted(((int(s), -i) for i, s in enumerate(texts.times(by_term))), reverse=True)[:10]
    assert sorted(best, reverse=True) == want
    monkey = rs.Texts.times
    try:
        rs.Texts.times = lambda self, w: looked.append(len(self.ids)) or monkey(self, w)
        tree.search(query, weights, [])
    finally:
        rs.Texts.times = monkey
    assert sum(looked) < 2000

import hashlib
import random

import numpy as np
import pytest

from classbook.llm import passages, repeats, substrings
from classbook.llm.passages import remove_repeated_passages
from classbook.llm.substrings import remove_repeated_bytes
from classbook.llm.suffixes import suffix_array
from tests.llm.helpers import documents, prose


def slowly(rows, split, join, width):
    first = {}
    for i, t in rows:
        u = split(t)
        for k in range(len(u) - width + 1):
            w = tuple(u[k:k + width])
            first[w] = min(first.get(w, i), i)
    out = []
    for i, t in rows:
        u = split(t)
        gone = {j for k in range(len(u) - width + 1) if first[tuple(u[k:k + width])] < i for j in range(k, k + width)}
        spans = sum(j - 1 not in gone for j in gone)
        left = join([x for j, x in enumerate(u) if j not in gone])
        out.append((i, len(u), len(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out)


def corpus():
    rng = random.Random(4)
    shared = [prose(1000 + i, 40) for i in range(6)]
    rows = []
    for i in range(90):
        parts = [prose(i, rng.randrange(60)) for _ in range(3)]
        parts.insert(rng.randrange(3), rng.choice(shared)[rng.randrange(60):][:rng.randrange(20, 260)])
        rows.append((rng.randrange(-50, 10_000), " ".join(parts)))
    rows += [(20_000 + i, rows[i % 7][1]) for i in range(12)] + [(30_000, None), (30_001, ""), (30_002, "é\t\x00 ß" * 40), (30_003, "é\t\x00 ß" * 30)]
    rows += [(30_004, "a b " * 200), (30_005, "b a " * 150), (30_006, "x" * 49), (30_007, "x" * 51), (30_008, "x" * 50), (30_008, "x" * 50)]
    return rows


@pytest.mark.parametrize("small, many", [(False, 64), (True, 64), (True, 2)])
def test_repeats_equal_a_plain_search(spark, monkeypatch, small, many):
    monkeypatch.setattr(repeats, "MANY", many)
    if small:
        monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    rows = corpus()
    docs = documents(spark, rows)
    found = sorted(tuple(r) for r in remove_repeated_bytes(docs).collect())
    assert found == slowly(rows, lambda t: (t or "").encode(), bytes, 50)
    found = sorted(tuple(r) for r in remove_repeated_passages(docs).collect())
    assert found == slowly(rows, lambda t: (t or "").encode().split(), b" ".join, 13)


def test_no_shard_grows_with_the_documents_that_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    shared, words = prose(7, 30), [f"w{i}x" for i in range(5000)]
    rows = [(i, f"{prose(2 * i, 15, words)} {shared} {prose(2 * i + 1, 15, words)}") for i in range(1200)]

    def bounded(values, lengths, windows, ids):
        if len(lengths) > 600:
            raise ValueError(f"{len(lengths)} stretches in one shard")
        return passages.first_documents(values, lengths, windows, ids)

    found = repeats.remove_repeats(documents(spark, rows), passages.words_of, 13, 5, 13, bounded, passages._without)
    assert sorted(tuple(r) for r in found.collect()) == slowly(rows, lambda t: t.encode().split(), b" ".join, 13)


def test_shards_agree_after_merging(monkeypatch):
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 4, 400).astype(np.uint8)
    windows = rng.integers(1, 12, 300)
    lengths = windows + 49
    values = np.concatenate([pool[a:a + n] for a, n in zip(rng.integers(0, 330, 300), lengths)])
    windows = np.minimum(windows, 12)
    ids = rng.permutation(300)
    whole = substrings.first_documents(values, lengths, windows, ids)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 900)
    assert (substrings.first_documents(values, lengths, windows, ids) == whole).all()


def test_suffixes_are_in_order():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 30, 40)
    values = rng.integers(0, 3, int(lengths.sum())).astype(np.uint8)
    ends = np.repeat(np.cumsum(lengths), lengths)
    for small in (True, False):
        order = suffix_array(values, lengths, small)
        suffixes = [values[i:ends[i]].tobytes() for i in order]
        assert sorted(order) == list(range(len(values))) and suffixes == sorted(suffixes)


def test_no_documents(spark):
    none = documents(spark, [(1, "a")]).limit(0)
    assert remove_repeated_bytes(none).count() == remove_repeated_passages(none).count() == 0


def test_equal_hashes_of_different_stretches():
    """Stretches are merged for what they hold, even if all hashes were the same."""
    class Blind(repeats.Hasher):
        def spans(self, starts, ends):
            return np.zeros(len(starts), np.uint64)

    values = np.array([1, 2, 1, 2, 3, 1, 2, 9, 1, 2])
    first, lengths, ids = np.array([0, 2, 3, 5, 6, 8]), np.full(6, 2), np.array([5, 4, 9, 7, 8, 6])
    assert repeats.first_alike(values, first, lengths, ids, Blind(values)).tolist() == [1, 1, 2, 1, 4, 1]
    assert repeats.first_alike(values, first, lengths, ids, repeats.Hasher(values)).tolist() == [1, 1, 2, 1, 4, 1]
    text = np.frombuffer(b"0123456789a 0123456789b 0123456789a 0123456789", np.uint8)
    first, lengths, ids = np.array([0, 12, 24, 36]), np.array([11, 11, 11, 10]), np.array([2, 3, 4, 1])
    assert repeats.first_alike(text, first, lengths, ids, Blind(text)).tolist() == [0, 1, 0, 3]
    assert repeats.first_alike(text, first, lengths, ids, repeats.Hasher(text)).tolist() == [0, 1, 0, 3]

"""The tree of openings against a plain grouping of all prefixes; the chats are made up."""

import hashlib
import random

from classbook.llm import prefix_tree as pt

CHAT = "conv_id long, turn int, role string, text string, depth int"


def by_brute_force(convs):
    """convs: id to list of (role, text)."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(map(str, sorted(c for c in ids if len(convs[c]) == len(node))))
        out[min(ids), len(node)] = (min(members[node[:-1]]) if node else None, len(ids), sum(bool(m) and m[:-1] == node for m in members),
                                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in rows}


def test_nodes_equal_brute_force(spark, monkeypatch):
    rng, convs = random.Random(2), {}
    for c in range(-20, 260):
        base = list(convs.get(rng.choice(list(convs)), [])) if convs and rng.random() < 0.7 else []
        own = [(rng.choice(["user", "bot", ""]), rng.choice(["hi", "é", "", f"text {rng.randrange(9)}"])) for _ in range(rng.randrange(0, 7))]
        convs[c * 1000] = base[:rng.randrange(0, 30)] + own or [("user", "hi")]
    rows = [(c, i if i else None, r or None, t or None, 0) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0)], CHAT)
    want = by_brute_force(convs)
    assert found(pt.prefix_tree(pt.conversation_turns(table))) == want
    monkeypatch.setattr(pt, "TRIE_TURNS", 60)
    assert found(pt.prefix_tree(pt.conversation_turns(table).repartition(3))) == want


def test_many_copies_repeated_rows_and_no_rows(spark):
    rows = [(c, t, "user", f"line {t}", 0) for c in range(9000) for t in (1, 2)] + [(9001, 1, "user", "line 1", 0)] * 2
    got = found(pt.prefix_tree(pt.conversation_turns(spark.createDataFrame(rows, CHAT))))
    ids = ",".join(map(str, range(9000)))
    assert got[0, 2] == (0, 9000, 0, 1, 8999 * 6, hashlib.sha256(ids.encode()).hexdigest())
    assert got[0, 0][1:4] == (9001, 1, 2) and got[9001, 2][1] == 1
    assert pt.prefix_tree(pt.conversation_turns(spark.createDataFrame([], CHAT))).isEmpty()


def test_conversations_without_turns(spark):
    turns = pt.conversation_turns(spark.createDataFrame([(1, 1, "a", "b", 0)], CHAT))
    empty = turns.selectExpr("conv_id + 1 AS conv_id", "slice(turns, 1, 0) AS turns").union(turns.selectExpr("conv_id + 2", "null"))
    assert found(pt.prefix_tree(turns.union(empty)))[1, 0][:4] == (None, 3, 1, 1)
    assert found(pt.prefix_tree(empty)) == {(2, 0): (None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())}


def test_the_fattest_number():
    def slow(a, b):
        return max(range(a + 1, b + 1), key=lambda x: x & -x)
    assert all(pt.fattest(a, b) == slow(a, b) for a in range(40) for b in range(a + 1, 70))

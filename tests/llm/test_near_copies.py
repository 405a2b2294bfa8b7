import random

import pytest

from classbook.llm import near_copies as nc
from classbook.operators.components import components
from tests.llm.helpers import documents, prose


def windows(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def by_brute_force(rows):
    sets = [windows(t) for _, t in rows]
    near = [[j for j in range(len(rows)) if i != j and sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))]
    out, seen = {}, {}
    for i in range(len(rows)):
        if i not in seen:
            group, todo = {i}, [i]
            while todo:
                new = set(near[todo.pop()]) - group
                group |= new
                todo += new
            seen.update(dict.fromkeys(group, min(rows[g][0] for g in group)))
        out[rows[i][0]] = (seen[i], len(near[i]))
    return out


def edited(seed, base, changes):
    rng, words = random.Random(seed), base.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [256, 7])
def test_groups_and_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nc, "BLOCK_TEXTS", block)
    base, other = prose(1, 250), prose(2, 80)
    rows = [(i, edited(i, base, i % 9)) for i in range(40)] + [(100 + i, edited(i, other, i % 3)) for i in range(12)]
    rows += [(200 + i, prose(200 + i, 60)) for i in range(20)] + [(300, None), (301, ""), (302, "a b"), (303, "a  b"), (304, "a"), (305, " ")]
    random.Random(3).shuffle(rows)
    found = {r.doc_id: (r.class_id, r.n_links) for r in nc.near_copies(documents(spark, rows)).collect()}
    assert found == by_brute_force(rows)


def test_one_of_each_group_stays(spark):
    docs = documents(spark, [(5, prose(1, 90)), (3, prose(1, 90)), (9, prose(2, 90)), (9, prose(2, 90)), (1, None)])
    kept = nc.keep_one_of_each(spark, docs.withColumn("id", docs.lang), "")
    assert kept.columns == [*docs.columns, "id"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 9]
    assert nc.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_components_of_a_long_chain(spark):
    nc.checkpoint_root(spark)
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (5, 5)], "a long, b long")
    found = {r.id: r.root for r in components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}

import heapq

import pytest

from classbook.llm.mixing import apportion, mix_sources, repeat_by_mix, targets
from tests.llm.helpers import documents, prose


def one_by_one(votes, seats):
    queue = [(-v, i, 0) for i, v in enumerate(votes) if v > 0]
    heapq.heapify(queue)
    out = [0] * len(votes)
    for _ in range(seats if queue else 0):
        _, i, g = heapq.heappop(queue)
        out[i] = g + 1
        heapq.heappush(queue, (-votes[i] / (2 * g + 3), i, g + 1))
    return out


@pytest.mark.parametrize("votes,seats", [([53, 24, 23], 7), ([1, 1, 1], 4), ([5, 0, 2.5], 100), ([0, 0], 3), ([], 2),
                                         ([3, 1], 2), ([10, 10, 10, 1], 31), ([1e9, 7, 3], 1000)])
def test_apportion_gives_seats_to_the_highest_quotients(votes, seats):
    assert apportion(votes, seats) == one_by_one(votes, seats)


def test_targets_share_out_the_excess():
    found = targets([100, 1000, 1000], [5, 2, 1], 1.5, 2.0)
    assert found[0] == 200 and sum(found) == pytest.approx(3150)
    assert found[1] == pytest.approx(2 * found[2], rel=0.05) or found[1] == 2000


def test_taken_words_come_near_the_targets(spark):
    docs = documents(spark, [(i, prose(i, 30 + 37 * i % 900), None, ["a", "b", None, "ü"][i % 4]) for i in range(400)])
    mixed = mix_sources(docs).toPandas()
    assert len(mixed) == 400 and (mixed.taken <= 2 * mixed["size"]).all() and (mixed.taken >= 0).all()
    for _, same in mixed.fillna({"source": "-"}).groupby("source"):
        assert same["size"].sum() == same.source_size.iloc[0]
        assert abs(same.taken.sum() - same.target.iloc[0]) <= 3 * 128
    again = mix_sources(docs.repartition(5)).toPandas()
    assert mixed.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    copies = repeat_by_mix(spark, docs.withColumn("size", docs.lang), "")
    assert copies.columns == [*docs.columns, "size"]
    assert 0.8 * mixed.taken.sum() < sum(len(r.text.split()) for r in copies.collect()) < 1.2 * mixed.taken.sum()


def test_small_sources_come_near_their_targets_too(spark):
    rows = [(0, prose(0, 4000), None, "big")] + [(i, prose(i, 3 + i % 40), None, f"site {i // 2}") for i in range(1, 2000)]
    mixed = mix_sources(documents(spark, rows)).toPandas()
    assert (mixed.taken <= 2 * mixed["size"]).all()
    per_source = mixed.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    small = per_source.drop("big")
    assert (abs(small.taken - small.target) <= 2 + small.target / 8).all()
    assert abs(per_source.taken.sum() / per_source.target.sum() - 1) < 0.03


def test_odd_rows(spark):
    docs = documents(spark, [(1, None), (2, ""), (2, ""), (3, "one", None, "a")])
    rows = mix_sources(docs).collect()
    assert sorted((r.doc_id, r["size"]) for r in rows) == [(1, 0), (2, 0), (2, 0), (3, 1)]
    assert mix_sources(docs.limit(0)).count() == 0
    assert repeat_by_mix(spark, docs.limit(0), "").count() == 0

import numpy as np

from classbook.llm import quality_score as qs
from classbook.llm.arrays import Texts
from tests.llm.helpers import documents, prose


def row(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return dict(zip(qs.STATISTICS, qs.statistics(Texts(0, 1, data, np.array([0, len(data)])))[0]))


def test_statistics_of_small_texts():
    assert set(row("").values()) == {0.0}
    found = row("Ab cd$\nAb cd$ 12")
    assert found["capital"] == 2 / 16 and found["symbol"] == 2 / 16 and found["digit"] == 2 / 16 and found["line"] == 1 / 16
    assert found["distinct_words"] == 3 / 5 and found["capital_starts"] == 2 / 5 and found["repeated_fives"] == 0
    assert row("a b c d e " * 5)["repeated_fives"] == 1 - 5 / 21


def slow_score(trees, x):
    total = trees.start
    for feature, limit, leaf in zip(trees.feature, trees.limit, trees.leaf):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if x[feature[node]] > limit[node] else 1)
        total += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def test_trees_learn_what_one_cut_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 4))
    y = ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = qs.grow(x[:2000], y[:2000])
    scores = trees.score(x[2000:])
    assert ((scores >= 0.5) == y[2000:]).mean() > 0.97
    assert np.allclose(scores[:50], [slow_score(trees, r) for r in x[2000:2050]])
    assert np.allclose(qs.grow(x[:50], np.ones(50)).score(x[:3]), 51 / 52)


def test_poor_texts_score_lower_on_held_out_rows(spark):
    good = [(i, prose(i, 60 + i)) for i in range(60)]
    poor = [(100 + i, prose(i, 60 + i).upper() if i % 2 else prose(i, 60 + i).replace(" ", " | ")) for i in range(60)]
    docs = documents(spark, good + poor + [(500, None), (501, ""), (0, prose(0, 60)), (502, "word " * 500_000)])
    docs = docs.withColumnRenamed("source", "label").withColumnRenamed("lang", "score")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + poor if i % 3] + [(0, None), (None, 1)], "doc_id long, quality int")
    scores = [(r.doc_id, r.score) for r in qs.score_quality(docs, labels).collect()]
    assert len(scores) == 124
    found = dict(scores)
    assert all((found[i] >= 0.5) == (i < 100) for i, _ in good + poor)
    assert found[500] == found[501] and 0 <= found[502] <= 1
    assert {r.score for r in qs.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert qs.score_quality(docs.limit(0), labels).isEmpty()

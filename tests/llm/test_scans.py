import random

import numpy as np
import pytest

from classbook.llm.decontaminate import common_length, drop_leaks, find_leaks
from classbook.llm.languages import identify, learn_prototypes
from classbook.llm.licenses import NOTICES, scan_licenses
from classbook.llm.toxicity import score_toxicity
from tests.llm.helpers import documents, prose

GERMAN = "der die und in den von zu das mit ist für ein haus fluss stein garten fenster brot brief morgen freund markt brücke".split()


def slow_common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_common_length():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(1, 90)), rng.integers(0, 5, rng.integers(0, 90))
        assert common_length(a, b) == slow_common_length(a.tolist(), b.tolist())


def test_benchmark_items_are_found_even_reworded(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = [f"w{i}x" for i in range(900)]
    items = [(i, prose(i, 35, vocabulary) + " The answer is " + vocabulary[i] + ".") for i in range(12)] + [(50, None), (51, " ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [(i, prose(500 + i, 150)) for i in range(30)] + [(30, None), (31, "")]
    texts.append((100, prose(1, 70) + " " + items[3][1] + " " + prose(2, 70)))
    changed = items[5][1].split()
    for k in rng.sample(range(34), 6):
        changed[k] = "other"
    texts.append((101, prose(3, 300) + " " + " ".join(changed)))
    texts.append((102, items[7][1].upper() + "\n" + items[8][1]))
    texts.append((102, items[7][1].upper() + "\n" + items[8][1]))
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(100, 3), (101, 5), (102, 7), (102, 8)}
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in drop_leaks(spark, docs.withColumn("terms", docs.lang), str(tmp_path)).collect()} == set(range(32))
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_judged_by_all_content_words(spark):
    # Made-up items: 8 rare words among 18 that many texts have. The leak lacks 3 of the rare ones.
    often, rng = [f"often{i}" for i in range(180)], random.Random(5)
    items = []
    for i in range(10):
        words = often[18 * i:18 * i + 18]
        for k in range(8):
            words.insert(3 * k, f"rare{i}n{k}")
        items.append((i, " ".join(words)))
    texts = [(i, " ".join(rng.sample(often, 120))) for i in range(60)]
    leak = items[4][1]
    for k in (1, 3, 6):
        leak = leak.replace(f"rare4n{k}", "other")
    texts.append((100, f"{prose(1, 60)} {leak} {prose(2, 60)}"))
    # The rare words alone are no leak.
    texts.append((101, f"{prose(3, 60)} {' '.join(f'rare6n{k}' for k in range(8))} {prose(4, 60)}"))
    found = find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, round(r.covered * 26)) for r in found] == [(100, 4, 23)]


def test_answers_of_common_words_are_looked_for(spark):
    # Made-up items that all end with the same few words.
    vocabulary = [f"w{i}x" for i in range(900)]
    items = [(i, prose(i, 30, vocabulary).rstrip(".") + ". Both are right.") for i in range(10)]
    texts = [(i, prose(500 + i, 150)) for i in range(30)]
    texts += [(100, items[2][1]), (101, items[3][1].replace("Both are right", "Neither one fits")), (102, prose(9, 60) + " " + items[4][1])]
    found = find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.answer_covered) for r in found} == {(100, 2, 1.0), (102, 4, 1.0)}


def test_license_notices_and_their_spans(spark):
    long = NOTICES["BSD"][0]
    texts = [None, "", prose(1, 100), f"{prose(2, 30)}\n{NOTICES['MIT'][0]}\n{prose(3, 30)}",
             f"é {long.upper().replace('SOURCE AND', 'source, or')} {NOTICES['CC-BY-NC-4.0'][0]}", "Released under", NOTICES["GPL-3.0"][0] * 2]
    found = scan_licenses(documents(spark, list(enumerate(texts)))).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(3, "MIT"), (4, "BSD"), (4, "CC-BY-NC-4.0"), (6, "GPL-3.0"), (6, "GPL-3.0")]
    for r in found:
        part = texts[r.doc_id].encode()[r.start_byte:r.end_byte].decode()
        assert len(part.split()) >= 4 and 0.8 <= r.coverage <= 1
    assert next(texts[3].encode()[r.start_byte:r.end_byte] for r in found if r.doc_id == 3) == b"Released under the MIT License"


def test_related_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {
        "CC-BY-4.0": "Licensed under CC BY 4.0.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.", "CC-BY-SA-3.0": "Licensed under CC BY-SA 3.0.",
        "CC-BY-4.0 ": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "GPL-2.0": gnu.format("General Public License", 2), "GPL-3.0": gnu.format("General Public License", 3),
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1").replace("program", "library")}
    found = scan_licenses(documents(spark, [(i, f"{prose(i, 30)}\n{t}\n{prose(i + 50, 30)}") for i, t in enumerate(texts.values())])).collect()
    assert [r.license for r in sorted(found)] == [name.strip() for name in texts]


def test_whole_notices_are_measured_to_their_end(spark):
    whole = [(name, max(NOTICES[name], key=len)) for name in ("MIT", "BSD", "Apache-2.0", "GPL-2.0", "GPL-3.0")]
    texts = [f"{prose(i, 30)}\n{t}\n{prose(i + 50, 30)}" for i, (_, t) in enumerate(whole)]
    found = sorted(scan_licenses(documents(spark, list(enumerate(texts)))).collect())
    assert [(r.license, r.coverage) for r in found] == [(name, 1.0) for name, _ in whole]
    assert [texts[r.doc_id].encode()[r.start_byte:r.end_byte].decode() for r in found] == [t.rstrip(".") for _, t in whole]


def test_languages_of_unseen_texts(spark):
    learn = [(i, prose(i, 80), "en") for i in range(10)] + [(20 + i, prose(i, 80, GERMAN), "de") for i in range(10)] + [(40, None, "fr")]
    prototypes = learn_prototypes(documents(spark, learn))
    assert [*prototypes] == ["de", "en"]
    new = [(1, prose(90, 40)), (2, prose(91, 40, GERMAN).upper()), (3, None), (4, "123 !?"), (5, ""), (6, "a")]
    found = {r.doc_id: r for r in identify(documents(spark, new), prototypes).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert found[6].lang_pred in prototypes and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify(documents(spark, new), {}).collect()} == {"und"}
    assert learn_prototypes(documents(spark, learn).limit(0)) == {}


def test_learned_insults_raise_the_score(spark):
    # Made-up insults in made-up sentences.
    rng = random.Random(2)
    bad = ["zorbel", "quimpf", "dralk"]

    def text(i, toxic):
        words = prose(i, 60).split()
        for w in bad[:toxic * 3]:
            words.insert(rng.randrange(50), w)
        return " ".join(words)

    rows = [(i, text(i, i % 4 == 0)) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(900, None)], "doc_id long, toxic int")
    new = [(500, text(500, True)), (501, text(501, False)), (502, None), (503, "")]
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, rows + new), labels).collect()}
    assert scores[500] > 0.7 and max(scores[501], scores[502], scores[503]) < 0.3
    assert len(scores) == 124
    assert score_toxicity(documents(spark, new), labels.limit(0)).count() == 4


def test_a_threat_is_read_with_its_whole_clause(spark):
    """Made-up clauses; the weights need no labels."""
    texts = ["I will kill you", "We kill time.", "You wait. We kill time", "He said kill you", "I would not hurt them", "burn you, burn him"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in score_toxicity(documents(spark, list(enumerate(texts))), labels).collect()}
    assert [tuple(r[2:]) for _, r in sorted(rows.items())] == [(2, 0, 0, 0), (0, 2, 0, 0), (0, 2, 0, 0), (0, 0, 0, 2), (0, 0, 2, 0), (4, 0, 0, 0)]
    assert [rows[i].score >= 0.3 for i in range(6)] == [True, False, False, False, False, True]


@pytest.mark.parametrize("job", [scan_licenses, lambda d: identify(d, {})])
def test_no_rows(spark, job):
    assert job(documents(spark, [(1, "a")]).limit(0)).count() == 0

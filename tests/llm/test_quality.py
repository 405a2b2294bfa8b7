import re
from collections import Counter

from classbook.llm import quality
from classbook.llm.quality import keep_good, quality_rules
from tests.llm.helpers import documents, prose


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


TEXTS = [None, "", " \n\t ", "one", "a b c d e", "a b c d e f", "x " * 7, "é ü ß word\x0bnext\x0cand\rthen end",
         "same line here\nsame line here\n\nsame line here", prose(1, 300), prose(2, 40) + "\n" + prose(2, 40),
         " ".join(["a b c d e f g"] * 400), " ".join(str(i % 700) for i in range(3000)), prose(3, 200).upper(),
         " ".join(w + "%%%" for w in prose(4, 200).split()), "🙂 " * 20 + prose(5, 30)]


def test_counts_equal_a_plain_count(spark):
    rows = {r.doc_id: r for r in quality_rules(documents(spark, list(enumerate(TEXTS)))).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert found == slow_counts(text), text
        assert not (r.base_failed and r.kept)


def test_texts_unlike_their_language_go(spark):
    good = [(i, prose(i, 300), "en") for i in range(30)]
    bad = [(100, prose(100, 300).upper(), "en"), (101, " ".join(w + "$$$" for w in prose(101, 300).split()), "en"),
           (102, " ".join(f"{i * 7919}" for i in range(300)), None)]
    docs = documents(spark, good + bad)
    kept = {r.doc_id for r in quality_rules(docs).where("kept").collect()}
    assert kept == set(range(30))
    rest = keep_good(spark, docs.withColumn("kept", docs.lang), "")
    assert rest.columns == [*docs.columns, "kept"]
    assert {r.doc_id for r in rest.collect()} == kept


def test_no_references_and_no_rows(spark):
    assert quality_rules(documents(spark, [(1, prose(1, 200))])).first().kept
    assert quality_rules(documents(spark, [(1, "a b")]).limit(0)).count() == 0


def test_languages_without_a_reference_of_their_own(spark):
    """Made-up Chinese text with a blank now and then is unlike English, but no Chinese text is there to compare it with."""
    chinese = "".join(chr(0x4E00 + i * 37 % 900) + (" " if i % 30 == 29 else "") for i in range(400))
    docs = documents(spark, [(i, prose(i, 300), "en") for i in range(20)] + [(50, chinese, "zh"), (51, prose(1, 300).upper(), "en")])
    assert {r.doc_id for r in quality_rules(docs.where("doc_id != 50").union(docs.where("doc_id = 50"))).where("kept").collect()} == {*range(20), 50}


def test_rare_languages_are_compared_with_their_own_reference(spark, monkeypatch):
    monkeypatch.setattr(quality, "COMMON_LANGUAGES", 1)
    other = [f"{a}{b}ß" for a in "xyzqwk" for b in "öäüé"]
    docs = documents(spark, [(i, prose(i, 300), "en") for i in range(20)] + [(100 + i, prose(i, 300, other), "xx") for i in range(5)]
                     + [(200, " ".join(f"{i * 7919}" for i in range(300)), "xx")])
    assert {r.doc_id for r in quality_rules(docs).where("kept").collect()} == {*range(20), *range(100, 105)}

"""Small tables for the text jobs; all texts in them are made up for the tests."""

import random

ENGLISH = ("the of and to in a is that for it was with house river stone garden window bread letter morning "
           "friend market bridge winter summer music paper silver forest island").split()


def prose(seed: int, n: int, words=ENGLISH) -> str:
    """``n`` words in sentences."""
    rng = random.Random(seed)
    out = [rng.choice(words) for _ in range(n)]
    return " ".join(w + "." if i % 11 == 10 else w for i, w in enumerate(out))


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, lang) or (doc_id, text, lang, source) as a documents table."""
    rows = [(*r, *(None, None)[len(r) - 2:]) for r in rows]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")

import os
import zlib

import numpy as np
import pytest
import zstandard

from classbook.llm.arrays import text_slices
from classbook.llm.token_files import Encoder, read_documents, read_tokens, write_tokens
from tests.llm.helpers import documents, prose

TEXTS = [None, "", "  \n ", "The river, THE river! isn't it? We'll x's,'s", "<|endoftext|> <|ENDOFTEXT|> a<|b", "é́ É,x ß—, İ 12,5 3rd ½",
         "a b c\x85d\x1ce\x02f \x02 g", "日本語 テキスト,漢字。", "ΑΣ.Α ΑΣ, word_word--x", prose(1, 3000), "x" * 5000, "!?" * 50,
         prose(2, 50).upper()]


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(path, text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]


def test_words_give_the_ids_of_whole_texts(tokenizer):
    import pyarrow as pa

    encoder = Encoder(tokenizer)
    assert encoder.by_word
    for limit in (1, 40, 1 << 20):
        for texts in text_slices(pa.array(TEXTS), limit):
            ids, offsets = encoder.encode(texts)
            for k, i in enumerate(range(texts.first, texts.last)):
                assert ids[offsets[k]:offsets[k + 1]].tolist() == expected(tokenizer, TEXTS[i]), TEXTS[i]


def test_files_hold_every_document(spark, tokenizer, tmp_path):
    rows = [(7 * i % 1000 - 3, TEXTS[i % len(TEXTS)]) for i in range(200)] + [(5, "again"), (5, "again")]
    folder = str(tmp_path / "files")
    manifest = write_tokens(documents(spark, rows), tokenizer, folder)
    found = sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in read_tokens(manifest, folder).collect())
    start = 0
    for (doc_id, text), r in zip(sorted(rows, key=lambda x: x[0]), found):
        assert r[:2] == (doc_id, start)
        start += r[2]
    want = sorted((d, len(e), zlib.crc32(np.array(e, "<u4").tobytes())) for d, t in rows for e in [expected(tokenizer, t)])
    assert sorted((r[0], r[2], r[3]) for r in found) == want
    name = manifest.first().name
    some = read_documents(folder, name, [manifest.first().first_doc])
    assert all(x[-1] == 1 for x in some[manifest.first().first_doc])
    with open(f"{folder}/{name}", "rb") as f:
        whole = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert len(whole) == 4 * manifest.first().n_tokens


def test_no_documents(spark, tokenizer, tmp_path):
    folder = str(tmp_path / "none")
    assert read_tokens(write_tokens(documents(spark, [(1, "a")]).limit(0), tokenizer, folder), folder).count() == 0

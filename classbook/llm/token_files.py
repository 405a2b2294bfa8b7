"""Token ids in files of independently compressed frames.

A file holds zstandard frames of 32-bit little-endian token ids, each with whole documents, and
ends with two skippable frames: the documents (ids, token counts, documents per frame) and the
seek table of the zstandard seekable format (compressed size, full size and XXH64 checksum of
every frame). Any zstandard reader can unpack a file; ``read_documents`` fetches only
the frames of the documents asked for.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from classbook.llm.arrays import LOWER, NOT_SPACE, Hasher, Texts, find_words, text_slices
from classbook.session import work_dir

SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
FRAME_TOKENS = 1 << 18
FILE_TOKENS = 1 << 26
END_ID = 1
_KNOWN_WORDS = 600_000


class Encoder:
    """Token ids of many texts by a ``tokenizers`` file that treats white space only as a gap.

    Each different word is encoded once and remembered, which gives the same ids as whole texts
    do. Words are cut further between an ASCII letter and a mark, where such a tokenizer always
    cuts, so that 'word' and 'word,' share an entry. Texts with '<|', which may begin a special
    token, and tokenizers of another kind go through the tokenizer whole.
    """

    def __init__(self, path: str, end_id: int = END_ID):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.gap = self._plain("\x02")
        probe = "The river, THE river! isn't it? (yes) é\tx\n\ny.z 12,5"
        parts = ["the", "river", ",", "the", "river", "!", "isn't", "it", "?", "(yes", ")", "é", "x", "y", ".z", "12,5"]
        self.by_word = len(self.gap) == 1 and self._plain(probe) == [i for p in parts for i in self._plain(p)]
        self._forget()

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids, self.starts, self.used = np.zeros(1 << 20, np.uint32), np.zeros(1 << 16, np.int64), 0

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        """Encode new words, many at once with a mark between them that is one token."""
        plain = [w for w in words if b"\x02" not in w]
        if len(plain) < len(words):
            hashes = [h for h, w in zip(hashes, words) if b"\x02" not in w] + [h for h, w in zip(hashes, words) if b"\x02" in w]
        joined = [" \x02 ".join(w.decode("utf-8") for w in plain[i:i + 1000]) for i in range(0, len(plain), 1000)]
        all_ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for coded in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(coded.ids, np.uint32)
            marks = np.flatnonzero(ids == self.gap[0])
            all_ids.append(np.delete(ids, marks))
            lengths.append(np.diff(marks, prepend=-1, append=len(ids)) - 1)
        for w in words if len(plain) < len(words) else []:
            if b"\x02" in w:
                all_ids.append(np.array(self._plain(w.decode("utf-8")), np.uint32))
                lengths.append(np.array([len(all_ids[-1])]))
        n, new = len(self.places), np.concatenate(all_ids)
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(words) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.ids[self.used:self.used + len(new)] = new
        self.starts[n:n + len(words) + 1] = self.used + np.cumsum(np.concatenate(lengths))
        self.used += len(new)
        self.places.update(zip(hashes, range(n, n + len(words))))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and where each text's begin."""
        raw = texts.data.tobytes()
        if not self.by_word or b"<|" in raw:
            parts = [raw[a:b].decode("utf-8") for a, b in zip(texts.offsets, texts.offsets[1:])]
            coded = [np.array([*x.ids, self.end_id], np.uint32) for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            return np.concatenate(coded), np.cumsum([0, *map(len, coded)])
        data = LOWER[texts.data]
        words = find_words(Texts(0, 0, data, texts.offsets), NOT_SPACE)
        cut = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
        inner = cut[np.searchsorted(words.starts, cut, "left") == np.searchsorted(words.ends, cut, "left") + 1]
        starts, ends = np.sort(np.concatenate([words.starts, inner])), np.sort(np.concatenate([words.ends, inner]))
        different = pa.array(Hasher(data).spans(starts, ends)).dictionary_encode()
        known, which = different.dictionary.to_numpy().tolist(), different.indices.to_numpy()
        places = list(map(self.places.get, known))
        new = [i for i, p in enumerate(places) if p is None] if None in places else []
        if new:
            if len(self.places) + len(new) > _KNOWN_WORDS:
                self._forget()
                new = list(range(len(known)))
            low, first = data.tobytes(), np.empty(len(known), np.int64)
            first[which] = np.arange(len(which))  # any place of a word will do
            self._learn([known[i] for i in new], [low[starts[first[i]]:ends[first[i]]] for i in new])
            places = [self.places[h] for h in known]
        place = np.array(places, np.int64)[which]
        lengths = self.starts[place + 1] - self.starts[place] if len(place) else np.zeros(0, np.int64)
        bounds = np.searchsorted(starts, texts.offsets)
        before = np.concatenate([[0], np.cumsum(lengths)])
        offsets = before[bounds] + np.arange(len(bounds))  # one end id for each text before
        out, inside = np.full(int(offsets[-1]), self.end_id, np.uint32), np.ones(int(offsets[-1]), bool)
        inside[offsets[1:] - 1] = False
        out[inside] = self.ids[np.repeat(self.starts[place] - before[:-1], lengths) + np.arange(int(before[-1]))]
        return out, offsets


@functools.lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> Encoder:
    """One encoder for all tasks of a worker process, so that words stay known."""
    return Encoder(path, end_id)


_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"]] = True


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


class Writer:
    """Writes one file; a failed attempt leaves a file that no manifest names."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.tok.zst"
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.docs, self.counts, self.per_frame, self.frames = [], [], [], []
        self.waiting, self.waiting_docs, self.tokens = [], 0, 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.docs.append(doc_ids)
        self.counts.append(np.diff(offsets))
        first = 0
        while first < len(doc_ids):
            room = FRAME_TOKENS - sum(map(len, self.waiting))
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + room, "right")) - 1)
            self.waiting.append(ids[offsets[first]:offsets[last]])
            self.waiting_docs += last - first
            first = last
            if sum(map(len, self.waiting)) >= FRAME_TOKENS or first < len(doc_ids):
                self._frame()
        self.tokens += int(offsets[-1] - offsets[0])

    def _frame(self) -> None:
        raw = np.concatenate(self.waiting).astype("<u4").tobytes()
        packed = self.packer.compress(raw)
        self.out.write(packed)
        self.frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.per_frame.append(self.waiting_docs)
        self.waiting, self.waiting_docs = [], 0

    def close(self) -> tuple[str, int, int, int]:
        """Name, first document id, number of documents and of tokens."""
        if self.waiting:
            self._frame()
        docs, counts = np.concatenate(self.docs).astype("<i8"), np.concatenate(self.counts).astype("<i8")
        body = struct.pack("<Q", len(docs)) + docs.tobytes() + counts.tobytes() + np.array(self.per_frame, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(body)) + body)
        table = b"".join(struct.pack("<III", *x) for x in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()
        return self.name, int(docs[0]), len(docs), self.tokens


class Reader:
    """Reads the tables at the end of a file, then any of its frames."""

    def __init__(self, folder: str, name: str):
        system, path = _file_system(folder)
        self.source = system.open_input_file(f"{path}/{name}")
        size = self.source.size()
        n, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError(f"{name} has no seek table")
        table = size - 9 - 12 * n
        self.frames = np.frombuffer(self._at(table, 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.begins = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        body = self._at(int(self.begins[-1]) + 8, table - 8 - int(self.begins[-1]) - 8)
        count = struct.unpack("<Q", body[:8])[0]
        values = np.frombuffer(body[8:], "<i8")
        self.docs, self.counts = values[:count], values[count:2 * count]
        self.first_doc = np.concatenate([[0], np.cumsum(values[2 * count:])])

    def _at(self, place: int, length: int) -> bytes:
        return self.source.read_at(length, place)

    def frame(self, k: int) -> np.ndarray:
        raw = zstandard.ZstdDecompressor().decompress(self._at(int(self.begins[k]), int(self.frames[k, 0])))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.frames[k, 2]:
            raise ValueError(f"frame {k} is damaged")
        return np.frombuffer(raw, "<u4")


def read_documents(folder: str, name: str, doc_ids: list[int]) -> dict[int, list[np.ndarray]]:
    """The token ids of some documents of a file, unpacking only their frames; an id may stand for several documents."""
    reader, found = Reader(folder, name), {}
    places = np.flatnonzero(np.isin(reader.docs, doc_ids))
    frames = np.searchsorted(reader.first_doc, places, "right") - 1
    for k in np.unique(frames):
        ids = reader.frame(int(k))
        first, last = reader.first_doc[k], reader.first_doc[k + 1]
        offsets = np.concatenate([[0], np.cumsum(reader.counts[first:last])])
        for p in places[frames == k]:
            found.setdefault(int(reader.docs[p]), []).append(ids[offsets[p - first]:offsets[p - first + 1]])
    return found


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, text: str = "text", id_column: str = "doc_id",
                 end_id: int = END_ID) -> DataFrame:
    """Encode whole texts and write them in ascending id order; returns the manifest.

    One row per file: name, first_doc, n_docs, n_tokens and start, the number of tokens in all files
    before it. ``folder`` must be seen by all executors. NULL texts count as empty and have only the
    end id. Repeated rows are written as often as they come. A task that is run again writes a new
    file, and only files of finished tasks are in the manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, done = _encoder(tokenizer, end_id), None, []
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                writer = writer or Writer(folder)
                writer.add(batch.column(0).to_numpy(zero_copy_only=False)[texts.first:texts.last], *encoder.encode(texts))
                if writer.tokens >= FILE_TOKENS:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        columns = list(zip(*done)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                                         names=["name", "first_doc", "n_docs", "n_tokens"])

    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    files = ordered.mapInArrow(write, "name string, first_doc long, n_docs long, n_tokens long")
    files.write.parquet(f"{folder}/manifest")
    before = W.orderBy("first_doc", F.monotonically_increasing_id()).rowsBetween(W.unboundedPreceding, -1)
    return (docs.sparkSession.read.parquet(f"{folder}/manifest")
            .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document read back from the files: doc_id, start, n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            reader = Reader(folder, row["name"])
            start = row["start"]
            for k in range(len(reader.frames)):
                part = slice(int(reader.first_doc[k]), int(reader.first_doc[k + 1]))
                counts = reader.counts[part]
                places = np.concatenate([[0], np.cumsum(counts)])
                raw = memoryview(reader.frame(k).tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(places, places[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reader.docs[part]), pa.array(start + places[:-1]), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])
                start += int(places[-1])

    # A task for each file: the rows are few, so Spark would otherwise merge them into one task.
    spread = manifest.select("name", "start").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark, docs: DataFrame, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files under the shared folder and return what they hold, a row per document.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_dir(spark, "token_files")
    return read_tokens(write_tokens(docs, tokenizer, folder), folder)


def token_files_job(spark, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens in the written files."""
    return encode_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tables_dir)

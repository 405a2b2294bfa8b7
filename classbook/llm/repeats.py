"""Removal of stretches that an earlier document has too, for any unit (bytes or words) and any index.

Most of a corpus repeats nothing, and only the rest is worth an index. Every window of a text is
filed under the smallest hash of the short grams inside it, so equal windows are filed under equal
grams wherever they stand. Blocks of documents tell which grams they have, grams of two documents
or more come back, and only the stretches around those go to the shards, one shard per range
of grams. There an index finds, for each window, the first document with it.

Equal stretches of a block are sent once. Windows under a gram that many blocks have are filed a second time, under a
longer gram: equal windows still meet, neighbours mostly travel together, and what follows a common passage in each of its
documents is spread over the shards. Hashes only propose that stretches are equal; their units are then compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.arrays import Hasher, Texts, find_in, mix, text_slices

BLOCK_BYTES = 4 << 20
#: A gram that comes more often, at most twice from each block, has its windows filed under longer grams.
MANY = 64


def moving_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, by minima over doubled widths."""
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return x if done == width else np.minimum(x[:len(x) - (width - done)], x[width - done:])


def file_windows(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows filed under the same gram: first window, end of the run, text and hash of the gram.

    Of equal grams in a window the first counts, so the runs depend only on what the windows hold.
    """
    none = np.zeros(0, np.int64)
    if len(values) < window:
        return none, none, none, none.astype(np.uint64)
    grams = Hasher(values).windows(gram)
    bits = np.uint64(len(grams).bit_length())
    least = moving_minimum(grams >> bits << bits | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
    last = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    cut = np.zeros(len(values) + 1, bool)
    cut[1:len(least)] = least[1:] != least[:-1]
    cut[bounds] = cut[last] = True
    cuts = np.flatnonzero(cut[:len(least) + 1])
    first, end = cuts[:-1], cuts[1:]
    row = np.searchsorted(bounds, first, "right") - 1
    inside = first < last[row]
    first, end, row = first[inside], end[inside], row[inside]
    return first, end, row, grams[least[first] & ((np.uint64(1) << bits) - np.uint64(1))]


def _stretch(values: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values of several stretches one after another."""
    begin = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(first - begin, lengths)]


def first_alike(values: np.ndarray, first: np.ndarray, lengths: np.ndarray, ids: np.ndarray, hasher: Hasher) -> np.ndarray:
    """For each stretch the one with the same values that has the smallest id; hashes find it, the values decide."""
    content = hasher.spans(first, first + lengths) + lengths.astype(np.uint64)
    order = np.lexsort((ids, content))
    _, lead, size = np.unique(content[order], return_index=True, return_counts=True)
    alike = np.empty(len(first), np.int64)
    alike[order] = np.repeat(order[lead], size)
    others = np.flatnonzero(alike != np.arange(len(first)))
    fits = lengths[others] == lengths[alike[others]]
    # Bytes are compared eight at a time; the last eight of a stretch may overlap those before.
    wide = 8 if values.dtype == np.uint8 and lengths.min(initial=8) >= 8 else 1
    if wide == 8:
        values = np.ndarray(max(len(values) - 7, 0), np.uint64, np.ascontiguousarray(values), strides=(1,))
    one, other, last = (x[fits] for x in (first[others], first[alike[others]], lengths[others] - wide))
    same = np.ones(len(one), bool)
    for step in range(0, int(last.max(initial=-1)) + wide, wide):
        place = np.minimum(step, last)
        same &= values[one + place] == values[other + place]
    fits[fits] = same
    alike[others[~fits]] = others[~fits]
    return alike


def _array(x) -> np.ndarray:
    return np.frombuffer(x.as_py(), np.int64)


def remove_repeats(docs: DataFrame, units: Callable[[Texts], tuple[np.ndarray, np.ndarray]], window: int, gram: int, long_gram: int,
                   first_documents: Callable, kept_text: Callable[[bytes, np.ndarray], bytes],
                   text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, n_units, n_removed, n_spans and kept_sha256 of what is left.

    A unit goes if it lies in a window that also starts in a document with a smaller id. ``units`` gives the
    values of texts, ``first_documents(values, lengths, windows, ids)`` the smallest id for every window of
    a shard, and ``kept_text`` what is left of a text. NULL counts as empty. Windows are filed under grams of ``gram``
    units, those of common grams under grams of ``long_gram`` units; with ``window`` units each is filed alone.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))

    def tell(table: pa.Table) -> pa.Table:
        """The grams of a block by shard; those that two of its own documents have are marked by coming twice."""
        found = []
        for part in text_slices(table["text"]):
            *_, row, grams = file_windows(*units(part), window, gram)
            # A gram counts once for each document.
            own = mix(grams + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            order = np.argsort(own)
            found.append(grams[order[np.append(own[order][1:] != own[order][:-1], True)]] if len(own) else grams)
        grams, often = np.unique(np.concatenate(found), return_counts=True)
        grams = np.repeat(grams, np.minimum(often, 2))
        shard = grams % np.uint64(n_blocks)
        order = np.argsort(shard, kind="stable")
        names, first = np.unique(shard[order], return_index=True)
        parts = np.split((grams[order] >> np.uint64(32)).astype(np.uint32), first[1:]) if len(names) else []
        return pa.table({"shard": pa.array(names.astype(np.int64)), "block": pa.array([table["block"][0].as_py()] * len(names), pa.int64()),
                         "grams": pa.array([p.tobytes() for p in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """For each block those of its grams that are there twice or more, and those of them that are there very often."""
        parts = [np.frombuffer(x.as_py(), np.uint32) for x in table["grams"]]
        grams, often = np.unique(np.concatenate(parts), return_counts=True)
        shared, many = (pa.array([np.unique(p[find_in(p, g) >= 0]).tobytes() for p in parts], pa.binary())
                        for g in (grams[often > 1], grams[often > MANY]))
        return table.set_column(2, "grams", shared).append_column("many", many)

    def keys(replies: pa.Table, column: str) -> np.ndarray:
        """Shard and gram of all replies as sorted numbers."""
        sizes = [len(x.as_py()) // 4 for x in replies[column]]
        return np.sort(np.repeat(replies["shard"].to_numpy().astype(np.uint64) << np.uint64(32), sizes)
                       | np.frombuffer(b"".join(replies[column].to_pylist()), np.uint32))

    def send(key, table: pa.Table, replies: pa.Table) -> pa.Table:
        """The stretches around shared grams, by shard.

        Of equal stretches only those of the smallest id are sent. The others are repeats for certain; they go along as
        ranges to remove, without their units.
        """
        rows = []
        if len(replies):
            shared, many = keys(replies, "grams"), keys(replies, "many")
            ids = table["id"].to_numpy()
            for part in text_slices(table["text"]):
                values, bounds = units(part)
                first, end, row, grams = file_windows(values, bounds, window, gram)
                shard = grams % np.uint64(n_blocks)
                gram_key = shard << np.uint64(32) | grams >> np.uint64(32)
                hit = find_in(gram_key, shared) >= 0
                first, end, row, shard, common = (x[hit] for x in (first, end, row, shard, find_in(gram_key, many) >= 0))
                if common.any():
                    from_, to, _, grams = file_windows(values, bounds, window, long_gram)
                    piece = np.where(common, np.searchsorted(to, first, "right"), 0)
                    times = np.where(common, np.searchsorted(from_, end, "left") - piece, 1)
                    piece = np.arange(int(times.sum())) + np.repeat(piece - (np.cumsum(times) - times), times)
                    first, end, row, shard, common = (np.repeat(x, times) for x in (first, end, row, shard, common))
                    first = np.where(common, np.maximum(first, from_[piece]), first)
                    end = np.where(common, np.minimum(end, to[piece]), end)
                    shard = np.where(common, mix(grams)[piece] % np.uint64(n_blocks), shard)
                own = ids[part.first + row]
                later = own > own[first_alike(values, first, end - first + window - 1, own, Hasher(values))]
                if later.any():
                    a, b, of = first[later], end[later], row[later]
                    new = np.append(True, (a[1:] != b[:-1]) | (of[1:] != of[:-1]))
                    a, b, of = a[new], b[np.append(new[1:], True)], of[new]
                    rows.append((key[0].as_py(), key[0].as_py(), ids[part.first + of].tobytes(), (a - bounds[of]).tobytes(),
                                 (b - a).tobytes(), None))
                first, end, row, shard = (x[~later] for x in (first, end, row, shard))
                order = np.argsort(shard, kind="stable")
                first, end, row, shard = (x[order] for x in (first, end, row, shard))
                names, cut = np.unique(shard, return_index=True)
                for name, a, b in zip(names.tolist(), cut, np.append(cut[1:], len(shard))):
                    stretch = _stretch(values, first[a:b], end[a:b] - first[a:b] + window - 1)
                    own = ids[part.first + row[a:b]]
                    rows.append((name, key[0].as_py(), own.tobytes(), (first[a:b] - bounds[row[a:b]]).tobytes(),
                                 (end[a:b] - first[a:b]).tobytes(), stretch.tobytes()))
        return pa.table(dict(zip(SENT.names, zip(*rows))), SENT) if rows else SENT.empty_table()

    def judge(table: pa.Table) -> pa.Table:
        """Stretches of units to remove, by block, from all that a shard was sent."""
        known = table.filter(pc.is_null(table["stretches"]))
        table = table.filter(pc.is_valid(table["stretches"]))
        highs = [(_array(a) + _array(n) + window - 1).tobytes() for a, n in zip(known["starts"], known["windows"])]
        known = pa.table({"block": known["block"], "ids": known["ids"], "low": known["starts"], "high": pa.array(highs, pa.binary())})
        if not len(table):
            return known
        ids, starts, windows = (np.concatenate([_array(x) for x in table[c]]) for c in ("ids", "starts", "windows"))
        kind = np.uint8 if units is bytes_of else np.uint64
        values = np.frombuffer(b"".join(table["stretches"].to_pylist()), kind)
        block = np.repeat(table["block"].to_numpy(), [len(x.as_py()) // 8 for x in table["ids"]])
        # Equal stretches are looked up once, for the first document that has them.
        lengths = windows + window - 1
        places = np.concatenate([[0], np.cumsum(lengths)])
        lead, same = np.unique(first_alike(values, places[:-1], lengths, ids, Hasher(values)), return_inverse=True)
        owner = first_documents(_stretch(values, places[lead], lengths[lead]), lengths[lead], windows[lead], ids[lead])
        at = np.cumsum(windows[lead]) - windows[lead]
        repeated = _stretch(owner, at[same], windows) < np.repeat(ids, windows)
        edge = np.diff(repeated.astype(np.int8), prepend=0)
        begin = np.cumsum(windows) - windows
        edge[begin] = repeated[begin]
        from_ = np.flatnonzero(edge == 1)
        ends = np.flatnonzero(np.append(repeated, False) & ~np.append(np.append(repeated, False)[1:], False) | np.isin(
            np.arange(len(repeated) + 1), begin[1:] - 1) & np.append(repeated, False)) + 1
        run = np.searchsorted(begin, from_, "right") - 1
        low = starts[run] + from_ - begin[run]
        high = low + (ends - from_) + window - 1
        order = np.argsort(block[run], kind="stable")
        names, cut = np.unique(block[run][order], return_index=True)
        parts = [np.split(x[order], cut[1:]) for x in (ids[run], low, high)]
        found = pa.table({"block": pa.array(names, pa.int64()), **{c: pa.array([x.tobytes() for x in p][:len(names)], pa.binary())
                                                                  for c, p in zip(("ids", "low", "high"), parts)}})
        return pa.concat_tables([known, found])

    def cut_out(key, table: pa.Table, removed: pa.Table) -> pa.Table:
        ids, low, high = (np.concatenate([np.zeros(0, np.int64), *[_array(x) for x in removed[c]]]) for c in ("ids", "low", "high"))
        order = np.argsort(ids, kind="stable")
        ids, low, high = ids[order], low[order], high[order]
        own, out = table["id"].to_numpy(), []
        for part in text_slices(table["text"]):
            _, bounds = units(part)
            raw = part.data.tobytes()
            for i in range(part.last - part.first):
                n = int(bounds[i + 1] - bounds[i])
                a, b = np.searchsorted(ids, own[part.first + i], "left"), np.searchsorted(ids, own[part.first + i], "right")
                change = np.bincount(low[a:b], minlength=n + 1) - np.bincount(high[a:b], minlength=n + 1)
                gone = np.cumsum(change[:n]) > 0
                left = kept_text(raw[part.offsets[i]:part.offsets[i + 1]], gone)
                out.append((int(own[part.first + i]), n, int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                            hashlib.sha256(left).hexdigest()))
        return pa.table(dict(zip(RESULT.names, zip(*out))), RESULT) if out else RESULT.empty_table()

    blocks = texts.groupBy("block")
    told = blocks.applyInArrow(tell, "shard long, block long, grams binary")
    answers = told.groupBy("shard").applyInArrow(answer, "shard long, block long, grams binary, many binary")
    sent = blocks.cogroup(answers.groupBy("block")).applyInArrow(
        send, "shard long, block long, ids binary, starts binary, windows binary, stretches binary")
    removed = sent.groupBy("shard").applyInArrow(judge, "block long, ids binary, low binary, high binary")
    return blocks.cogroup(removed.groupBy("block")).applyInArrow(
        cut_out, "id long, n_units long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_column)


SENT = pa.schema([("shard", pa.int64()), ("block", pa.int64()), *((c, pa.binary()) for c in ("ids", "starts", "windows", "stretches"))])
RESULT = pa.schema([("id", pa.int64()), ("n_units", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def bytes_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.offsets

"""Removal of 50-byte strings that an earlier document has too, with suffix arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from classbook.llm.repeats import bytes_of, remove_repeats
from classbook.llm.suffixes import common_prefixes, suffix_array

WINDOW, GRAM, LONG_GRAM = 50, 20, 44
SHARD_BYTES = 4 << 20


def _sorted_strings(values: np.ndarray, lengths: np.ndarray, windows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different strings of one shard in order, the smallest id of each, and which string each window is."""
    order = suffix_array(values, lengths, small=True)
    shared = common_prefixes(values, lengths, windows, order, WINDOW)
    begin = np.cumsum(lengths) - lengths
    starts = np.arange(int(windows.sum())) + np.repeat(begin - (np.cumsum(windows) - windows), windows)
    number = np.full(len(values), -1)
    number[starts] = np.arange(len(starts))
    own = number[order]
    own, new = own[own >= 0], shared[order[own >= 0]] < WINDOW
    first = np.flatnonzero(new)
    which = np.empty(len(starts), np.int64)
    which[own] = np.cumsum(new) - 1
    least = np.minimum.reduceat(np.repeat(ids, windows)[own], first)
    places = starts[own[first]]
    strings = np.lib.stride_tricks.sliding_window_view(values, WINDOW)[places]
    return np.ascontiguousarray(strings).view(f"S{WINDOW}").ravel(), least, which


def first_documents(values: np.ndarray, lengths: np.ndarray, windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id with each window's string. Shards of bounded size are merged by binary search."""
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // SHARD_BYTES, prepend=-1))
    ends = np.cumsum(lengths)
    shards = []
    for a, b in zip(cuts, np.append(cuts[1:], len(lengths))):
        shards.append(_sorted_strings(values[ends[a] - lengths[a]:ends[b - 1]], lengths[a:b], windows[a:b], ids[a:b]))
    for i, (strings, least, _) in enumerate(shards):
        for other, others, _ in shards[:i]:
            place = np.minimum(np.searchsorted(other, strings), len(other) - 1)
            same = np.flatnonzero(other[place] == strings)
            both = np.minimum(least[same], others[place[same]])
            least[same], others[place[same]] = both, both
    return np.concatenate([least[which] for _, least, which in _settled(shards)])


def _settled(shards: list) -> list:
    """After one round a string has its smallest id in the last shard that holds it; take it back to the others."""
    for i in range(len(shards) - 1, -1, -1):
        strings, least, _ = shards[i]
        for other, others, _ in shards[:i]:
            place = np.minimum(np.searchsorted(other, strings), len(other) - 1)
            same = np.flatnonzero(other[place] == strings)
            others[place[same]] = np.minimum(least[same], others[place[same]])
    return shards


def _without(raw: bytes, gone: np.ndarray) -> bytes:
    return np.frombuffer(raw, np.uint8)[~gone].tobytes() if gone.any() else raw


def remove_repeated_bytes(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans and kept_sha256 (of the bytes that are left).

    Every byte goes that lies in a 50-byte string which also starts in a document with a smaller id. NULL counts
    as empty; rows with the same id don't remove each other's bytes.
    """
    return remove_repeats(docs, bytes_of, WINDOW, GRAM, LONG_GRAM, first_documents, _without, text, id_column).withColumnRenamed("n_units", "n_bytes")


def remove_repeated_bytes_job(spark, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated 50-byte strings."""
    return remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
